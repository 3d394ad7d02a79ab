"""Command-line entry point: ``python -m logloom.llm JOB --data DIR --result DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from logloom.llm import jobs
from logloom.session import build_session

_JOBS = (
    jobs.classify_quality,
    jobs.dedup_exact,
    jobs.dedup_lines,
    jobs.dedup_substrings,
    jobs.group_near_duplicates,
    jobs.find_benchmark_leaks,
    jobs.count_document_tokens,
    jobs.encode_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="logloom.llm", description="Run one job on a corpus of documents."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="the folder of input tables"
        )
        subparser.add_argument(
            "--result",
            required=True,
            metavar="DIR",
            help="a new folder for the result, as Parquet",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
