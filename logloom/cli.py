"""Command-line interface: ``python -m logloom MODE JOB --data DIR [--output DIR] [--set NAME=VALUE ...]``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import replace

from logloom.jobs.index import MODES, Job, get_jobs_for_mode
from logloom.session import build_session

# Parameters that take functions, message types or secrets.
_PYTHON_ONLY_PARAMS = {
    "pace",
    "factory",
    "handler",
    "forward",
    "receivers",
    "source",
    "target",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logloom", description="Run one job on a partitioned log."
    )
    mode_parsers = parser.add_subparsers(title="modes", dest="mode", required=True)
    for mode in MODES:
        job_parsers = mode_parsers.add_parser(mode).add_subparsers(
            title="jobs", metavar="JOB", required=True
        )
        for name, job in get_jobs_for_mode(mode).items():
            description = inspect.getdoc(job)
            summary = description.splitlines()[0].replace("%", "%%")
            _add_job_options(
                job_parsers.add_parser(name, help=summary, description=description), job
            )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    settable_params = {
        n: p
        for n, p in parameters.items()
        if p.kind is p.KEYWORD_ONLY and n not in _PYTHON_ONLY_PARAMS
    }

    def parse_setting(text: str) -> tuple[str, object]:
        name, _, value = text.partition("=")
        if name not in settable_params:
            raise argparse.ArgumentTypeError(
                f"unknown parameter {name!r}; choose from {', '.join(settable_params)}"
            )
        return name, (
            value
            if settable_params[name].annotation in (str, str | None)
            else json.loads(value)
        )

    parser.set_defaults(job=job, settings=[])
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--result",
        metavar="DIR",
        help="write the result here as Parquet instead of showing its start",
    )
    if "output_dir" in parameters:
        parser.add_argument(
            "--output",
            required=True,
            metavar="DIR",
            help="the folder for the job's own tables",
        )
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="the most files in one micro-batch",
        )
        parser.add_argument(
            "--follow",
            metavar="INTERVAL",
            help="keep polling, as in '1 second', when the input ends",
        )
    if settable_params:
        parser.add_argument(
            "--set",
            dest="settings",
            action="append",
            type=parse_setting,
            metavar="NAME=VALUE",
            help=f"set one of {', '.join(settable_params)}; values other than text are JSON",
        )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    job_kwargs = dict(args.settings)
    if "output" in args:
        job_kwargs["output_dir"] = args.output
    if "follow" in args:
        default_pace = inspect.signature(args.job).parameters["pace"].default
        job_kwargs["pace"] = replace(
            default_pace,
            files_per_batch=args.files_per_batch,
            poll_interval=args.follow,
        )
    result_df = args.job(build_session(), args.data, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
