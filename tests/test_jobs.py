"""Verify every job against its reference SQL or brute-force reference model.

Spark scheduling overhead dominates on inputs this small, so the selected test cases run concurrently.
"""

import inspect
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from logloom.jobs.index import all_jobs, result_sql
from logloom.sources.pace import Pace
from logloom.sources.tables import SCHEMAS
from tests.support.data import LARGE_PLAN_SETTINGS, DataFolder
from tests.support.models import MODELS, collect_and_verify_rows

JOBS = all_jobs()
STREAMING_JOBS = [
    name for name, job in JOBS.items() if "pace" in inspect.signature(job).parameters
]
STREAMED_TABLES = ("topic_log", "stream_events", "sequenced_events", "pages")


class Scenarios:
    """Job test scenarios. Each method receives its own temporary directory, runs one job and verifies the result."""

    def __init__(self, spark, given, odd, odd_rows):
        self.spark = spark
        self.given = given
        self.odd = odd
        self.odd_rows = odd_rows
        self.large_spark = spark.newSession()
        for key, value in LARGE_PLAN_SETTINGS.items():
            self.large_spark.conf.set(key, value)

    def given_tables(self, job_name, tmp_dir):
        assert collect_and_verify_rows(
            job_name, self.given, JOBS[job_name](self.spark, self.given.path)
        )

    def odd_rows_with_large_plans(self, job_name, tmp_dir):
        assert collect_and_verify_rows(
            job_name, self.odd, JOBS[job_name](self.large_spark, self.odd.path)
        )

    def empty_tables(self, job_name, tmp_dir):
        data = DataFolder(tmp_dir)
        for table in SCHEMAS:
            data.add(table, [])
        collect_and_verify_rows(job_name, data, JOBS[job_name](self.spark, data.path))

    def empty_catalogue(self, job_name, tmp_dir):
        data = DataFolder(tmp_dir)
        for table, rows in {**self.odd_rows, "schema_versions": []}.items():
            data.add(table, rows)
        collect_and_verify_rows(job_name, data, JOBS[job_name](self.spark, data.path))

    def three_batches_and_a_restart(self, job_name, tmp_dir):
        data = DataFolder(tmp_dir / "data")
        output = str(tmp_dir / "output")

        def add_batch(batch_no):
            for table in STREAMED_TABLES:
                rows = self.odd_rows[table]
                data.add(
                    table,
                    rows[len(rows) * batch_no // 3 : len(rows) * (batch_no + 1) // 3],
                )

        for table in self.odd_rows.keys() - STREAMED_TABLES:
            data.add(table, self.odd_rows[table])
        add_batch(0)
        JOBS[job_name](self.spark, data.path, output)
        add_batch(1)
        add_batch(2)
        assert collect_and_verify_rows(
            job_name,
            data,
            JOBS[job_name](
                self.large_spark, data.path, output, pace=Pace(files_per_batch=1)
            ),
        )

    def shuffled_files_in_steps(self, job_name, tmp_dir):
        data = DataFolder(tmp_dir / "data")
        output = tmp_dir / "output"
        for table, rows in self.odd_rows.items():
            shuffled = random.Random(0).sample(rows, len(rows))
            data.add(table, shuffled[::2]).add(table, shuffled[1::2])
        pace = replace(
            default_pace(job_name), bytes_per_step=STEP_BYTES.get(job_name, 4_000)
        )
        assert collect_and_verify_rows(
            job_name,
            data,
            JOBS[job_name](self.spark, data.path, str(output), pace=pace),
        )
        assert (output / "checkpoint/steps/0/done-0").exists()


def default_pace(job_name):
    return inspect.signature(JOBS[job_name]).parameters["pace"].default


# Jobs that read many topics use a larger step size so that every job takes about three steps.
STEP_BYTES = {
    "republish_with_event_time": 25_000,
    "relay_secured_topic": 25_000,
    "consume_across_rebalances": 6_000,
}
CATALOGUE_JOBS = (
    *(
        "produce_person_records",
        "produce_multi_type_protobuf",
        "produce_avro_records",
        "repartition_stream_by_key",
    ),
    *(
        "register_schemas",
        "register_compatible_schemas",
        "schema_usage",
        "sink_configured_topics",
    ),
    *("transcode_json_to_avro", "upgrade_avro_records", "register_and_produce_records"),
)
CASES = [
    *(
        (scenario, name)
        for scenario in ("given_tables", "odd_rows_with_large_plans", "empty_tables")
        for name in JOBS
    ),
    *(("empty_catalogue", name) for name in CATALOGUE_JOBS),
    *(
        ("three_batches_and_a_restart", name)
        for name in STREAMING_JOBS
        if name != "consume_across_rebalances"
    ),
    *(
        ("shuffled_files_in_steps", name)
        for name in STREAMING_JOBS
        if default_pace(name).bytes_per_step
    ),
]


@pytest.fixture(scope="module")
def runs(request, spark, given, odd, odd_rows, tmp_path_factory):
    scenarios = Scenarios(spark, given, odd, odd_rows)
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.originalname == "test_job"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (scenario, job_name): pool.submit(
            getattr(scenarios, scenario), job_name, tmp_path_factory.mktemp(scenario)
        )
        for scenario, job_name in selected
    }
    pool.shutdown(cancel_futures=True)


def test_every_job_has_either_reference_sql_or_model():
    assert sorted([*result_sql(), *MODELS]) == sorted(JOBS)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job(runs, case):
    runs[case].result()
