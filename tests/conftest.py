import os
from pathlib import Path

import pytest

from logloom.session import build_session
from tests.support.data import LARGE_PLAN_SETTINGS, DataFolder
from tests.support.odd_rows import generate_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder below TEST_DATA_DIR that the jobs are run on",
    )
    parser.addoption(
        "--odd-seed",
        type=int,
        default=0,
        help="the seed of the odd rows that the tests build",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Use a non-recommended time zone and timestamp type to verify that results do not depend on them.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.parquet.outputTimestampType": "INT96",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def given(request):
    return DataFolder(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def odd_rows(request):
    return generate_edge_case_tables(request.config.getoption("--odd-seed"))


@pytest.fixture(scope="session")
def odd(spark, odd_rows, tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("odd"))
    for name, rows in odd_rows.items():
        folder.add(name, rows)
    return folder


@pytest.fixture
def data(spark, tmp_path):
    """Return an empty data folder for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def large_plans(spark):
    for name, value in LARGE_PLAN_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_PLAN_SETTINGS:
        spark.conf.unset(name)
