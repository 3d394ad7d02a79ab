"""Discover jobs and the reference SQL queries that define their expected results."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

MODES = (
    "produce",
    "consume",
    "sink",
    "schemas",
    "records",
    "partitions",
    "ordering",
    "audit",
)

Job = Callable[..., DataFrame]


def get_jobs_for_mode(mode: str) -> dict[str, Job]:
    """Return a mode's jobs (the public functions of its public modules), keyed by name."""
    package = importlib.import_module(f"logloom.jobs.{mode}")
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(package.__path__)
        if not module_info.name.startswith("_")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_jobs() -> dict[str, Job]:
    return {
        name: job for mode in MODES for name, job in get_jobs_for_mode(mode).items()
    }


def result_sql() -> dict[str, str]:
    """Return the DuckDB query that reproduces each job's result with default parameters, for jobs that have one."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for mode in MODES
        for file in resources.files(f"logloom.jobs.{mode}").iterdir()
        if file.name.endswith(".sql")
    }
