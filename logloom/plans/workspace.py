"""The shared directory in which jobs store staging tables and, by default, their output."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from logloom.paths import SharedPath
from logloom.plans.sizing import is_small

_staged_in_scope: ContextVar[list[SharedPath] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_shared_root(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> SharedPath:
    """Return ``output_dir`` if given, or else a unique path under the shared root."""
    if output_dir is not None:
        return SharedPath(spark, output_dir)
    return get_shared_root(spark) / f"output-{uuid.uuid4().hex}"


def stage(
    df: DataFrame, reader: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to a Parquet table that survives executor loss.

    The table is deleted when the enclosing ``staging_scope`` exits, or at application exit if there is none.
    It is read back by the ``reader`` session, which defaults to the session of ``df``.
    """
    return _write_and_reload(
        df, _staging_folder(reader or df.sparkSession), partition_by
    )


def build_and_stage(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` and delete any intermediate tables that it staged."""
    path = _staging_folder(spark)
    with staging_scope():
        return _write_and_reload(build(), path)


def _staging_folder(spark: SparkSession) -> SharedPath:
    path = get_shared_root(spark) / f"staged-{uuid.uuid4().hex}"
    staged_paths = _staged_in_scope.get()
    if staged_paths is None:
        path.create()
        path.remove_at_exit()
    else:
        staged_paths.append(path)
    return path


def _write_and_reload(
    df: DataFrame, path: SharedPath, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.mode("append").partitionBy(list(partition_by)).parquet(str(path))
    return path.spark.read.schema(df.schema).parquet(str(path))


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage ``df`` for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_small(df) else stage(df)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that they do not accumulate in a long-running stream."""
    staged_paths: list[SharedPath] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            path.remove()
