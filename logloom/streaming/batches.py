"""Run a stream as a series of idempotent micro-batches."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from logloom.paths import SharedPath
from logloom.plans.sizing import is_small
from logloom.plans.workspace import stage, staging_scope
from logloom.sinks.tables import CHECKPOINT_FOLDER, BatchTable, write_batch
from logloom.sources.pace import DRAIN, Pace
from logloom.streaming.steps import StepPlanStore

# The output subfolder that a job may write to before its stream starts.
SETUP_FOLDER = "setup"

_BATCH_SETTINGS = {
    # Allow coalescing small cached batches to avoid writing one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Column compression is not worth the cost for a cache that lasts only one batch.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass
class MicroBatch:
    """One processing step of a stream. IDs start at 0, and cached data is released when the step ends."""

    id: int
    rows: DataFrame
    cached: list[DataFrame] = field(default_factory=list)

    def cache(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` once for all outputs of this batch: in memory if small, otherwise in shared storage."""
        if not is_small(df):
            return stage(df)
        self.cached.append(df.persist())
        # Populate the cache eagerly so concurrent output writes do not race to compute the same blocks.
        df.write.format("noop").mode("append").save()
        return df


BatchOutputs = Mapping[BatchTable, DataFrame]
BatchHandler = Callable[[MicroBatch], BatchOutputs]


def run_batches(
    stream_df: DataFrame, handler: BatchHandler, output: SharedPath, pace: Pace = DRAIN
) -> None:
    """Call ``handler`` on each micro-batch and write its outputs, publishing the tables in the order returned.

    Progress is checkpointed under ``output``, so a call with the same folder resumes the previous run.
    Spark retries an unfinished batch with the same ID and input, and tables that already contain it skip it.
    """
    existing_entries = set(output.child_names()) - {SETUP_FOLDER}
    if existing_entries and CHECKPOINT_FOLDER not in existing_entries:
        # Batch IDs would restart at 0, and the tables would skip the new batches as retries.
        raise FileExistsError(
            f"{output} is not empty, and has no checkpoint to resume from"
        )

    plan_store = StepPlanStore(output / CHECKPOINT_FOLDER / "steps", pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query runs in a cloned session, so this does not affect the caller's configuration.
        for name, value in _BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(name, value)
        with staging_scope():
            for step_id, step_df in plan_store.unfinished(batch_id, batch_df):
                _run_step(MicroBatch(step_id, step_df), handler)

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", str(output / CHECKPOINT_FOLDER))
        .trigger(**pace.trigger())
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _run_step(batch: MicroBatch, handler: BatchHandler) -> None:
    with staging_scope():
        try:
            write_batch(batch.id, handler(batch))
        finally:
            for cached_df in reversed(batch.cached):
                cached_df.unpersist()
