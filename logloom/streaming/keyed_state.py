"""Table-backed keyed state. Each micro-batch shuffles and rewrites only the keys that it contains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.paths import SharedPath
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import stage_if_large
from logloom.sinks.tables import UpsertTable
from logloom.streaming.batches import MicroBatch


def get_batch_keys(batch: MicroBatch, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in ``df``. They are never computed for the first batch, which has no prior state."""
    distinct_keys = df.select(*keys).distinct()
    return stage_if_large(distinct_keys) if batch.id else distinct_keys


class HighWaterMarks(UpsertTable):
    """Tracks the maximum value of a column for each key."""

    def __init__(self, folder: SharedPath, keys: Sequence[str], column: str):
        super().__init__(
            folder, lambda df: df.groupBy(*keys).agg(F.max(column).alias(column))
        )
        self._column = column

    def of(self, batch: MicroBatch, batch_keys: DataFrame) -> DataFrame | None:
        """Return the high-water marks for ``batch_keys`` at the start of the batch, or None for the first batch."""
        marks = self.unmerged_before(batch.id)
        if marks is None:
            return None
        return self._merge(
            lookup_join(
                marks,
                batch_keys,
                batch_keys.columns,
                "left_semi",
                spread_by=self._column,
            )
        )


class HeldEvents(UpsertTable):
    """Stores buffered events as a changelog, with +1 for each insert and -1 for each delete.

    Matching entries cancel out when batches are merged, so an event that stays buffered needs no further writes.
    """

    def __init__(self, folder: SharedPath):
        super().__init__(folder, self._cancel_pairs)

    def of(self, batch: MicroBatch, batch_keys: DataFrame) -> DataFrame | None:
        """Return the buffered events for ``batch_keys``, flagged with ``was_held``, or None for the first batch."""
        changes = self.unmerged_before(batch.id)
        if changes is None:
            return None
        buffered = self._merge(
            lookup_join(changes, batch_keys, batch_keys.columns, "left_semi")
        )
        return buffered.drop("change").withColumn("was_held", F.lit(True))

    def read(self) -> DataFrame:
        return super().read().drop("change")

    @staticmethod
    def changes(df: DataFrame, columns: Sequence[str], retain: Column) -> DataFrame:
        """Return changelog rows for events whose buffered status changes from ``was_held`` to ``retain``."""
        return df.where(F.col("was_held") != retain).select(
            *columns, F.when(retain, 1).otherwise(-1).alias("change")
        )

    @staticmethod
    def replacing(buffered: DataFrame | None, retained: DataFrame) -> DataFrame:
        """Return changelog rows that replace the ``buffered`` events read by a batch with the ``retained`` events."""
        inserts = retained.withColumn("change", F.lit(1))
        return (
            inserts
            if buffered is None
            else inserts.union(buffered.select(*retained.columns, F.lit(-1)))
        )

    @staticmethod
    def _cancel_pairs(changes: DataFrame) -> DataFrame:
        event_columns = [name for name in changes.columns if name != "change"]
        return (
            changes.groupBy(*event_columns)
            .agg(F.sum("change").alias("change"))
            .where(F.col("change") != 0)
        )
