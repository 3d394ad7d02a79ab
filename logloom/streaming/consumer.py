"""Exactly-once processing of a log with at-least-once delivery."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.model import PARTITION_KEY
from logloom.operators import number_sets
from logloom.paths import SharedPath
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import stage
from logloom.sinks.tables import UpsertTable
from logloom.sources.pace import DRAIN, Pace
from logloom.sources.tables import deduplicate_by_position
from logloom.streaming.batches import (
    BatchHandler,
    MicroBatch,
    BatchOutputs,
    run_batches,
)


class OffsetTracker:
    """Tracks a consumer's processed offsets in bitmaps with one bit per offset.

    Unlike a watermark or a maximum offset, this detects redeliveries however late or out of order they are.
    Each bitmap word also stores its latest arrival time. A redelivery keeps the original arrival_ts, so
    a batch only reads words that are at least as recent as its oldest row.
    """

    def __init__(self, output: SharedPath, partition: Sequence[str] = PARTITION_KEY):
        self._partition = list(partition)
        self.table = UpsertTable(
            output / "commits",
            lambda df: self._merge(df).sortWithinPartitions("arrival_us"),
        )

    def of(self, records_df: DataFrame) -> DataFrame:
        """Return the bitmap rows to write to ``table`` to commit the given records."""
        return records_df.select(
            *self._partition,
            number_sets.word_index("log_offset"),
            number_sets.bit_mask("log_offset").alias("bits"),
            F.unix_micros("arrival_ts").alias("arrival_us"),
        )

    def unhandled(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Return the deduplicated records in ``df`` that no earlier batch has committed."""
        return deduplicate_by_position(self.without_handled(batch_id, df))

    def without_handled(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Filter out rows committed by earlier batches, merging only the bitmap words that cover the input offsets."""
        bitmaps_df = self.table.unmerged_before(batch_id)
        word_key = [*self._partition, "word_no"]
        if bitmaps_df is None:
            return df
        words_df = stage(
            self.of(df).groupBy(*word_key).agg(F.min("arrival_us").alias("arrival_us"))
        )
        recent_df = bitmaps_df.where(
            F.col("arrival_us") >= F.lit(words_df.agg(F.min("arrival_us")).first()[0])
        )
        merged_df = self._merge(
            lookup_join(
                recent_df,
                words_df.select(*word_key),
                word_key,
                "left_semi",
                spread_by="word_no",
            )
        )
        return number_sets.anti_join_bitmaps(
            df, merged_df, self._partition, "log_offset"
        )

    def committed_offsets(self) -> DataFrame:
        """Return each partition's committed_offset: the highest processed offset plus one."""
        last_offset = F.max(number_sets.highest_set_number(F.col("bits")))
        return (
            self.table.read()
            .groupBy(*self._partition)
            .agg((last_offset + 1).alias("committed_offset"))
        )

    def _merge(self, bitmaps_df: DataFrame) -> DataFrame:
        return bitmaps_df.groupBy(*self._partition, "word_no").agg(
            F.bit_or("bits").alias("bits"), F.max("arrival_us").alias("arrival_us")
        )


def consume(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: SharedPath,
    pace: Pace = DRAIN,
    *,
    seek: Callable[[DataFrame], DataFrame] | None = None,
    decode: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Pass each record to ``handler`` once, committing its offset after the handler's outputs are written.

    ``seek`` filters out rows before the consumer's start position, ahead of any shuffle. ``decode`` adds
    columns and must keep every record; its result is cached and passed to ``handler`` as ``batch.rows``.
    If the handler fails, nothing in the batch is committed and the next run retries it.
    """
    tracker = OffsetTracker(
        output, [name for name in PARTITION_KEY if name in stream_df.columns]
    )

    def process_new_records(batch: MicroBatch) -> BatchOutputs:
        records_df = tracker.unhandled(
            batch.id, seek(batch.rows) if seek else batch.rows
        )
        records_df = batch.cache(decode(records_df) if decode else records_df)
        return {
            **handler(replace(batch, rows=records_df)),
            tracker.table: tracker.of(records_df),
        }

    run_batches(stream_df, process_new_records, output, pace)
