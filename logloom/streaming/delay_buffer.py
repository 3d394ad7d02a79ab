"""Delay buffers that hold streaming events temporarily and release them in event-time order.

Each batch unions its new events with the buffered ones and schedules them using the same logic as stored events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators import event_time
from logloom.paths import SharedPath
from logloom.plans import running
from logloom.sinks.tables import BatchTable, SnapshotTable
from logloom.streaming.batches import MicroBatch, BatchOutputs
from logloom.streaming.keyed_state import HeldEvents, HighWaterMarks, get_batch_keys


class _DelayBuffer:
    """Base delay buffer. Its ``released`` table holds the event columns, is_late and a 1-based release_no per key."""

    def __init__(
        self,
        output: SharedPath,
        key_cols: Sequence[str],
        delay_s: float,
        partition_by: Sequence[str] = (),
    ):
        self._lane = list(key_cols)
        self._delay_s = delay_s
        self._counts = HighWaterMarks(output / "release_counts", key_cols, "used")
        self.released = BatchTable(output / "released", partition_by)

    def _number(
        self,
        batch: MicroBatch,
        df: DataFrame,
        keys_df: DataFrame,
        order_by: Sequence[str],
    ) -> DataFrame:
        return running.number(
            df,
            self._lane,
            order_by,
            "release_no",
            start=1,
            used=self._counts.of(batch, keys_df),
        )

    def _release(self, df: DataFrame) -> BatchOutputs:
        return {
            self.released: df,
            self._counts: df.select(*self._lane, F.col("release_no").alias("used")),
        }


class WallClockBuffer(_DelayBuffer):
    """Releases each event at the later of its arrival time and due time, recorded as released_ts.

    The stream's latest arrival_ts is used as the wall clock, so replays produce the same order. This clock
    flushes all keys, so the ``buffered`` table stays small and is overwritten by each batch. Buffered
    events carry the provisional release_no they would get if no more events arrived.
    """

    def __init__(
        self,
        output: SharedPath,
        key_cols: Sequence[str],
        delay_s: float,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(output, key_cols, delay_s, partition_by)
        self.buffered = SnapshotTable(output / "buffered")

    def step(self, batch: MicroBatch, events_df: DataFrame) -> BatchOutputs:
        buffered_df = self.buffered.before(batch.id)
        pending_df = (
            events_df
            if buffered_df is None
            else events_df.unionByName(buffered_df.select(*events_df.columns))
        )
        scheduled_df = event_time.with_wall_clock_release(pending_df, self._delay_s)
        keys_df = get_batch_keys(batch, pending_df, self._lane)
        numbered_df = batch.cache(
            self._number(batch, scheduled_df, keys_df, event_time.WALL_CLOCK_ORDER)
        )

        now_us = batch.rows.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        # Events due exactly now stay buffered, since the next batch may contain one with the same release time.
        is_buffered = F.coalesce(
            F.unix_micros("released_ts") >= F.lit(now_us), F.lit(True)
        )
        return {
            **self._release(numbered_df.where(~is_buffered)),
            self.buffered: numbered_df.where(is_buffered),
        }

    def drained(self) -> DataFrame:
        """Return all events as if the clock had advanced enough to flush the buffer. The stream remains resumable."""
        return self.released.read().unionByName(self.buffered.read())


class EventClockBuffer(_DelayBuffer):
    """Releases an event once the maximum event_ts for its key exceeds its own by more than the delay.

    The event with a key's maximum event_ts always remains in the ``buffered`` table, so the event-time
    clock needs no separate state. Keys with no new events are left unchanged.
    """

    def __init__(
        self,
        output: SharedPath,
        key_cols: Sequence[str],
        delay_s: float,
        *,
        keep_late: bool
    ):
        super().__init__(output, key_cols, delay_s)
        self._keep_late = keep_late
        self.buffered = HeldEvents(output / "buffered")

    def step(self, batch: MicroBatch, events_df: DataFrame) -> BatchOutputs:
        keys_df = get_batch_keys(batch, events_df, self._lane)
        incoming_df = events_df.withColumn("was_held", F.lit(False))
        buffered_df = self.buffered.of(batch, keys_df)
        pending_df = (
            incoming_df if buffered_df is None else incoming_df.unionByName(buffered_df)
        )

        is_late = F.col("outcome") == "late"
        is_buffered = F.col("outcome") == "buffered"
        scheduled_df = event_time.with_event_clock_outcome(
            pending_df, self._lane, self._delay_s
        )
        if not self._keep_late:
            scheduled_df = scheduled_df.where(~is_late)
        numbered_df = self._number(
            batch, scheduled_df, keys_df, event_time.EVENT_CLOCK_ORDER
        )
        numbered_df = batch.cache(
            numbered_df.select(*pending_df.columns, "outcome", "release_no")
        )
        return {
            **self._release(
                numbered_df.where(~is_buffered).select(
                    *events_df.columns, is_late.alias("is_late"), "release_no"
                )
            ),
            self.buffered: HeldEvents.changes(
                numbered_df, events_df.columns, is_buffered
            ),
        }
