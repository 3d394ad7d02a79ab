"""Reorder buffer that holds each streamed event until all lower sequence numbers have arrived."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators import sequences
from logloom.paths import SharedPath
from logloom.plans.lookup import lookup_join
from logloom.sinks.tables import BatchTable
from logloom.streaming.batches import MicroBatch, BatchOutputs
from logloom.streaming.keyed_state import HeldEvents, HighWaterMarks, get_batch_keys


class SequenceBuffer:
    """Maintains the ``released`` and ``waiting`` tables, and a cursor with each writer's next sequence number.

    Adds an epoch to every event and released_ts to released events. If ``restarts`` is False, the epoch is always 1
    and a repeated sequence number 0 is a duplicate. If it is True, every 0 starts a new epoch. Gaps in a closed epoch
    can never be filled, so its buffered events move to the ``abandoned`` table when their writer next advances.

    A writer's buffered events are read only when a batch contains its next expected sequence number. Until then new
    events are simply appended, so the buffer may contain duplicates. Reads deduplicate them, keeping the event from
    the earliest batch.
    """

    def __init__(
        self, output: SharedPath, writer_keys: Sequence[str], *, restarts: bool
    ):
        self._writer = list(writer_keys)
        self._restarts = restarts
        self._cursors = HighWaterMarks(output / "cursors", writer_keys, "cursor")
        self.released = BatchTable(output / "released")
        self.waiting = HeldEvents(output / "waiting")
        self.abandoned = BatchTable(output / "abandoned")

    def step(self, batch: MicroBatch, events: DataFrame) -> BatchOutputs:
        sequence_keys = [*self._writer, "epoch"]
        columns = [*events.columns, "epoch"]
        epoch = F.col("epoch")
        cursor_epoch = F.coalesce("cursor.epoch", F.lit(0))
        next_seq = F.when(epoch == cursor_epoch, F.col("cursor.awaited_seq")).otherwise(
            0
        )

        incoming, buffered = self._pool(batch, events)
        pending = (
            incoming if buffered is None else incoming.unionByName(buffered)
        ).where(F.col("seq_no") >= next_seq)
        deduplicated = sequences.deduplicate_by_first_arrival(
            pending, sequence_keys, "batch_id"
        )
        sequenced = batch.cache(
            sequences.with_release(deduplicated, sequence_keys, next_seq)
        )

        is_blocked = F.isnull("released_at")
        is_epoch_open = epoch >= cursor_epoch
        released = sequenced.where(~is_blocked)
        next_cursor = F.struct(epoch, (F.col("seq_no") + 1).alias("awaited_seq"))
        retained = sequenced.where(is_blocked & is_epoch_open).select(
            *columns, "batch_id"
        )
        outputs = {
            self.released: released.select(
                *columns, F.col("released_at").alias("released_ts")
            ),
            self.waiting: HeldEvents.replacing(buffered, retained),
            self._cursors: released.select(*self._writer, next_cursor.alias("cursor")),
        }
        if self._restarts:
            outputs[self.abandoned] = sequenced.where(
                is_blocked & ~is_epoch_open
            ).select(*columns)
        return outputs

    def standby(self) -> DataFrame:
        """Return the buffered events with awaited_seq, the next sequence number expected from their writer."""
        deduplicated = sequences.deduplicate_by_first_arrival(
            self.waiting.read(), [*self._writer, "epoch"], "batch_id"
        )
        buffered = self._with_cursor(
            deduplicated.drop("batch_id"), self._cursors.read()
        )
        return buffered.withColumn(
            "awaited_seq", F.coalesce("cursor.awaited_seq", F.lit(0))
        ).drop("cursor")

    def _pool(
        self, batch: MicroBatch, events: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the incoming events and the advancing writers' buffered events, with epoch, batch_id and cursor."""
        cursors = self._cursors.of(batch, get_batch_keys(batch, events, self._writer))
        incoming = self._with_cursor(events, cursors).withColumn(
            "batch_id", F.lit(batch.id).cast("bigint")
        )
        seq_no = F.col("seq_no")
        next_seq = F.coalesce("cursor.awaited_seq", F.lit(0))
        advancing = incoming.where(
            (seq_no == next_seq) | (seq_no == 0) & F.lit(self._restarts)
        )
        buffered = self.waiting.of(
            batch, get_batch_keys(batch, advancing, self._writer)
        )
        if self._restarts:
            # Sequence number 0 is released immediately, so the cursor's epoch counts the zeros the writer has sent.
            incoming = sequences.with_epoch(
                incoming, self._writer, F.coalesce("cursor.epoch", F.lit(0))
            )
        else:
            incoming = incoming.withColumn("epoch", F.lit(1).cast("bigint"))
        return incoming, (
            None
            if buffered is None
            else self._with_cursor(buffered.drop("was_held"), cursors)
        )

    def _with_cursor(self, events: DataFrame, cursors: DataFrame | None) -> DataFrame:
        if cursors is None:
            return events.withColumn(
                "cursor", F.lit(None).cast("STRUCT<epoch BIGINT, awaited_seq BIGINT>")
            )
        return lookup_join(events, cursors, self._writer, "left")
