"""Serve multiple consumer groups in a single pass over the log, using their partition assignments at startup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.model import GROUP_PARTITION_KEY, PARTITION_KEY
from logloom.operators import spans
from logloom.operators.bookkeeping import upsert_commits
from logloom.operators.seeking import (
    join_start_offsets,
    build_seek_filter,
    filter_by_start_offsets,
)
from logloom.paths import SharedPath
from logloom.plans.lookup import build_pushdown_filter
from logloom.plans.workspace import stage, staging_scope
from logloom.sinks.bookkeeping import OffsetCommitsTable, TraceLinesTable
from logloom.sinks.tables import (
    CHECKPOINT_FOLDER,
    BatchTable,
    SnapshotTable,
    write_batch,
)
from logloom.sources.pace import Pace
from logloom.sources.tables import read_table, stream_table, deduplicate_by_position
from logloom.streaming.batches import (
    SETUP_FOLDER,
    MicroBatch,
    BatchOutputs,
    run_batches,
)
from logloom.streaming.consumer import OffsetTracker
from logloom.streaming.keyed_state import HighWaterMarks


class GroupConsumer:
    """Writes ``records``, ``trace_lines``, ``offset_commits`` and ``group_commits`` for all groups from one stream.

    Each batch of records is written first and the other tables are derived from it, so crash recovery does not need
    to reread the log. The trace is also stored as packed offset sets, which let a restart skip exactly the records
    that a group has already saved.
    """

    def __init__(self, output: SharedPath):
        self._output = output
        self._held = SnapshotTable(output / SETUP_FOLDER / "held")
        self._saved = OffsetTracker(output, GROUP_PARTITION_KEY)
        self.records = BatchTable(output / "records")
        self.trace = TraceLinesTable(output)
        self.commits = OffsetCommitsTable(output)
        self.group_commits = HighWaterMarks(
            output / "group_commits", GROUP_PARTITION_KEY, "committed_offset"
        )

    def run(self, data_dir: str, assignments: DataFrame, pace: Pace) -> None:
        """Consume the partitions in ``assignments`` from the log in ``data_dir``, each from its start_offset.

        A partition that remains assigned from the previous run keeps its original start offset. A newly assigned
        partition is first backfilled from the stored log, because the stream has already moved past those records.
        Revoked partitions are left untouched.
        """
        spark = self._output.spark
        run_id = self._held.next_batch_id()
        previous = self._held.before(run_id)
        with staging_scope():
            self._complete()
            if previous is not None:
                assignments = stage(self._continued(assignments, previous))
                added = stage(assignments.subtract(previous))
                if (self._output / CHECKPOINT_FOLDER).exists() and not added.isEmpty():
                    self._save(
                        self._deal(
                            read_table(spark, data_dir, "topic_log").where(
                                self._wanted(added)
                            ),
                            added,
                        )
                    )
            self._held.write(run_id, assignments)
        assignments = self._held.read()
        log = stream_table(spark, data_dir, "topic_log", pace).where(
            self._wanted(assignments)
        )
        run_batches(
            log, lambda batch: self._handle(batch, assignments), self._output, pace
        )

    def next_offsets(self) -> DataFrame:
        """Return committed_offset per group and partition, defaulting to the start offset if nothing was consumed."""
        start_offsets = self._held.read().select(
            *GROUP_PARTITION_KEY, F.col("start_offset").alias("committed_offset")
        )
        return upsert_commits(start_offsets, self.group_commits.read())

    def _continued(self, assignments: DataFrame, previous: DataFrame) -> DataFrame:
        keys = list(GROUP_PARTITION_KEY)
        return previous.join(assignments, keys, "left_semi").unionByName(
            assignments.join(previous, keys, "left_anti")
        )

    def _wanted(self, assignments: DataFrame) -> Column:
        return build_seek_filter(assignments)

    def _deal(self, records: DataFrame, assignments: DataFrame) -> DataFrame:
        """Fan out records to one row per record and consuming group."""
        return join_start_offsets(
            deduplicate_by_position(filter_by_start_offsets(records, assignments)),
            assignments,
        )

    def _handle(self, batch: MicroBatch, assignments: DataFrame) -> BatchOutputs:
        self._save(self._deal(batch.rows, assignments))
        return {}

    def _save(self, assigned_records: DataFrame) -> None:
        batch_id = self.records.next_batch_id()
        self.records.write(
            batch_id, self._saved.without_handled(batch_id, assigned_records)
        )
        self._complete()

    def _complete(self) -> None:
        batch_id = self.records.next_batch_id() - 1
        if batch_id >= 0:
            write_batch(batch_id, self._bookkeeping(self.records.read_batch(batch_id)))

    def _bookkeeping(self, records: DataFrame) -> BatchOutputs:
        commits = records.groupBy(*GROUP_PARTITION_KEY).agg(
            (F.max("log_offset") + 1).alias("committed_offset")
        )
        offset_sets = self._saved.of(records)
        return {
            self.trace: records,
            self.commits: commits,
            self.group_commits: commits,
            self._saved.table: offset_sets,
        }


class RebalancingConsumer(GroupConsumer):
    """Treats ``assignments`` as the spans of an assignment history and saves each record under its matching span."""

    def __init__(self, output: SharedPath):
        super().__init__(output)
        self._clocks = HighWaterMarks(
            output / "partition_clocks", PARTITION_KEY, "arrival_ts"
        )
        self.span_commits = HighWaterMarks(
            output / "span_commits", spans.SPAN_KEY, "committed_offset"
        )

    def _continued(self, assignments: DataFrame, previous: DataFrame) -> DataFrame:
        return assignments

    def _wanted(self, assignments: DataFrame) -> Column:
        return build_pushdown_filter(assignments, "topic")

    def _deal(self, records: DataFrame, assignments: DataFrame) -> DataFrame:
        return spans.assign_records_to_spans(records, assignments)

    def _handle(self, batch: MicroBatch, assignments: DataFrame) -> BatchOutputs:
        self._save(
            spans.assign_records_to_spans(
                batch.rows, assignments, self._clocks.before(batch.id)
            )
        )
        return {self._clocks: batch.rows.select(*PARTITION_KEY, "arrival_ts")}

    def _bookkeeping(self, records: DataFrame) -> BatchOutputs:
        commits = records.groupBy(*spans.SPAN_KEY).agg(
            (F.max("log_offset") + 1).alias("committed_offset")
        )
        return {
            **super()._bookkeeping(records),
            self.commits: commits,
            self.span_commits: commits,
        }
