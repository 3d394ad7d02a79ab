"""Consumers that read each group's assigned partitions, with different strategies for choosing start offsets.

They write trace_lines and offset_commits, so their output folder can be another job's ``bookkeeping_dir``. Streaming
jobs reload the assignments on every start: they catch up on newly assigned partitions and stop reading revoked ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.expressions import first_matching_status
from logloom.functions.positions import format_position
from logloom.model import GROUP_PARTITION_KEY
from logloom.operators import bookkeeping, spans
from logloom.operators.seeking import join_start_offsets, build_seek_filter
from logloom.paths import SharedPath
from logloom.plans import running
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import resolve_output_folder
from logloom.sinks.bookkeeping import TraceLinesTable
from logloom.sinks.tables import BatchTable, SnapshotTable, write_batch
from logloom.sources.pace import DRAIN, IN_OFFSET_ORDER, Pace
from logloom.sources.tables import read_table
from logloom.streaming.batches import SETUP_FOLDER
from logloom.streaming.groups import GroupConsumer, RebalancingConsumer

# Sentinel start_offset for the end of a partition. Null and other negative values mean the earliest offset.
_LATEST_OFFSET = -1

_START_OFFSETS_SCHEMA = (
    "consumer_group STRING, topic STRING, partition_no INT, start_offset BIGINT"
)


def consume_from_last_commit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    commits_from: str | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Resume each group from its last committed offsets, or from the earliest offset, and commit its progress.

    ``commits_from`` is the output folder of a previous job whose commits override those in the data folder.
    Use it to migrate the groups to a new job without the previous job's checkpoint.
    """
    commits = bookkeeping.get_latest_commits(
        read_table(spark, data_dir, "offset_commits")
    )
    if commits_from is not None:
        previous_job_commits = GroupConsumer(
            SharedPath(spark, commits_from)
        ).next_offsets()
        commits = bookkeeping.upsert_commits(commits, previous_job_commits)
    start_offsets_df = (
        bookkeeping.get_assigned_partitions(
            read_table(spark, data_dir, "assignment_changes")
        )
        .join(commits, list(GROUP_PARTITION_KEY), "left")
        .withColumnRenamed("committed_offset", "start_offset")
    )
    consumer = GroupConsumer(resolve_output_folder(spark, output_dir))
    consumer.run(data_dir, start_offsets_df, pace)
    return consumer.records.read().select(
        *GROUP_PARTITION_KEY,
        "log_offset",
        "start_offset",
        F.length("record_value").alias("value_bytes"),
    )


def consume_from_saved_trace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bookkeeping_dir: str | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Resume each group after the last position in its trace, and save each record with its trace line.

    After a crash, the trace reflects what was saved more accurately than the commits. Without a trace line, fall back
    to the last commit, then the earliest offset. Lines that are not valid positions go to ``setup/quarantine``.
    """
    output = resolve_output_folder(spark, output_dir)
    invalid_lines = bookkeeping.get_invalid_lines(
        read_table(spark, bookkeeping_dir or data_dir, "trace_lines")
    )
    SnapshotTable(output / SETUP_FOLDER / "quarantine").replace(invalid_lines)
    start_offsets_df = _read_assigned_offsets(
        spark, data_dir, bookkeeping_dir or data_dir
    ).select(
        *GROUP_PARTITION_KEY,
        F.coalesce(F.col("saved_offset") + 1, "committed_offset").alias("start_offset"),
        first_matching_status(
            "earliest",
            trace=F.isnotnull("saved_offset"),
            commit=F.isnotnull("committed_offset"),
        ).alias("start_source"),
    )
    consumer = GroupConsumer(output)
    consumer.run(data_dir, start_offsets_df, pace)
    return consumer.records.read().select(
        *GROUP_PARTITION_KEY,
        "log_offset",
        "start_source",
        format_position().alias("trace_line"),
        F.length("record_value").alias("value_bytes"),
    )


def consume_across_rebalances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = IN_OFFSET_ORDER,
) -> DataFrame:
    """Consume across the full assignment history, with each member resuming from the end of its group's trace.

    A record is saved once per group, by the first member that still owns its partition once it and all earlier records
    have arrived. Each assignment span commits what it saved; resumed_after is the last offset of the preceding spans.
    """
    consumer = RebalancingConsumer(resolve_output_folder(spark, output_dir))
    consumer.run(
        data_dir,
        spans.build_assignment_spans(read_table(spark, data_dir, "assignment_changes")),
        pace,
    )
    return lookup_join(
        consumer.records.read(),
        spans.with_resumed_after(consumer.span_commits.read()),
        spans.SPAN_KEY,
    ).select(
        *GROUP_PARTITION_KEY,
        "log_offset",
        "change_id",
        "member_name",
        "resumed_after",
        format_position().alias("trace_line"),
        F.length("record_value").alias("value_bytes"),
    )


def consume_from_explicit_offsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start_offsets: Sequence[tuple[str, str, int, int | None]] | None = None,
) -> DataFrame:
    """Replay or backfill partitions from explicit start offsets, ignoring commits.

    ``start_offsets`` are (consumer group, topic, partition, offset) tuples and default to those of the current
    assignments. Records are written to the ``records`` table, numbered in read order, and their positions to
    ``trace_lines``. Each output folder holds a single replay: a rerun completes any missing writes, and raises
    ``FileExistsError`` if it requests different start offsets.
    """
    output = resolve_output_folder(spark, output_dir)
    if start_offsets is None:
        start_offsets_df = bookkeeping.get_assigned_partitions(
            read_table(spark, data_dir, "assignment_changes"), "start_offset"
        )
    else:
        start_offsets_df = spark.createDataFrame(start_offsets, _START_OFFSETS_SCHEMA)
    offset = F.col("start_offset")
    requested_df = start_offsets_df.where(
        ~offset.eqNullSafe(_LATEST_OFFSET)
    ).withColumn("start_offset", F.when(offset >= 0, offset))
    offsets_table = BatchTable(output / "starts")
    if (
        offsets_table.has(0)
        and not requested_df.subtract(offsets_table.read())
        .union(offsets_table.read().subtract(requested_df))
        .isEmpty()
    ):
        raise FileExistsError(f"{output} holds a replay from other start offsets")
    offsets_table.write(0, requested_df)
    start_offsets_df = offsets_table.read()
    replay_df = join_start_offsets(
        read_table(spark, data_dir, "topic_log").where(
            build_seek_filter(start_offsets_df)
        ),
        start_offsets_df,
    )

    records_table = BatchTable(output / "records")
    records_table.write(
        0,
        running.number(
            replay_df,
            GROUP_PARTITION_KEY,
            ["log_offset"],
            "read_no",
            start=1,
            distinct=True,
        ),
    )
    TraceLinesTable(output).write(0, records_table.read())
    return records_table.read().select(
        *GROUP_PARTITION_KEY,
        "log_offset",
        "read_no",
        F.hex("record_key").alias("key_hex"),
        F.length("record_value").alias("value_bytes"),
    )


def recover_commits_after_crash(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bookkeeping_dir: str | None = None,
    lookback: int = 20,
) -> DataFrame:
    """Reset each assigned partition's commit to the offset after its last saved record, so no record is replayed.

    The ``current_commits`` table is seeded from the latest commits, and the resume offsets are upserted into it.
    Other partitions are unchanged, and reruns are idempotent. The result also counts the offsets each reset covers,
    looking back at most ``lookback`` offsets where there was no commit, and flags resets that rewind.
    """
    output = resolve_output_folder(spark, output_dir)
    saved = F.col("saved_offset")
    committed = F.col("committed_offset")
    base_offset = F.least(
        F.coalesce(committed, F.greatest(saved - lookback, F.lit(0))), saved
    )
    offset_resets = (
        _read_assigned_offsets(spark, data_dir, bookkeeping_dir or data_dir)
        .where(F.isnotnull(saved))
        .withColumns(
            {
                "first_commit": base_offset + 1,
                "commit_count": saved - base_offset + 1,
                "resume_offset": saved + 1,
                "rewinds": F.coalesce(committed > saved + 1, F.lit(False)),
            }
        )
    )
    commits_table = SnapshotTable(output / "current_commits")
    recoveries_table = BatchTable(output / "recoveries")
    batch_id = commits_table.next_batch_id()
    invalid_lines = bookkeeping.get_invalid_lines(
        read_table(spark, bookkeeping_dir or data_dir, "trace_lines")
    )
    write_batch(
        batch_id,
        {
            SnapshotTable(output / "quarantine"): invalid_lines,
            recoveries_table: offset_resets,
        },
    )

    offset_resets = recoveries_table.read_batch(batch_id)
    commits = commits_table.before(batch_id)
    if commits is None:
        commits = bookkeeping.get_latest_commits(
            read_table(spark, bookkeeping_dir or data_dir, "offset_commits")
        )
    resume_offsets = offset_resets.select(
        *GROUP_PARTITION_KEY, F.col("resume_offset").alias("committed_offset")
    )
    commits_table.write(batch_id, bookkeeping.upsert_commits(commits, resume_offsets))
    return offset_resets


def _read_assigned_offsets(
    spark: SparkSession, data_dir: str, bookkeeping_dir: str
) -> DataFrame:
    """Return the assigned partitions with their saved_offset and committed_offset, each null if missing."""
    saved_offsets = bookkeeping.last_saved(
        bookkeeping.parse_trace_positions(
            read_table(spark, bookkeeping_dir, "trace_lines")
        )
    )
    commits = bookkeeping.get_latest_commits(
        read_table(spark, bookkeeping_dir, "offset_commits")
    )
    return (
        bookkeeping.get_assigned_partitions(
            read_table(spark, data_dir, "assignment_changes")
        )
        .join(saved_offsets, list(GROUP_PARTITION_KEY), "left")
        .join(commits, list(GROUP_PARTITION_KEY), "left")
    )
