"""Current consumer group state, derived from assignment, commit and trace history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import positions
from logloom.model import GROUP_PARTITION_KEY, PARTITION_KEY, POSITION_KEY
from logloom.operators import number_sets
from logloom.plans import running


def get_current_assignments(changes: DataFrame) -> DataFrame:
    """Return is_held, member_name and start_offset from the latest change for each group and partition."""
    assignment = F.struct(
        (F.col("change_kind") == "assigned").alias("is_held"),
        "member_name",
        "start_offset",
    )
    latest = changes.groupBy(*GROUP_PARTITION_KEY).agg(
        F.max_by(assignment, "change_id").alias("last")
    )
    return latest.select(*GROUP_PARTITION_KEY, "last.*")


def get_assigned_partitions(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the partitions currently assigned to each group, with the given assignment columns."""
    return (
        get_current_assignments(changes)
        .where("is_held")
        .select(*GROUP_PARTITION_KEY, *columns)
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed_offset for each group and partition, or null if the last commit cleared it."""
    latest_offset = F.max_by("committed_offset", "commit_id")
    return commits.groupBy(*GROUP_PARTITION_KEY).agg(
        F.when(latest_offset >= 0, latest_offset).alias("committed_offset")
    )


def upsert_commits(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``base`` by group and partition. Both inputs hold only the latest commits."""
    return base.join(updates, list(GROUP_PARTITION_KEY), "left_anti").unionByName(
        updates
    )


def parse_trace_positions(lines: DataFrame) -> DataFrame:
    """Parse valid trace lines into line_id, consumer_group, topic, partition_no and log_offset."""
    text = F.col("line_text")
    return (
        lines.where(positions.is_position(text))
        .withColumns(positions.parse_position(text))
        .drop("line_text")
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the trace lines that are not valid positions, with their status."""
    text = F.col("line_text")
    return lines.where(~positions.is_position(text)).withColumn(
        "status", positions.line_status(text)
    )


def last_saved(trace_positions: DataFrame) -> DataFrame:
    """Return the saved_offset of the latest trace line per group and partition. It may not be the highest offset."""
    return trace_positions.groupBy(*GROUP_PARTITION_KEY).agg(
        F.max_by("log_offset", "line_id").alias("saved_offset")
    )


def times_saved(trace_positions: DataFrame) -> DataFrame:
    """Count the trace lines for each group and position."""
    return trace_positions.groupBy("consumer_group", *POSITION_KEY).agg(
        F.count("*").alias("times_saved")
    )


def build_saved_offset_bitmaps(trace_positions: DataFrame) -> DataFrame:
    """Pack each group's saved offsets into bitmaps, with the ``lines`` count and latest trace line of each word."""
    last_line = (
        F.max("line_id").alias("line_id"),
        F.max_by("log_offset", "line_id").alias("log_offset"),
    )
    return number_sets.pack_bitmaps(
        trace_positions,
        GROUP_PARTITION_KEY,
        "log_offset",
        F.count("*").alias("lines"),
        *last_line
    )


def with_running_values_at_commits(
    commits: DataFrame, records: DataFrame, **aggregates: running.RunningAggregate
) -> DataFrame:
    """Add running aggregates over each commit's partition records, evaluated at its committed_offset.

    Forward aggregates cover records below that offset and backward aggregates cover those at or above it. A null
    offset sorts before every record. The ``is_record`` column is 1 for records, so summing it counts them.

    Commits are unioned with the records and sorted, so the cost is the sum of the input sizes regardless of how
    many groups read a partition. A join would cost their product.
    """
    is_commit = F.isnotnull("consumer_group")
    combined = (
        commits.withColumn("log_offset", F.col("committed_offset"))
        .unionByName(records, allowMissingColumns=True)
        .withColumn("is_record", (~is_commit).cast("int"))
    )
    aggregated = running.with_running_aggregates(
        combined,
        PARTITION_KEY,
        ["log_offset", "is_record", "consumer_group"],
        **aggregates
    )
    return aggregated.where(is_commit).select(*commits.columns, *aggregates)


def with_committed_record_count(
    commits: DataFrame, offset_bitmaps: DataFrame
) -> DataFrame:
    """Add ``records_behind`` to each commit: the number of offsets in its partition's bitmap below committed_offset."""
    # Position each word at its highest possible offset so that it sorts before a commit only if all its offsets do.
    word_ends = offset_bitmaps.selectExpr(
        *PARTITION_KEY, "shiftleft(word_no, 6) + 63 AS log_offset", "bits"
    )
    counted = with_running_values_at_commits(
        commits, word_ends, in_whole_words=running.total(F.bit_count("bits"))
    )
    indexed_commits = counted.withColumn(
        "word_no", number_sets.word_index("committed_offset")
    )
    partial_word_count = F.bit_count(
        F.coalesce("bits", F.lit(0)).bitwiseAND(
            number_sets.mask_below("committed_offset")
        )
    )
    return indexed_commits.join(
        offset_bitmaps, [*PARTITION_KEY, "word_no"], "left"
    ).select(
        *commits.columns,
        (F.col("in_whole_words") + partial_word_count).alias("records_behind")
    )
