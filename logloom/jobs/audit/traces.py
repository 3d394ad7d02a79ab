"""Jobs that audit the trace, where each consumer group logs the position of every record it has saved.

``bookkeeping_dir`` overrides ``data_dir`` for trace_lines and offset_commits, e.g. to read a consumer's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import positions
from logloom.functions.expressions import first_matching_status
from logloom.model import GROUP_PARTITION_KEY, OK, PARTITION_KEY, POSITION_KEY
from logloom.operators import bookkeeping, number_sets
from logloom.operators.seeking import build_seek_filter
from logloom.plans.lookup import lookup_join, build_pushdown_filter
from logloom.plans.workspace import resolve_output_folder, stage_if_large, stage
from logloom.sinks.tables import SnapshotTable
from logloom.sources.tables import read_table, deduplicate_by_position

_GROUP_POSITION = ["consumer_group", *POSITION_KEY]


def parse_trace_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each trace line into a position and write invalid lines to ``quarantine``."""
    lines = read_table(spark, data_dir, "trace_lines")
    invalid_lines = bookkeeping.get_invalid_lines(lines)
    quarantine = SnapshotTable(
        resolve_output_folder(spark, output_dir) / "quarantine"
    ).replace(invalid_lines)
    parsed_lines = bookkeeping.parse_trace_positions(lines).select(
        "line_id",
        F.lit(OK).alias("status"),
        *POSITION_KEY,
        positions.format_position().alias("position_text")
    )
    return parsed_lines.unionByName(
        quarantine.select("line_id", "status"), allowMissingColumns=True
    )


def saved_positions(
    spark: SparkSession, data_dir: str, *, bookkeeping_dir: str | None = None
) -> DataFrame:
    """Find each group's last and highest saved offset per partition, which differ after replays and reordering."""
    saved_offsets = (
        bookkeeping.build_saved_offset_bitmaps(
            _read_trace(spark, bookkeeping_dir or data_dir)
        )
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            F.max("line_id").alias("last_line_id"),
            F.max_by("log_offset", "line_id").alias("last_saved"),
            F.max(number_sets.highest_set_number(F.col("bits"))).alias("max_saved"),
            F.sum("lines").alias("line_count"),
            F.sum(F.bit_count("bits")).alias("distinct_offsets"),
        )
    )
    assignments = bookkeeping.get_current_assignments(
        read_table(spark, data_dir, "assignment_changes")
    )
    assignment_status = assignments.select(*GROUP_PARTITION_KEY, "is_held")
    return saved_offsets.join(
        assignment_status, list(GROUP_PARTITION_KEY), "left"
    ).fillna({"is_held": False})


def unprocessed_records(
    spark: SparkSession, data_dir: str, *, bookkeeping_dir: str | None = None
) -> DataFrame:
    """List records in a group's topics that are missing from its trace; is_skipped flags those skipped on resume."""
    saved_bitmaps = stage(
        bookkeeping.build_saved_offset_bitmaps(
            _read_trace(spark, bookkeeping_dir or data_dir)
        )
    )
    log = (
        read_table(spark, data_dir, "topic_log")
        .select(*POSITION_KEY, "arrival_ts")
        .where(build_pushdown_filter(saved_bitmaps, "topic"))
    )
    log_bitmaps = number_sets.pack_bitmaps(
        log, PARTITION_KEY, "log_offset"
    ).withColumnRenamed("bits", "logged")
    missing_bitmaps = stage(
        lookup_join(
            log_bitmaps,
            saved_bitmaps.select("consumer_group", "topic").distinct(),
            ["topic"],
            spread_by="word_no",
        )
        .join(saved_bitmaps, [*GROUP_PARTITION_KEY, "word_no"], "left")
        .select(
            *GROUP_PARTITION_KEY,
            "word_no",
            F.expr("logged & ~coalesce(bits, 0)").alias("bits")
        )
        .where(F.col("bits") != 0)
    )
    # To look up arrival times, shuffle only the records in bitmap words where some group is missing an offset.
    indexed_log = log.withColumn("word_no", number_sets.word_index("log_offset"))
    word_key = [*PARTITION_KEY, "word_no"]
    arrivals = deduplicate_by_position(
        lookup_join(
            indexed_log,
            missing_bitmaps.select(*word_key).distinct(),
            word_key,
            "left_semi",
            "word_no",
        )
    )
    unsaved_records = number_sets.unpack(missing_bitmaps, "log_offset").join(
        arrivals.drop("word_no"), list(POSITION_KEY)
    )
    is_skipped = F.coalesce(F.col("log_offset") < F.col("saved_offset"), F.lit(False))
    return lookup_join(
        unsaved_records,
        bookkeeping.last_saved(saved_bitmaps),
        GROUP_PARTITION_KEY,
        "left",
    ).select(*_GROUP_POSITION, is_skipped.alias("is_skipped"), "arrival_ts")


def replayed_records(
    spark: SparkSession, data_dir: str, *, bookkeeping_dir: str | None = None
) -> DataFrame:
    """List the records up to the last saved offset that a restart from the last commit would redeliver."""
    trace = _read_trace(spark, bookkeeping_dir or data_dir)
    commits = _read_commits(spark, bookkeeping_dir or data_dir)
    replay_ranges = stage(
        bookkeeping.last_saved(trace)
        .join(commits, list(GROUP_PARTITION_KEY), "left")
        .withColumnRenamed("committed_offset", "start_offset")
    )
    in_range = "log_offset BETWEEN coalesce(start_offset, log_offset) AND saved_offset"
    save_counts = bookkeeping.times_saved(
        lookup_join(trace, replay_ranges, GROUP_PARTITION_KEY).where(in_range)
    )
    log = read_table(spark, data_dir, "topic_log").where(
        build_seek_filter(replay_ranges)
    )
    replayed = deduplicate_by_position(
        lookup_join(log, replay_ranges, PARTITION_KEY)
        .where(in_range)
        .select(*_GROUP_POSITION)
    )
    return replayed.join(save_counts, _GROUP_POSITION, "left").fillna(
        {"times_saved": 0}
    )


def processing_guarantee_audit(
    spark: SparkSession, data_dir: str, *, bookkeeping_dir: str | None = None
) -> DataFrame:
    """Determine the observed processing guarantee per group and partition from duplicate and lost records.

    Duplicates were saved more than once; lost records were committed but never saved. The trace and the log
    are compared as offset bitmaps, so each count is a count of set bits.
    """
    duplicate_bit = F.when(
        F.col("times_saved") > 1, number_sets.bit_mask("log_offset")
    ).otherwise(0)
    save_counts = bookkeeping.times_saved(
        _read_trace(spark, bookkeeping_dir or data_dir)
    )
    saved_bitmaps = stage(
        number_sets.pack_bitmaps(
            save_counts,
            GROUP_PARTITION_KEY,
            "log_offset",
            F.bit_or(duplicate_bit).alias("repeated"),
        )
    )
    log = read_table(spark, data_dir, "topic_log").where(
        build_pushdown_filter(saved_bitmaps, "topic")
    )
    log_bitmaps = stage_if_large(
        number_sets.pack_bitmaps(log, PARTITION_KEY, "log_offset")
    )
    metric_masks = {
        "saved_once": "bits & logged & ~repeated",
        "saved_repeatedly": "repeated & logged",
        "saved_behind": "bits & logged & behind",
        "not_in_log": "bits & ~logged",
    }
    commits = _read_commits(spark, bookkeeping_dir or data_dir)
    totals = (
        lookup_join(
            saved_bitmaps, commits, GROUP_PARTITION_KEY, "left", spread_by="word_no"
        )
        .join(
            log_bitmaps.withColumnRenamed("bits", "logged"),
            [*PARTITION_KEY, "word_no"],
            "left",
        )
        .withColumns(
            {
                "logged": F.coalesce("logged", F.lit(0)),
                "behind": number_sets.mask_below("committed_offset"),
            }
        )
        .groupBy(*GROUP_PARTITION_KEY, "committed_offset")
        .agg(
            *(
                F.sum(F.bit_count(F.expr(mask))).alias(name)
                for name, mask in metric_masks.items()
            )
        )
    )
    no_data_loss = F.col("lost") == 0
    no_duplicates = F.col("saved_repeatedly") == 0
    guarantee = first_matching_status(
        "neither",
        exactly_once=no_data_loss & no_duplicates,
        at_least_once=no_data_loss,
        at_most_once=no_duplicates,
    )
    return (
        bookkeeping.with_committed_record_count(totals, log_bitmaps)
        .withColumn("lost", F.col("records_behind") - F.col("saved_behind"))
        .select(
            *GROUP_PARTITION_KEY,
            "saved_once",
            "saved_repeatedly",
            "lost",
            "not_in_log",
            guarantee.alias("verdict")
        )
    )


def _read_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookkeeping.parse_trace_positions(read_table(spark, data_dir, "trace_lines"))


def _read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookkeeping.get_latest_commits(read_table(spark, data_dir, "offset_commits"))
