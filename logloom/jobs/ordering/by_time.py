"""Jobs that order stream events by their event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.expressions import first_matching_status
from logloom.jobs.ordering._inputs import read_valid_events
from logloom.model import ARRIVAL_ORDER, DEFAULT_DELAY_S, EVENT_POSITION_KEY
from logloom.operators import event_time
from logloom.plans import running
from logloom.plans.workspace import resolve_output_folder
from logloom.sources.pace import IN_ARRIVAL_ORDER, Pace
from logloom.sources.tables import read_table, stream_table, deduplicate_by_position
from logloom.streaming.consumer import consume
from logloom.streaming.delay_buffer import EventClockBuffer

_EVENT_COLUMNS = ("event_key", "event_name", "event_ts")


def validate_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each event is valid input for a delay buffer and, if not, which validation checks it fails."""
    failure_conditions = event_time.event_validation_checks()
    return deduplicate_by_position(read_table(spark, data_dir, "stream_events")).select(
        *EVENT_POSITION_KEY,
        first_matching_status("valid", **failure_conditions).alias("verdict"),
        sum(condition.cast("int") for condition in failure_conditions.values()).alias(
            "faults"
        ),
        *_EVENT_COLUMNS,
    )


def order_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank events by event time per partition and per key, and report how far out of order each arrived."""
    events = running.apply_running_specs(
        read_valid_events(spark, data_dir, "event_key"),
        running.RunningSpec(
            ["partition_no"],
            event_time.EVENT_TIME_ORDER,
            {"partition_rank": running.count()},
        ),
        running.RunningSpec(
            ["event_key"], event_time.EVENT_TIME_ORDER, {"key_rank": running.count()}
        ),
        running.RunningSpec(
            ["event_key"], ARRIVAL_ORDER, {"arrival_rank": running.count()}
        ),
    )
    displacement = F.col("arrival_rank") - F.col("key_rank")
    return events.select(
        *EVENT_POSITION_KEY,
        "event_key",
        "partition_rank",
        "key_rank",
        displacement.alias("displacement"),
    )


def merge_partitions_by_event_time(
    spark: SparkSession, data_dir: str, *, delay_s: float = DEFAULT_DELAY_S
) -> DataFrame:
    """Number events across all partitions, both in exact event-time order and in a shared delay buffer's order."""
    events = running.apply_running_specs(
        event_time.with_wall_clock_release(read_valid_events(spark, data_dir), delay_s),
        running.RunningSpec(
            [], event_time.EVENT_TIME_ORDER, {"merged_no": running.count()}
        ),
        running.RunningSpec(
            [], event_time.WALL_CLOCK_ORDER, {"processed_no": running.count()}
        ),
    )
    return events.select(*EVENT_POSITION_KEY, "event_ts", "merged_no", "processed_no")


def delay_window_release(
    spark: SparkSession, data_dir: str, *, delay_s: float = DEFAULT_DELAY_S
) -> DataFrame:
    """Compute which arrival releases each stored event from its partition's event-time buffer, and in what order."""
    return event_time.build_release_schedule(
        read_valid_events(spark, data_dir), ["partition_no"], delay_s
    ).select(
        *EVENT_POSITION_KEY,
        "outcome",
        F.col("released_by.log_offset").alias("released_by_offset"),
        F.col("released_by.arrival_ts").alias("released_ts"),
        "release_no",
    )


def delay_window_keep_late_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delay_s: float = DEFAULT_DELAY_S,
    pace: Pace = IN_ARRIVAL_ORDER,
) -> DataFrame:
    """Reorder a stream per key within ``delay_s`` of event time; emit late events immediately, flagged is_late."""
    released = _reorder_stream(
        spark, data_dir, output_dir, pace, ["event_key"], delay_s, keep_late=True
    )
    return released.select(
        *EVENT_POSITION_KEY, *_EVENT_COLUMNS, "release_no", "is_late"
    )


def delay_window_drop_late_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delay_s: float = DEFAULT_DELAY_S,
    pace: Pace = IN_ARRIVAL_ORDER,
) -> DataFrame:
    """Reorder a stream per partition within ``delay_s``; drop late events so event time never decreases."""
    released = _reorder_stream(
        spark, data_dir, output_dir, pace, ["partition_no"], delay_s, keep_late=False
    )
    return released.select(*EVENT_POSITION_KEY, *_EVENT_COLUMNS, "release_no")


def _reorder_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    pace: Pace,
    key_cols: Sequence[str],
    delay_s: float,
    *,
    keep_late: bool,
) -> DataFrame:
    output = resolve_output_folder(spark, output_dir)
    buffer = EventClockBuffer(output, key_cols, delay_s, keep_late=keep_late)
    events = event_time.filter_valid_events(
        stream_table(spark, data_dir, "stream_events", pace)
    )
    consume(events, lambda batch: buffer.step(batch, batch.rows), output, pace)
    return buffer.released.read()
