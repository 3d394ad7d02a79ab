"""Jobs that order events by their producer-assigned sequence numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.expressions import first_matching_status, explode_one_or_two
from logloom.functions.times import micros_between
from logloom.jobs.ordering._inputs import read_valid_sequenced_events
from logloom.model import ARRIVAL_ORDER, EVENT_POSITION_KEY
from logloom.operators import number_sets, sequences
from logloom.plans import running
from logloom.plans.workspace import resolve_output_folder
from logloom.sources.pace import IN_ARRIVAL_ORDER, Pace
from logloom.sources.tables import stream_table, deduplicate_by_position
from logloom.streaming.batches import run_batches
from logloom.streaming.sequence_buffer import SequenceBuffer

_PRODUCER_KEY = ("producer_id",)


def sequence_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored event as released in sequence (with its release time), waiting on a gap, or a duplicate."""
    events = read_valid_sequenced_events(spark, data_dir)
    release_times = sequences.with_release(
        _first_arrivals(events), _PRODUCER_KEY
    ).select(
        *EVENT_POSITION_KEY,
        F.lit(True).alias("is_counted"),
        F.col("released_at").alias("released_ts"),
    )
    outcome = first_matching_status(
        "released", duplicate=F.isnull("is_counted"), waiting=F.isnull("released_ts")
    )
    # Deduplicating redeliveries by position leaves the rows already partitioned by the join key.
    return (
        events.dropDuplicates(list(EVENT_POSITION_KEY))
        .join(release_times, list(EVENT_POSITION_KEY), "left")
        .select(
            *EVENT_POSITION_KEY,
            "producer_id",
            "seq_no",
            "event_name",
            outcome.alias("outcome"),
            "released_ts",
            micros_between("arrival_ts", "released_ts").alias("wait_us"),
        )
    )


def sequence_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each producer's events into epochs at every sequence reset to 0, and count released events per epoch."""
    epoch_key = [*_PRODUCER_KEY, "epoch"]
    events = deduplicate_by_position(
        read_valid_sequenced_events(spark, data_dir).drop("event_name")
    )
    agg_exprs = (F.count("*").alias("events"), F.min("arrival_ts").alias("first_ts"))
    bitmaps = number_sets.pack_bitmaps(
        sequences.with_epoch(events, _PRODUCER_KEY), epoch_key, "seq_no", *agg_exprs
    )
    distinct_count = F.sum(F.bit_count("bits"))
    released_count = F.sum("unbroken")
    return (
        number_sets.with_contiguous_count(bitmaps, epoch_key)
        .groupBy(*epoch_key)
        .agg(
            F.min("first_ts").alias("started_ts"),
            F.sum("events").alias("events"),
            F.max(number_sets.highest_set_number(F.col("bits"))).alias("highest_seq"),
            released_count.alias("released"),
            (distinct_count - released_count).alias("waiting"),
            (F.sum("events") - distinct_count).alias("duplicates"),
        )
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing sequence ranges each producer must resend, and how many events each gap blocks."""
    return sequences.find_sequence_gaps(
        read_valid_sequenced_events(spark, data_dir), _PRODUCER_KEY
    )


def sequence_release_with_timeout(
    spark: SparkSession, data_dir: str, *, timeout_s: float = 30
) -> DataFrame:
    """Release events in sequence order, skipping a gap after ``timeout_s`` so a lost event cannot block forever."""
    return sequences.release_with_timeout(
        read_valid_sequenced_events(spark, data_dir), _PRODUCER_KEY, timeout_s
    )


def sequence_standby_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each producer's peak standby buffer size and maximum wait time, to size consumer state."""
    arrival = F.struct(*ARRIVAL_ORDER)
    released_at = F.col("released_at")
    size_delta = F.col("change")
    is_buffered = ~released_at.eqNullSafe(arrival)
    # A buffered event changes the buffer size by +1 at its own arrival and by -1 at the arrival that releases it.
    buffer_deltas = (
        sequences.with_release(
            _first_arrivals(read_valid_sequenced_events(spark, data_dir)),
            _PRODUCER_KEY,
            arrival=arrival,
        )
        .withColumn(
            "change",
            explode_one_or_two(
                is_buffered.cast("int"),
                F.lit(-1),
                is_buffered & F.isnotnull(released_at),
            ),
        )
        .withColumn("at", F.when(size_delta < 0, released_at).otherwise(arrival))
        .withColumn("wait_us", micros_between("arrival_ts", "released_at.arrival_ts"))
        .select(*_PRODUCER_KEY, "seq_no", "change", "wait_us", "at.*")
    )
    buffer_sizes = running.with_running_aggregates(
        buffer_deltas,
        _PRODUCER_KEY,
        [*ARRIVAL_ORDER, "seq_no"],
        waiting=running.total(size_delta),
    )
    first_peak = F.min(
        F.when(size_delta > 0, F.struct(-F.col("waiting"), "arrival_ts"))
    )
    return buffer_sizes.groupBy(*_PRODUCER_KEY).agg(
        F.max("waiting").alias("peak_waiting"),
        first_peak["arrival_ts"].alias("peak_ts"),
        F.sum(size_delta).alias("final_waiting"),
        F.max("wait_us").alias("max_wait_us"),
    )


def sequence_standby_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = IN_ARRIVAL_ORDER
) -> DataFrame:
    """Stream events to the ``released`` table as sequence gaps are filled, and return the events still buffered.

    A redelivery repeats a sequence number, so the buffer drops it like any other duplicate.
    """
    output = resolve_output_folder(spark, output_dir)
    buffer = SequenceBuffer(output, _PRODUCER_KEY, restarts=False)
    events = sequences.filter_valid_sequence_events(
        stream_table(spark, data_dir, "sequenced_events", pace)
    )
    run_batches(events, lambda batch: buffer.step(batch, batch.rows), output, pace)
    return buffer.standby().select(
        "producer_id",
        "seq_no",
        "event_name",
        F.col("arrival_ts").alias("waiting_since"),
        "awaited_seq",
    )


def _first_arrivals(events: DataFrame) -> DataFrame:
    return sequences.deduplicate_by_first_arrival(
        events.drop("event_name"), _PRODUCER_KEY
    )
