"""Consumers that reorder a topic's records by sequence number or event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.positions import format_position
from logloom.messages import ENTRY, KEYED
from logloom.model import DEFAULT_DELAY_S, EVENT_POSITION_KEY, POSITION_KEY
from logloom.operators import decoding
from logloom.operators.event_time import event_validation_checks
from logloom.operators.routing import TARGET_COLUMNS, route_records
from logloom.plans.workspace import resolve_output_folder
from logloom.sinks.bookkeeping import TraceLinesTable
from logloom.sinks.tables import BatchTable
from logloom.sources.pace import IN_ARRIVAL_ORDER, Pace
from logloom.sources.subscription import Source, subscribe
from logloom.sources.tables import read_table
from logloom.streaming.batches import MicroBatch, BatchOutputs
from logloom.streaming.consumer import consume
from logloom.streaming.delay_buffer import WallClockBuffer
from logloom.streaming.sequence_buffer import SequenceBuffer

_EVENT_COLUMNS = ("event_key", "event_name", "event_ts")
_RELEASE_COLUMNS = ("released_ts", "is_late", "release_no")


def consume_in_sequence_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "ledger-seq",
    consumer_group: str = "ledger",
    source: Source | None = None,
    pace: Pace = IN_ARRIVAL_ORDER,
) -> DataFrame:
    """Save each producer's records in sequence order without gaps, regardless of source partition.

    The record key identifies the producer, and each sequence number 0 starts a new epoch. A record is written to
    ``released``, and its position to ``trace_lines``, once all lower sequence numbers in its epoch are released.
    """
    output_path = resolve_output_folder(spark, output_dir)
    buffer = SequenceBuffer(output_path, ["record_key"], restarts=True)
    trace = TraceLinesTable(
        output_path, order=("released_ts", "epoch", "seq_no", *EVENT_POSITION_KEY)
    )
    quarantine = BatchTable(output_path / "quarantine")

    def decode_and_validate(records: DataFrame) -> DataFrame:
        entries = decoding.decode_after_fixed_header(records, ENTRY)
        return decoding.with_checks(
            entries,
            no_key=F.isnull("record_key"),
            negative_seq=F.col("message.seq") < 0,
        )

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        entries = decoding.accepted(batch.rows).select(
            *POSITION_KEY,
            "arrival_ts",
            "record_key",
            F.col("message.seq").alias("seq_no"),
            "message.name",
        )
        outputs = buffer.step(batch, entries)
        released_records = outputs[buffer.released].withColumn(
            "consumer_group", F.lit(consumer_group)
        )
        return {
            **outputs,
            trace: released_records,
            quarantine: decoding.get_quarantined_records(batch.rows),
        }

    consume(
        subscribe(spark, data_dir, [topic], pace, source),
        process_batch,
        output_path,
        pace,
        decode=decode_and_validate,
    )
    return buffer.released.read().select(
        F.hex("record_key").alias("key_hex"),
        "epoch",
        "seq_no",
        "name",
        "released_ts",
        format_position().alias("trace_line"),
    )


def consume_in_event_time_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "site-keyed",
    delay_s: float = DEFAULT_DELAY_S,
    source: Source | None = None,
    pace: Pace = IN_ARRIVAL_ORDER,
) -> DataFrame:
    """Buffer each partition's events until ``delay_s`` after their event time, then emit them in event-time order.

    Events that arrive after that deadline are emitted immediately and flagged is_late. Records that cannot be
    decoded, or are missing a key, name or event time, go to ``quarantine``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    buffer = WallClockBuffer(output_path, ["partition_no"], delay_s)
    quarantine = BatchTable(output_path / "quarantine")

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        events = decoding.accepted(batch.rows).select(
            *EVENT_POSITION_KEY, *_EVENT_COLUMNS, "arrival_ts"
        )
        return {
            **buffer.step(batch, events),
            quarantine: decoding.get_quarantined_records(batch.rows),
        }

    consume(
        subscribe(spark, data_dir, [topic], pace, source),
        process_batch,
        output_path,
        pace,
        decode=_decode_events,
    )
    return buffer.drained().select(
        *EVENT_POSITION_KEY, *_EVENT_COLUMNS, *_RELEASE_COLUMNS
    )


def route_and_reorder_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "site-input",
    delay_s: float = DEFAULT_DELAY_S,
    source: Source | None = None,
    pace: Pace = IN_ARRIVAL_ORDER,
) -> DataFrame:
    """Decode records from multiple producers, route them by key, and emit them in event-time order per target.

    Equivalent to ``repartition_stream_by_key`` followed by ``consume_in_event_time_order``, with a shuffle
    replacing the intermediate topic. Undecodable, invalid and unrouted records go to ``quarantine``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    buffer = WallClockBuffer(
        output_path, TARGET_COLUMNS, delay_s, partition_by=TARGET_COLUMNS
    )
    quarantine = BatchTable(output_path / "quarantine")

    def decode_and_route(records: DataFrame) -> DataFrame:
        return route_records(
            _decode_events(records), read_table(spark, data_dir, "key_routes")
        )

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        events = decoding.accepted(batch.rows).select(
            *EVENT_POSITION_KEY, *TARGET_COLUMNS, *_EVENT_COLUMNS, "arrival_ts"
        )
        return {
            **buffer.step(batch, events),
            quarantine: decoding.get_quarantined_records(batch.rows),
        }

    consume(
        subscribe(spark, data_dir, [topic], pace, source),
        process_batch,
        output_path,
        pace,
        decode=decode_and_route,
    )
    return buffer.drained().select(
        *EVENT_POSITION_KEY, *TARGET_COLUMNS, *_EVENT_COLUMNS, *_RELEASE_COLUMNS
    )


def _decode_events(records: DataFrame) -> DataFrame:
    events = decoding.decode_after_fixed_header(records, KEYED).withColumns(
        {"event_key": F.col("message.key"), "event_name": F.col("message.text")}
    )
    return decoding.with_checks(events, **event_validation_checks())
