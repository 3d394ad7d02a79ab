"""Consumers that maintain tables from raw records: log lines, full records, latest per key and per-minute totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.binary import utf8_text
from logloom.functions.positions import format_position
from logloom.functions.times import minute_start, plus_seconds
from logloom.model import ARRIVAL_ORDER, DEFAULT_DELAY_S, POSITION_KEY
from logloom.plans.workspace import resolve_output_folder
from logloom.sinks.bookkeeping import TraceLinesTable
from logloom.sinks.tables import BatchTable, UpsertTable
from logloom.sources.pace import DRAIN, Pace
from logloom.sources.subscription import Source, subscribe
from logloom.sources.tables import stream_table
from logloom.streaming.batches import MicroBatch, BatchOutputs, run_batches
from logloom.streaming.consumer import consume


def consume_and_log_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subscription: Sequence[str] = ("notes", "^audit.*[Tt]opic"),
    source: Source | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Write one log line per record of the subscribed topics to ``lines``, hex-encoding non-text values."""
    output = resolve_output_folder(spark, output_dir)
    lines_table = BatchTable(output / "lines")
    text = utf8_text(F.coalesce("record_value", F.lit(b"")))
    line = F.concat(
        F.lit("Message on "),
        format_position(),
        F.lit(": "),
        F.coalesce(text, F.hex("record_value")),
    )
    columns = [
        *POSITION_KEY,
        line.alias("log_line"),
        F.isnotnull(text).alias("is_text"),
    ]

    stream_df = subscribe(spark, data_dir, subscription, pace, source).select(
        *POSITION_KEY, "arrival_ts", "record_value"
    )
    consume(
        stream_df,
        lambda batch: {lines_table: batch.rows.select(*columns)},
        output,
        pace,
    )
    return lines_table.read()


def save_records_exactly_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    consumer_group: str = "archive",
    pace: Pace = DRAIN,
) -> DataFrame:
    """Save records to ``records`` and positions to ``trace_lines`` exactly once, despite redeliveries and crashes."""
    output = resolve_output_folder(spark, output_dir)
    records_table = BatchTable(output / "records", partition_by=["topic"])
    trace_table = TraceLinesTable(output)

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        return {
            records_table: batch.rows.withColumn("trace_line", format_position()),
            trace_table: batch.rows.withColumn("consumer_group", F.lit(consumer_group)),
        }

    consume(
        stream_table(spark, data_dir, "topic_log", pace), process_batch, output, pace
    )
    key_hex = F.hex("record_key").alias("key_hex")
    value_sha256 = F.sha2("record_value", 256).alias("value_sha256")
    return records_table.read().select(
        *POSITION_KEY, "event_ts", key_hex, value_sha256, "trace_line"
    )


def upsert_latest_per_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Upsert the latest record per key into the ``latest`` table, ordering by event time and then by arrival.

    A tombstone deletes its key. It is retained as a row with a null value, so a late-arriving older record
    cannot restore the key. Selecting the latest record is idempotent, so redeliveries need no deduplication.
    """
    output = resolve_output_folder(spark, output_dir)
    order_cols = ("effective_ts", *ARRIVAL_ORDER)

    def get_latest_records(records: DataFrame) -> DataFrame:
        latest_record = F.max_by(
            F.struct(*order_cols, "record_value", "headers"), F.struct(*order_cols)
        )
        return (
            records.groupBy("topic", "record_key")
            .agg(latest_record.alias("it"))
            .select("topic", "record_key", "it.*")
        )

    latest_table = UpsertTable(output / "latest", get_latest_records)
    keyed_records = (
        stream_table(spark, data_dir, "topic_log", pace)
        .where(F.isnotnull("record_key"))
        .withColumn("effective_ts", F.coalesce("event_ts", "arrival_ts"))
        .drop("event_ts")
    )
    run_batches(keyed_records, lambda batch: {latest_table: batch.rows}, output, pace)
    return (
        latest_table.read()
        .where(F.isnotnull("record_value"))
        .select(
            "topic",
            F.hex("record_key").alias("key_hex"),
            "partition_no",
            "log_offset",
            "effective_ts",
            F.sha2("record_value", 256).alias("value_sha256"),
        )
    )


def throughput_per_minute_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    late_after_s: float = DEFAULT_DELAY_S,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Count records and bytes per topic and event-time minute in ``minutes``; late records update their window."""
    output = resolve_output_folder(spark, output_dir)
    metric_cols = ("records", "value_bytes", "late_records")
    minutes_table = UpsertTable(
        output / "minutes",
        lambda df: df.groupBy("topic", "minute_ts").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        ),
    )
    stream_df = stream_table(spark, data_dir, "topic_log", pace).select(
        *POSITION_KEY,
        "arrival_ts",
        minute_start(F.coalesce("event_ts", "arrival_ts")).alias("minute_ts"),
        F.lit(1).alias("records"),
        F.coalesce(F.length("record_value"), F.lit(0)).alias("value_bytes"),
        F.when(F.col("arrival_ts") > plus_seconds("event_ts", late_after_s), 1)
        .otherwise(0)
        .alias("late_records"),
    )
    consume(
        stream_df,
        lambda batch: {
            minutes_table: batch.rows.select("topic", "minute_ts", *metric_cols)
        },
        output,
        pace,
    )
    return minutes_table.read()
