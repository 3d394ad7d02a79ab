"""Producers for unkeyed plain-text records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import headers, partitioners
from logloom.functions.binary import utf8_bytes
from logloom.jobs.produce._outbox import (
    DEFAULT_PARTITIONS,
    SEND_ORDER,
    publish,
    read_messages,
)
from logloom.plans import running
from logloom.plans.workspace import resolve_output_folder
from logloom.sources.pace import DRAIN, Pace
from logloom.sources.tables import stream_table
from logloom.streaming.producer import produce

_WORD_PATTERN = r"[^ \t\r\n]+"


def produce_numbered_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "notes",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish notes with their headers, appending a global sequence number so that message loss is detectable."""
    notes = read_messages(spark, data_dir, "note").select(
        *SEND_ORDER, utf8_bytes("note").alias("note"), "headers"
    )
    records = running.number(notes, [], SEND_ORDER, "message_no").select(
        *SEND_ORDER,
        "message_no",
        F.lit(topic).alias("topic"),
        (F.col("message_no") % partitions).cast("int").alias("partition_no"),
        F.concat(
            "note", F.lit(b" #"), utf8_bytes(F.col("message_no").cast("string"))
        ).alias("record_value"),
        "headers",
    )
    return publish(records, output_dir).select(
        "message_id",
        "message_no",
        F.col("record_value").cast("string").alias("value_text"),
        F.length("record_value").alias("value_bytes"),
        headers.format_headers(F.col("headers")).alias("header_text"),
    )


def produce_word_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "words",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish one record per word of each note. A note's words go to the same partition, in order."""
    records = (
        read_messages(spark, data_dir, "note")
        .select(
            *SEND_ORDER,
            F.posexplode(F.regexp_extract_all("note", F.lit(_WORD_PATTERN), 0)).alias(
                "word_no", "word"
            ),
        )
        .select(
            *SEND_ORDER,
            "word_no",
            F.lit(topic).alias("topic"),
            partitioners.uniform_partition(partitions, "message_id").alias(
                "partition_no"
            ),
            utf8_bytes("word").alias("record_value"),
        )
    )
    return publish(records, output_dir, (*SEND_ORDER, "word_no")).select(
        "message_id",
        "word_no",
        F.col("record_value").cast("string").alias("value_text"),
        "partition_no",
        "log_offset",
    )


def ingest_request_bodies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "requests",
    partitions: int = DEFAULT_PARTITIONS,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Stream request bodies from the ``pages`` table to a topic unmodified, one record per body."""
    records = stream_table(spark, data_dir, "pages", pace).select(
        "page_id",
        F.lit(topic).alias("topic"),
        partitioners.uniform_partition(partitions, "page_id").alias("partition_no"),
        utf8_bytes(F.coalesce("html", F.lit(""))).alias("record_value"),
    )
    log = produce(records, ["page_id"], resolve_output_folder(spark, output_dir), pace)
    return log.records.read().select(
        "page_id",
        F.length("record_value").alias("value_bytes"),
        F.sha2("record_value", 256).alias("value_sha256"),
        "partition_no",
        "log_offset",
    )
