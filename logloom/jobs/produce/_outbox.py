"""Shared producer helpers for reading and publishing outbox messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.catalogue import find_version, with_schema_id
from logloom.plans.workspace import resolve_output_folder
from logloom.sinks.topic_log import TopicLog
from logloom.sources.tables import read_table

DEFAULT_PARTITIONS = 4

# Sort order for publishing. A message's creation time becomes its record's event time.
SEND_ORDER = ("event_ts", "message_id")


def read_messages(spark: SparkSession, data_dir: str, *body_columns: str) -> DataFrame:
    """Read the outbox messages where at least one of ``body_columns`` is not null."""
    outbox = read_table(spark, data_dir, "outbox").withColumnRenamed(
        "created_ts", "event_ts"
    )
    return outbox.where(" OR ".join(f"{column} IS NOT NULL" for column in body_columns))


def with_latest_schema_id(
    messages: DataFrame, data_dir: str, subject: str
) -> DataFrame:
    """Add the schema_id of the subject's latest version. Return no rows if the subject has no versions."""
    catalogue = read_table(messages.sparkSession, data_dir, "schema_versions")
    return with_schema_id(messages, find_version(catalogue, subject))


def publish(
    records: DataFrame, output_dir: str | None, order_by: Sequence[str] = SEND_ORDER
) -> DataFrame:
    """Append records to the log in ``output_dir``, report their delivery, and return the stored records."""
    return TopicLog(resolve_output_folder(records.sparkSession, output_dir)).publish(
        records, order_by
    )


def record_key_as_string() -> Column:
    return F.col("record_key").cast("string").alias("record_key")


def value_hex() -> Column:
    return F.hex("record_value").alias("value_hex")
