"""JSON record producers. Null strings are written as '' and null numbers as 0."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import frames, partitioners
from logloom.functions.binary import utf8_bytes
from logloom.functions.headers import header_count
from logloom.jobs.produce._outbox import (
    DEFAULT_PARTITIONS,
    SEND_ORDER,
    record_key_as_string,
    publish,
    read_messages,
    with_latest_schema_id,
)
from logloom.plans import running


def produce_json_schema_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "profiles-json",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish profiles, with their headers, as framed JSON using the latest schema of ``<topic>-value``.

    The result includes the frame header, JSON text and parsed fields of each published value.
    """
    profile = F.struct(
        _field_or_default("profile.name", ""),
        _field_or_default("profile.favorite_number", 0),
        _field_or_default("profile.favorite_color", ""),
    )
    records = with_latest_schema_id(
        read_messages(spark, data_dir, "profile"), data_dir, f"{topic}-value"
    ).select(
        *SEND_ORDER,
        F.lit(topic).alias("topic"),
        partitioners.uniform_partition(partitions, "message_id").alias("partition_no"),
        frames.frame(F.col("schema_id"), utf8_bytes(F.to_json(profile))).alias(
            "record_value"
        ),
        "headers",
    )
    return (
        publish(records, output_dir)
        .withColumn(
            "payload_text",
            frames.extract_payload(
                F.col("record_value"), F.lit(frames.SCHEMA_ID_END)
            ).cast("string"),
        )
        .withColumn(
            "parsed",
            F.from_json(
                "payload_text",
                "name STRING, favorite_number BIGINT, favorite_color STRING",
            ),
        )
        .select(
            "message_id",
            F.hex(F.substring("record_value", 1, frames.SCHEMA_ID_END)).alias(
                "frame_hex"
            ),
            "payload_text",
            "parsed.*",
            header_count("headers").alias("header_count"),
        )
    )


def produce_json_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    json_topic: str = "contacts-json",
    text_topic: str = "contacts-text",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish each contact as schemaless JSON twice: once with a numeric age and once with a string age.

    Contacts are keyed sequentially per producer (key-1, key-2, ...). The result includes each published value
    and its parsed name and age.
    """

    def build_topic_value(topic: str, age: Column) -> Column:
        json_text = F.to_json(F.struct("name", age.alias("age")))
        return F.struct(
            F.lit(topic).alias("topic"), utf8_bytes(json_text).alias("record_value")
        )

    contacts = read_messages(spark, data_dir, "contact").select(
        *SEND_ORDER,
        "producer_id",
        _field_or_default("contact.name", ""),
        _field_or_default("contact.age", 0),
    )
    key = utf8_bytes(F.concat(F.lit("key-"), F.col("contact_no").cast("string")))
    records = running.number(
        contacts, ["producer_id"], SEND_ORDER, "contact_no", start=1
    ).select(
        *SEND_ORDER,
        partitioners.partition_by_key(key, partitions, "message_id").alias(
            "partition_no"
        ),
        key.alias("record_key"),
        F.inline(
            F.array(
                build_topic_value(json_topic, F.col("age")),
                build_topic_value(text_topic, F.col("age").cast("string")),
            )
        ),
    )
    return (
        publish(records, output_dir)
        .withColumn("value_text", F.col("record_value").cast("string"))
        .withColumn("parsed", F.from_json("value_text", "name STRING, age STRING"))
        .select(
            "message_id",
            "topic",
            record_key_as_string(),
            "value_text",
            "parsed.name",
            F.expr("bigint(parsed.age) AS age"),
        )
    )


def _field_or_default(field_path: str, default: str | int) -> Column:
    return F.coalesce(field_path, F.lit(default)).alias(field_path.rpartition(".")[2])
