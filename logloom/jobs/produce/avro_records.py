"""Avro record producer."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import avro, frames, partitioners
from logloom.jobs.produce._outbox import (
    DEFAULT_PARTITIONS,
    SEND_ORDER,
    publish,
    read_messages,
    value_hex,
)
from logloom.plans.lookup import lookup_join
from logloom.sources.tables import read_table


class AvroTarget(NamedTuple):
    """Maps an outbox struct ``column`` to its destination ``topic`` and schema ``subject``."""

    column: str
    topic: str
    subject: str


DEFAULT_TARGETS = (
    AvroTarget("contact", "contacts-avro", "contacts-avro-value"),
    AvroTarget("contact", "mixed-avro", "book.Contact-value"),
    AvroTarget("address", "mixed-avro", "book.Address-value"),
)


def produce_avro_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    targets: Sequence[AvroTarget] = DEFAULT_TARGETS,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish contacts and addresses as framed Avro, deriving each schema from its struct.

    Each record is framed with the earliest version of its subject that exactly matches the struct's fields,
    rather than the latest, because decoding Avro requires the writer schema. No records are published for a
    subject without a matching version.
    """
    messages = read_messages(spark, data_dir, *(column for column, _, _ in targets))
    payload_structs, target_matches = [], []
    for target_no, (column, topic, subject) in enumerate(targets):
        fields = avro.derive_fields(messages.schema[column].dataType)
        payload_struct = F.struct(
            F.lit(target_no).alias("target_no"),
            F.lit(topic).alias("topic"),
            avro.encode(column, fields).alias("payload"),
        )
        is_schema_match = (
            (F.col("subject") == subject)
            & (
                F.col("field_list.field_name")
                == F.lit([field_name for field_name, _ in fields])
            )
            & (
                F.col("field_list.field_type")
                == F.lit([field_type for _, field_type in fields])
            )
        )
        payload_structs.append(F.when(F.isnotnull(column), payload_struct))
        target_matches.append(F.when(is_schema_match, target_no))

    schemas = (
        read_table(spark, data_dir, "schema_versions")
        .withColumn("target_no", F.explode(F.array(*target_matches)))
        .where(F.isnotnull("target_no"))
        .groupBy("target_no", "subject")
        .agg(F.min_by("schema_id", "version_no").alias("schema_id"))
    )
    payloads = messages.select(*SEND_ORDER, F.inline(F.array(*payload_structs))).where(
        F.isnotnull("payload")
    )
    records = lookup_join(
        payloads, schemas, ["target_no"], spread_by="message_id"
    ).select(
        *SEND_ORDER,
        "target_no",
        "subject",
        "schema_id",
        "topic",
        partitioners.uniform_partition(partitions, "message_id").alias("partition_no"),
        frames.frame(F.col("schema_id"), F.col("payload")).alias("record_value"),
    )
    published = publish(records, output_dir, (*SEND_ORDER, "target_no"))
    return published.select("message_id", "subject", "topic", "schema_id", value_hex())
