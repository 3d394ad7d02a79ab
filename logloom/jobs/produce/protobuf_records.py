"""Protobuf record producers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import frames, partitioners, protobuf
from logloom.functions.binary import utf8_bytes
from logloom.functions.protobuf import MessageType
from logloom.jobs.produce._outbox import (
    DEFAULT_PARTITIONS,
    SEND_ORDER,
    record_key_as_string,
    publish,
    read_messages,
    with_latest_schema_id,
    value_hex,
)
from logloom.messages import (
    ADDRESS,
    ADDRESS_RECORD_NAME,
    ENTRY,
    KEYED,
    NOTE,
    PERSON,
    PERSON_RECORD_NAME,
)
from logloom.operators.catalogue import get_latest_versions
from logloom.plans import running
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import resolve_output_folder
from logloom.sinks.tables import BatchTable
from logloom.sources.tables import read_table


def produce_person_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "people-legacy",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish person records as framed Protobuf using the topic's latest schema, partitioned by key."""
    key = utf8_bytes("message_key")
    records = with_latest_schema_id(
        read_messages(spark, data_dir, "person"), data_dir, topic
    ).select(
        *SEND_ORDER,
        F.lit(topic).alias("topic"),
        partitioners.partition_by_key(key, partitions, "message_id").alias(
            "partition_no"
        ),
        key.alias("record_key"),
        _encode_framed_value("person", PERSON),
    )
    return publish(records, output_dir).select(
        "message_id", record_key_as_string(), value_hex(), "partition_no", "log_offset"
    )


def produce_with_reserved_partition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "notes-framed",
    reserved_key: str = "hub",
    partitions: int = 3,
) -> DataFrame:
    """Publish notes with partition 0 reserved for one hot key, so that it cannot delay other keys."""
    key = utf8_bytes("message_key")
    partition = partitioners.zero_to_one(
        F.col("message_key") == reserved_key, partitioners.key_hash(key), partitions
    )
    records = with_latest_schema_id(
        read_messages(spark, data_dir, "note"), data_dir, topic
    ).select(
        *SEND_ORDER,
        F.lit(topic).alias("topic"),
        partition.alias("partition_no"),
        key.alias("record_key"),
        _encode_framed_value("struct(note AS text)", NOTE),
    )
    return publish(records, output_dir).select(
        "message_id", record_key_as_string(), "partition_no", "log_offset", value_hex()
    )


def produce_to_explicit_partition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "site-input",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish each keyed note to its requested partition, defaulting to partition 0.

    Messages that request a nonexistent partition are written to the ``undelivered`` table instead, and appear
    in the result with status 'unknown_partition' and a null offset.
    """
    output_path = resolve_output_folder(spark, output_dir)
    records = with_latest_schema_id(
        read_messages(spark, data_dir, "note"), data_dir, topic
    ).select(
        *SEND_ORDER,
        F.lit(topic).alias("topic"),
        F.coalesce("wanted_partition", F.lit(0)).alias("partition_no"),
        utf8_bytes("message_key").alias("record_key"),
        _encode_framed_value("struct(message_key AS key, note AS text)", KEYED),
    )
    is_valid_partition = F.col("partition_no").between(0, partitions - 1)
    undelivered_table = BatchTable(output_path / "undelivered")
    batch_id = undelivered_table.next_batch_id()
    undelivered_table.write(
        batch_id,
        records.where(~is_valid_partition).withColumn(
            "status", F.lit("unknown_partition")
        ),
    )
    return (
        publish(records.where(is_valid_partition), str(output_path))
        .withColumn("status", F.lit("delivered"))
        .unionByName(undelivered_table.read_batch(batch_id), allowMissingColumns=True)
        .select(
            "message_id",
            "status",
            "partition_no",
            "log_offset",
            record_key_as_string(),
            value_hex(),
        )
    )


def produce_sequenced_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "ledger-seq",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish notes round-robin across partitions, with per-producer sequence numbers starting at 0.

    Sequence numbers let ``consume_in_sequence_order`` restore the order, so a high-volume producer is not limited
    to one partition. Each run restarts at 0, which that consumer treats as a new epoch. Sequence number 0 goes to
    partition 0 so that it is the first record of its run in arrival order.
    """
    notes = read_messages(spark, data_dir, "note").select(
        *SEND_ORDER, "producer_id", "note"
    )
    sequenced_notes = running.number(notes, ["producer_id"], SEND_ORDER, "seq_no")
    records = with_latest_schema_id(sequenced_notes, data_dir, topic).select(
        *SEND_ORDER,
        "producer_id",
        "seq_no",
        F.lit(topic).alias("topic"),
        (F.col("seq_no") % partitions).cast("int").alias("partition_no"),
        utf8_bytes(
            F.concat(F.lit("writer-"), F.col("producer_id").cast("string"))
        ).alias("record_key"),
        _encode_framed_value("struct(note AS name, seq_no AS seq)", ENTRY),
    )
    return publish(records, output_dir).select(
        "message_id",
        "producer_id",
        "seq_no",
        record_key_as_string(),
        value_hex(),
        "partition_no",
        "log_offset",
    )


def produce_multi_type_protobuf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "mixed-proto",
) -> DataFrame:
    """Publish person and address records to a single-partition topic, using each record name as the subject."""
    schemas = get_latest_versions(
        read_table(spark, data_dir, "schema_versions"), "schema_id"
    )
    records = lookup_join(
        _read_person_and_address_payloads(spark, data_dir),
        schemas,
        ["subject"],
        spread_by="message_id",
    ).select(
        *SEND_ORDER,
        "body_no",
        "subject",
        "schema_id",
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition_no"),
        frames.frame(F.col("schema_id"), F.col("payload"), frames.SHORT_INDEX).alias(
            "record_value"
        ),
    )
    published = publish(records, output_dir, (*SEND_ORDER, "body_no"))
    return published.select(
        "message_id", "subject", "schema_id", value_hex(), "log_offset"
    )


def produce_unframed_protobuf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "people-raw",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish person and address records as unframed Protobuf, for consumers that need no schema catalogue."""
    records = _read_person_and_address_payloads(spark, data_dir).select(
        *SEND_ORDER,
        "body_no",
        F.substring_index("subject", ".", -1).alias("message_type"),
        F.lit(topic).alias("topic"),
        partitioners.uniform_partition(partitions, "message_id").alias("partition_no"),
        F.col("payload").alias("record_value"),
    )
    published = publish(records, output_dir, (*SEND_ORDER, "body_no"))
    return published.select(
        "message_id",
        "message_type",
        value_hex(),
        F.length("record_value").alias("value_bytes"),
    )


def _encode_framed_value(message_expr: str, message_type: MessageType) -> Column:
    value = frames.frame(
        F.col("schema_id"),
        protobuf.encode(message_expr, message_type),
        frames.LONG_INDEX,
    )
    return value.alias("record_value")


def _read_person_and_address_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person or address, with subject and payload; body_no sorts a message's person first."""

    def build_payload(
        body_no: int, column: str, subject: str, message_type: MessageType
    ) -> Column:
        payload = F.when(F.isnotnull(column), protobuf.encode(column, message_type))
        return F.struct(
            F.lit(body_no).alias("body_no"),
            F.lit(subject).alias("subject"),
            payload.alias("payload"),
        )

    payloads = F.array(
        build_payload(0, "person", PERSON_RECORD_NAME, PERSON),
        build_payload(1, "address", ADDRESS_RECORD_NAME, ADDRESS),
    )
    messages = read_messages(spark, data_dir, "person", "address")
    return messages.select(*SEND_ORDER, F.inline(payloads)).where(
        F.isnotnull("payload")
    )
