"""Jobs that repartition or rekey records."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import partitioners
from logloom.functions.binary import utf8_bytes
from logloom.functions.expressions import is_missing
from logloom.model import POSITION_KEY
from logloom.operators.routing import find_hot_keys, with_reserved_partitions
from logloom.plans.workspace import resolve_output_folder, stage
from logloom.sinks.topic_log import (
    SOURCE_ORDER,
    TopicLog,
    prepare_record_copies,
    source_position,
)
from logloom.sources.tables import read_table

DEFAULT_KEY_POOL = {"device-1": 2, "device-2": 1, "device-3": 1, "device-4": 1}


def reserve_partitions_for_hot_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    partitions: int = 16,
    max_reserved: int = 4,
    min_percent: int = 2,
) -> DataFrame:
    """Copy every topic, giving each of its hottest keys a dedicated partition; other keys share the rest."""
    if not 0 <= max_reserved < partitions:
        raise ValueError(
            "at least one partition must be left for the keys that are not reserved"
        )
    log = read_table(spark, data_dir, "topic_log")
    assigned = with_reserved_partitions(
        log, stage(find_hot_keys(log, max_reserved, min_percent)), partitions
    )
    copies = prepare_record_copies(
        assigned, "is_reserved", partition_no=F.col("target_partition")
    )
    published = TopicLog(resolve_output_folder(spark, output_dir)).publish(
        copies, SOURCE_ORDER, distinct=True
    )
    return published.select(
        "topic",
        *source_position(),
        F.col("partition_no").alias("target_partition"),
        F.col("log_offset").alias("target_offset"),
        "is_reserved",
    )


def spread_records_evenly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    partitions: int = 3,
) -> DataFrame:
    """Copy every topic, distributing records evenly across partitions regardless of key. Per-key order is lost."""
    log = read_table(spark, data_dir, "topic_log")
    copies = prepare_record_copies(
        log, partition_no=partitioners.uniform_partition(partitions, *POSITION_KEY)
    )
    published = TopicLog(resolve_output_folder(spark, output_dir)).publish(
        copies, SOURCE_ORDER, distinct=True
    )
    return published.select(
        "topic", *source_position(), F.col("partition_no").alias("target_partition")
    )


def assign_missing_keys(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Assign a UUID key to each outbox message that has no key.

    The UUID is a hash of the message ID and ``namespace``, so task retries produce the same keys. By default each
    call uses a random namespace; pass one to make the keys deterministic across runs too.
    """
    digest = F.sha2(
        F.concat_ws(
            ":",
            F.lit(namespace or uuid.uuid4().hex),
            F.col("message_id").cast("string"),
        ),
        256,
    )
    # RFC 9562: SHA-256-based UUIDs use version 8, and the next group starts with the variant.
    generated_key = F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
    is_key_missing = is_missing("message_key")
    return read_table(spark, data_dir, "outbox").select(
        "message_id",
        is_key_missing.alias("is_new"),
        F.when(is_key_missing, generated_key)
        .otherwise(F.col("message_key"))
        .alias("record_key"),
    )


def assign_keys_from_pool(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, int] = DEFAULT_KEY_POOL,
    partitions: int = 4,
) -> DataFrame:
    """Assign each outbox message a key by weighted sampling from a fixed pool, and report the resulting partition.

    Sampling depends only on the message ID. Use this to simulate a topic's load under a given key distribution.
    """
    return (
        read_table(spark, data_dir, "outbox")
        .select(
            "message_id",
            partitioners.sample_weighted_key(weights, "message_id").alias("record_key"),
        )
        .withColumn(
            "partition_no",
            partitioners.partition_by_key(
                utf8_bytes("record_key"), partitions, "message_id"
            ),
        )
    )
