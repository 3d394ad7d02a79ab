"""Record routing, either by a routing table or by key frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import partitioners
from logloom.functions.binary import utf8_bytes
from logloom.model import PARTITION_KEY
from logloom.operators import number_sets
from logloom.operators.decoding import with_checks
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import stage_if_large

TARGET_COLUMNS = ("target_topic", "target_partition")


def route_records(decoded: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the target of the route matching each record's key bytes; unmatched records get status 'unrouted'."""
    targets = routes.select(
        utf8_bytes("route_key").alias("record_key"), *TARGET_COLUMNS
    )
    return with_checks(
        lookup_join(decoded, targets, ["record_key"], "left"),
        unrouted=F.isnull("target_topic"),
    )


def find_hot_keys(records: DataFrame, max_keys: int, min_percent: int) -> DataFrame:
    """Return one row per topic with ``hot_keys``, ordered by descending frequency.

    The array holds up to ``max_keys`` keys that each account for at least ``min_percent`` of the topic's records.
    """
    if min_percent <= 0:
        raise ValueError("min_percent must be positive")
    # Counting set bits in the offset bitmaps deduplicates redelivered records.
    bitmaps = number_sets.pack_bitmaps(
        records, [*PARTITION_KEY, "record_key"], "log_offset"
    )
    key_counts = stage_if_large(
        bitmaps.groupBy("topic", "record_key").agg(
            F.sum(F.bit_count("bits")).alias("count")
        )
    )
    topic_totals = key_counts.groupBy("topic").agg(F.sum("count").alias("total"))
    is_hot = F.isnotnull("record_key") & (
        F.col("count") * 100 >= F.col("total") * min_percent
    )
    # A topic has at most 100 / min_percent hot keys, which bounds the collected list.
    ranked_keys = F.sort_array(
        F.collect_list(F.when(is_hot, F.struct(-F.col("count"), "record_key")))
    )
    return (
        lookup_join(key_counts, topic_totals, ["topic"], spread_by="record_key")
        .groupBy("topic")
        .agg(F.slice(ranked_keys["record_key"], 1, max_keys).alias("hot_keys"))
    )


def with_reserved_partitions(
    records: DataFrame, hot_keys: DataFrame, num_partitions: int
) -> DataFrame:
    """Add target_partition and is_reserved. Each hot key gets a dedicated partition; other keys share the rest."""
    key = F.col("record_key")
    reserved_keys = F.col("hot_keys")
    return (
        lookup_join(records, hot_keys, ["topic"])
        .withColumn(
            "target_partition",
            partitioners.reserving(
                key, partitioners.key_hash(key), reserved_keys, num_partitions
            ),
        )
        .withColumn("is_reserved", F.col("target_partition") < F.size(reserved_keys))
        .drop("hot_keys")
    )
