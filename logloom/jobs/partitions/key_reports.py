"""Key distribution reports. Each aggregates by key first, so a hot key is reduced to one row and causes no skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import partitioners
from logloom.model import EVENT_POSITION_KEY, PARTITION_KEY
from logloom.operators.routing import TARGET_COLUMNS
from logloom.sources.tables import read_positions, read_table, deduplicate_by_position

# Fallback target for events whose key has no route.
_ERROR_TARGET = {"target_topic": "error", "target_partition": -1}


def key_hash_partitions(
    spark: SparkSession, data_dir: str, *, hot_key: str = "hub"
) -> DataFrame:
    """Report each key's hash and partition, and whether it moves when a topic grows from 3 to 4 partitions."""
    key = F.col("record_key")
    key_hash = F.col("hash_signed")
    is_hot = key == F.lit(hot_key.encode())
    partition_of_3, partition_of_4 = (
        partitioners.zero_to_one(is_hot, key_hash, partitions) for partitions in (3, 4)
    )
    return (
        read_positions(spark, data_dir, key)
        .where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("records"))
        .withColumn("hash_unsigned", partitioners.fnv1a32(key))
        .withColumn("hash_signed", partitioners.as_signed32(F.col("hash_unsigned")))
        .select(
            F.hex(key).alias("key_hex"),
            "records",
            "hash_unsigned",
            "hash_signed",
            partition_of_3.alias("partition_of_3"),
            partition_of_4.alias("partition_of_4"),
            (partition_of_3 != partition_of_4).alias("moves"),
        )
    )


def partitioner_skew_report(
    spark: SparkSession, data_dir: str, *, hot_key: str = "hub", partitions: int = 4
) -> DataFrame:
    """Compare each topic's skew under three partitioning rules; a load_factor of 1 means an even share.

    'plain' hash-partitions every key. 'zero_to_one' reserves partition 0 for the hot key and moves other keys that
    hash to it to partition 1. 'reserved' also reserves it, but hashes all other keys over the remaining partitions.
    """
    key = F.col("record_key")
    key_hash = F.col("hashed")
    hot_key_bytes = F.lit(hot_key.encode())
    rules = {
        "plain": F.pmod(key_hash, F.lit(partitions)),
        "zero_to_one": partitioners.zero_to_one(
            key == hot_key_bytes, key_hash, partitions
        ),
        "reserved": partitioners.reserving(
            key, key_hash, F.array(hot_key_bytes), partitions
        ),
    }
    assignments = (
        F.struct(F.lit(n).alias("rule_name"), rule.alias("target_partition"))
        for n, rule in rules.items()
    )
    partition_loads = (
        read_positions(spark, data_dir, key, F.length("record_value").alias("size"))
        .groupBy("topic", key)
        .agg(F.count("*").alias("records"), F.sum("size").alias("value_bytes"))
        .withColumn("hashed", partitioners.key_hash(key))
        .select("topic", "records", "value_bytes", F.inline(F.array(*assignments)))
        .groupBy("topic", "rule_name", "target_partition")
        .agg(
            F.struct(
                F.sum("records").alias("records"),
                F.sum("value_bytes").alias("value_bytes"),
            ).alias("load")
        )
    )
    load = F.try_element_at("loads", F.col("target_partition"))
    record_count, value_bytes = (
        F.coalesce(load[name], F.lit(0)).alias(name)
        for name in ("records", "value_bytes")
    )
    return (
        partition_loads.groupBy("topic", "rule_name")
        .agg(
            F.sum("load.records").alias("total"),
            F.map_from_entries(
                F.collect_list(F.struct("target_partition", "load"))
            ).alias("loads"),
        )
        .withColumn(
            "target_partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1)))
        )
        .select(
            "topic",
            "rule_name",
            "target_partition",
            record_count,
            value_bytes,
            (record_count / (F.col("total") / partitions)).alias("load_factor"),
        )
    )


def keys_split_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that appear in multiple partitions of a topic and therefore have no ordering guarantee."""
    return (
        read_positions(spark, data_dir, "record_key")
        .where(F.length("record_key") > 0)
        .groupBy(*PARTITION_KEY, "record_key")
        .count()
        .groupBy("topic", F.hex("record_key").alias("key_hex"))
        .agg(
            F.count("*").alias("partition_count"),
            F.sum("count").alias("records"),
            F.min_by("partition_no", F.struct(-F.col("count"), "partition_no")).alias(
                "main_partition"
            ),
            (F.sum("count") - F.max("count")).alias("stray_records"),
        )
        .where(F.col("partition_count") > 1)
    )


def route_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each route target's load and most frequent key; unrouted events are counted under ('error', -1)."""
    routes = read_table(spark, data_dir, "key_routes").withColumnRenamed(
        "route_key", "event_key"
    )
    events = deduplicate_by_position(
        read_table(spark, data_dir, "stream_events").select(
            *EVENT_POSITION_KEY, "event_key"
        )
    )
    # A placeholder row with a null key and zero count keeps the error target in the report even if it has no events.
    placeholder = spark.range(1).select(
        F.lit(None).cast("string").alias("event_key"), F.lit(0).alias("count")
    )
    is_active_key = F.isnotnull("event_key") & (F.col("count") > 0)
    top_key = F.min(
        F.when(is_active_key, F.struct((-F.col("count")).alias("negated"), "event_key"))
    )
    return (
        events.groupBy("event_key")
        .count()
        .union(placeholder)
        .join(routes, "event_key", "full")
        .fillna({**_ERROR_TARGET, "count": 0})
        .groupBy(*TARGET_COLUMNS)
        .agg(
            F.sum("count").alias("events"),
            F.count_if(is_active_key).alias("distinct_keys"),
            top_key["event_key"].alias("top_key"),
            F.coalesce(-top_key["negated"], F.lit(0)).alias("top_key_events"),
        )
    )


def hot_keys_approx(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.02
) -> DataFrame:
    """Find keys that account for at least ``min_share`` of a topic's keyed deliveries, in a single pass.

    Uses a mergeable frequent-items sketch, so only sketches are shuffled. The error is at most 10% of ``min_share``.
    Filtering at 75% of ``min_share`` includes every hot key and excludes all keys below 50% of it.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the total row count.
    max_items_tracked = round(35 / min_share)
    top_k = round(2 / min_share)
    return (
        read_table(spark, data_dir, "topic_log")
        .where(F.isnotnull("record_key"))
        .groupBy("topic")
        .agg(
            F.count("*").alias("keyed_rows"),
            F.call_function(
                "approx_top_k",
                F.hex("record_key"),
                F.lit(top_k),
                F.lit(max_items_tracked),
            ).alias("top"),
        )
        .select("topic", "keyed_rows", F.inline("top").alias("key_hex", "est_rows"))
        .where(F.col("est_rows") >= F.col("keyed_rows") * min_share * 0.75)
        .drop("keyed_rows")
    )


def distinct_keys_approx(
    spark: SparkSession, data_dir: str, *, precision_bits: int = 14
) -> DataFrame:
    """Estimate key cardinality per partition and per topic, for sizing keyed state and partition counts.

    Per-partition HyperLogLog sketches are merged by topic, so the log is scanned only once. A precision
    of 14 bits gives a standard error of about 0.8%.
    """
    # Hash the keys first: the sketch ignores empty byte strings, which are valid keys here.
    key_hash = F.when(F.isnotnull("record_key"), F.xxhash64("record_key"))
    rollup_levels = F.array(
        F.struct(F.lit("partition").alias("level_name"), F.col("partition_no")),
        F.struct(F.lit("topic").alias("level_name"), F.lit(-1).alias("partition_no")),
    )
    return (
        read_table(spark, data_dir, "topic_log")
        .groupBy(*PARTITION_KEY)
        .agg(F.hll_sketch_agg(key_hash, precision_bits).alias("sketch"))
        .select("topic", "sketch", F.inline(rollup_levels))
        .groupBy("topic", "level_name", "partition_no")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_keys"))
    )
