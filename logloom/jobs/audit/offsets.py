"""Jobs that audit the offsets in each log partition."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.model import PARTITION_KEY, POSITION_KEY
from logloom.operators.number_sets import rank_distinct_numbers
from logloom.plans.lookup import lookup_join
from logloom.sources.tables import read_table


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's record count, redeliveries, offset range, missing offsets, size and event-time range."""
    records = (
        read_table(spark, data_dir, "topic_log")
        .groupBy(
            *POSITION_KEY,
            "event_ts",
            F.isnull("record_key").alias("has_no_key"),
            F.length("record_value").alias("size")
        )
        .agg(F.count("*").alias("deliveries"))
    )
    first_offset = F.min("log_offset")
    last_offset = F.max("log_offset")
    return records.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("records"),
        F.sum(F.col("deliveries") - 1).alias("redelivered"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - (F.count("*") - 1)).alias("missing_offsets"),
        F.count_if("has_no_key").alias("null_keys"),
        F.count_if(F.isnull("size")).alias("tombstones"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("value_bytes"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each partition's offset gaps, with the arrival times of the records before and after each gap.

    Gaps are detected on offset bitmaps, and arrival times are looked up only for the boundary records.
    """
    log = read_table(spark, data_dir, "topic_log")
    gap_boundaries = (
        rank_distinct_numbers(log, PARTITION_KEY, "log_offset")
        .where("log_offset - 1 > previous")
        .selectExpr(
            *PARTITION_KEY,
            "previous + 1 AS first_missing",
            "log_offset - 1 AS last_missing"
        )
        .withColumn(
            "log_offset", F.expr("explode(array(first_missing - 1, last_missing + 1))")
        )
    )
    return (
        lookup_join(
            log.select(*POSITION_KEY, "arrival_ts"), gap_boundaries, POSITION_KEY
        )
        .groupBy(*PARTITION_KEY, "first_missing", "last_missing")
        .agg(
            (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_count"),
            F.min_by("arrival_ts", "log_offset").alias("before_ts"),
            F.max_by("arrival_ts", "log_offset").alias("after_ts"),
        )
    )


def commit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two commit batching rules on each partition to show how many records would be replayed after a crash.

    'every_5' commits after every fifth record and at shutdown. 'first_then_10' commits after the first
    record and every tenth after it, and leaves a partial batch uncommitted.
    """
    record_index = F.col("place")

    def build_rule(rule_name: str, commit_no: Column, can_commit: Column) -> Column:
        return F.struct(
            F.lit(rule_name).alias("rule_name"),
            commit_no.alias("commit_no"),
            can_commit.alias("commits"),
        )

    rules = F.array(
        build_rule("every_5", F.expr("place div 5 + 1"), F.lit(True)),
        build_rule(
            "first_then_10", F.expr("(place + 9) div 10 + 1"), record_index % 10 == 0
        ),
    )
    return (
        rank_distinct_numbers(
            read_table(spark, data_dir, "topic_log"), PARTITION_KEY, "log_offset"
        )
        .withColumnRenamed("lower_numbers", "place")
        .select(*POSITION_KEY, F.inline(rules))
        .groupBy(*PARTITION_KEY, "rule_name", "commit_no")
        .agg(
            F.min("log_offset").alias("first_offset"),
            (F.max("log_offset") + 1).alias("committed_offset"),
            F.count("*").cast("int").alias("records"),
            F.bool_or("commits").alias("is_committed"),
        )
        .where("is_committed")
        .drop("is_committed")
    )
