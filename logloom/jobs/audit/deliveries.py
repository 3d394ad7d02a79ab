"""Jobs that audit producer delivery reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.expressions import first_matching_status
from logloom.model import PARTITION_KEY, POSITION_KEY
from logloom.plans.lookup import lookup_join, build_pushdown_filter
from logloom.sources.tables import read_table


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery reports per partition. Null topics are grouped under '' and null partitions under -1."""
    is_delivered = F.isnull("error_text")
    delivered_offset = F.when(
        is_delivered & (F.col("log_offset") >= 0), F.col("log_offset")
    )
    return (
        read_table(spark, data_dir, "delivery_reports")
        .where(F.col("report_kind") == "message")
        .fillna({"topic": "", "partition_no": -1})
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count_if(is_delivered).alias("delivered"),
            F.count_if(~is_delivered).alias("failed"),
            F.count_if(F.col("attempts") > 1).alias("retried"),
            F.count_distinct(delivered_offset).alias("distinct_offsets"),
            F.min(delivered_offset).alias("first_offset"),
            F.max(delivered_offset).alias("last_offset"),
        )
    )


def failed_deliveries(
    spark: SparkSession, data_dir: str, *, retriable: str = "queue full"
) -> DataFrame:
    """Classify errors as client notices, permanent failures, or retriable with a backoff of attempts squared seconds."""
    attempts = F.greatest("attempts", F.lit(0)).cast("bigint")
    handling = first_matching_status(
        "permanent",
        notice=F.col("report_kind") == "error",
        retry=F.col("error_text") == retriable,
    )
    return (
        read_table(spark, data_dir, "delivery_reports")
        .where(
            "report_kind = 'error' OR (report_kind = 'message' AND error_text IS NOT NULL)"
        )
        .withColumns(
            {
                "handling": handling,
                "backoff_s": F.when(handling == "retry", attempts * attempts),
            }
        )
        .select(
            "report_id", "producer_id", "topic", "error_text", "handling", "backoff_s"
        )
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that were acknowledged but lost, never acknowledged, overwritten, or acknowledged twice.

    Only topics with at least one acknowledgement are compared. Log rows and acknowledgements are unioned
    and aggregated once by position, which also deduplicates redeliveries.
    """
    key_struct = F.struct("record_key")
    acks = (
        read_table(spark, data_dir, "delivery_reports")
        .where("report_kind = 'message' AND error_text IS NULL")
        .where("topic IS NOT NULL AND partition_no >= 0 AND log_offset >= 0")
    )
    topics = acks.select("topic").distinct()
    log = lookup_join(
        read_table(spark, data_dir, "topic_log").where(
            build_pushdown_filter(topics, "topic")
        ),
        topics,
        ["topic"],
    )
    logged_key = F.max("logged_key")
    finding = first_matching_status(
        None,
        lost=F.isnull(logged_key),
        unacknowledged=F.count("acked_key") == 0,
        key_mismatch=(F.min("acked_key") != logged_key)
        | (F.max("acked_key") != logged_key),
        acknowledged_twice=F.count("acked_key") > 1,
    )
    return (
        log.select(*POSITION_KEY, key_struct.alias("logged_key"))
        .unionByName(
            acks.select(*POSITION_KEY, key_struct.alias("acked_key")),
            allowMissingColumns=True,
        )
        .groupBy(*POSITION_KEY)
        .agg(finding.alias("finding"), F.count("acked_key").alias("acks"))
        .where(F.isnotnull("finding"))
    )
