"""Jobs that measure consumer group lag.

``bookkeeping_dir`` overrides ``data_dir`` as the location of offset_commits, e.g. to read a consumer's output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import SECOND_US, micros_between
from logloom.model import GROUP_PARTITION_KEY, PARTITION_KEY, POSITION_KEY
from logloom.operators import bookkeeping
from logloom.operators.intervals import join_ranges
from logloom.operators.seeking import read_from_offsets
from logloom.plans import running
from logloom.plans.lookup import lookup_join, build_pushdown_filter
from logloom.plans.workspace import stage
from logloom.sources.tables import read_positions, read_table


def commit_latency(
    spark: SparkSession, data_dir: str, *, bookkeeping_dir: str | None = None
) -> DataFrame:
    """Measure the latency from a record's arrival to the first commit past its offset, per group and partition.

    Later duplicate commits and rewinds have no effect, and negative latencies are clamped to 0. The
    median and the 99th percentile are exact. ``uncovered`` counts the records not covered by any commit.
    """
    commits = read_table(spark, bookkeeping_dir or data_dir, "offset_commits")
    records = stage(
        read_positions(spark, data_dir, "arrival_ts").where(
            build_pushdown_filter(commits, "topic")
        )
    )
    positive_commits = commits.withColumnRenamed("committed_offset", "high").where(
        F.col("high") > 0
    )
    commit_ranges = running.with_running_aggregates(
        positive_commits,
        GROUP_PARTITION_KEY,
        ["commit_id"],
        low=running.greatest("high", inclusive=False),
    )
    commit_ranges = stage(
        commit_ranges.where("low IS NULL OR low < high").drop("commit_id")
    )

    wait_us = F.greatest(
        F.unix_micros("commit_ts") - F.unix_micros("arrival_ts"), F.lit(0)
    ).alias("wait_us")
    latency_histogram = running.with_running_aggregates(
        join_ranges(records, "log_offset", commit_ranges, PARTITION_KEY)
        .groupBy(*GROUP_PARTITION_KEY, wait_us)
        .count(),
        GROUP_PARTITION_KEY,
        ["wait_us"],
        within=running.total("count"),
        beyond=running.total("count", backward=True, inclusive=False),
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("within") * (100 - percent) >= F.col("beyond") * percent,
                F.col("wait_us"),
            )
        )

    metrics = {
        "median_wait_us": compute_percentile(50),
        "p99_wait_us": compute_percentile(99),
        "max_wait_us": F.max("wait_us"),
    }
    summary = latency_histogram.groupBy(*GROUP_PARTITION_KEY).agg(
        F.sum("count").alias("covered"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return (
        commits.select(*GROUP_PARTITION_KEY)
        .distinct()
        .join(summary, list(GROUP_PARTITION_KEY), "left")
        .join(records.groupBy(*PARTITION_KEY).count(), list(PARTITION_KEY), "left")
        .fillna(0, ["covered", "count"])
        .select(
            *GROUP_PARTITION_KEY,
            "covered",
            (F.col("count") - F.col("covered")).alias("uncovered"),
            *metrics,
        )
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, *, bookkeeping_dir: str | None = None
) -> DataFrame:
    """Report consumer lag per group and partition, as a record count and as a difference in arrival time."""
    assignments = bookkeeping.get_current_assignments(
        read_table(spark, data_dir, "assignment_changes")
    )
    members = assignments.select(
        *GROUP_PARTITION_KEY,
        F.when(F.col("is_held"), F.col("member_name")).alias("member_name"),
    )
    commits = bookkeeping.get_latest_commits(
        read_table(spark, bookkeeping_dir or data_dir, "offset_commits")
    )
    group_offsets = stage(members.join(commits, list(GROUP_PARTITION_KEY), "full"))
    log = read_table(spark, data_dir, "topic_log").select(*POSITION_KEY, "arrival_ts")
    end_offsets = log.groupBy(*PARTITION_KEY).agg(
        (F.max("log_offset") + 1).alias("end_offset"),
        F.max("arrival_ts").alias("newest_ts"),
    )
    # Groups are usually near the end of the log, so sort only the records that some group has yet to consume.
    backlog = bookkeeping.with_running_values_at_commits(
        group_offsets,
        read_from_offsets(
            log, group_offsets.withColumnRenamed("committed_offset", "start_offset")
        ),
        lag_records=running.total("is_record", backward=True),
        oldest_ts=running.least("arrival_ts", backward=True),
    )
    return lookup_join(
        backlog, end_offsets, PARTITION_KEY, "left", spread_by="consumer_group"
    ).select(
        *group_offsets.columns,
        "end_offset",
        "lag_records",
        F.coalesce(micros_between("oldest_ts", "newest_ts"), F.lit(0)).alias("lag_us"),
    )


def forecast_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each partition's write rate and each group's commit rate, and project the lag one hour ahead."""
    write_rates = _fit_offset_rates(
        read_positions(spark, data_dir, "arrival_ts"),
        PARTITION_KEY,
        "arrival_ts",
        "log_offset",
        current=F.max("log_offset") + 1,
    ).toDF(*PARTITION_KEY, "write_rate", "end_offset")
    commit_rates = _fit_offset_rates(
        read_table(spark, data_dir, "offset_commits").where(
            F.col("committed_offset") >= 0
        ),
        GROUP_PARTITION_KEY,
        "commit_ts",
        "committed_offset",
        current=F.max_by("committed_offset", "commit_id"),
    ).toDF(*GROUP_PARTITION_KEY, "commit_rate", "committed_offset")
    current_lag = F.col("end_offset") - F.col("committed_offset")
    return lookup_join(
        commit_rates, write_rates, PARTITION_KEY, spread_by="consumer_group"
    ).select(
        *GROUP_PARTITION_KEY,
        "write_rate",
        "commit_rate",
        current_lag.alias("lag_now"),
        F.greatest(
            current_lag + 3600 * (F.col("write_rate") - F.col("commit_rate")),
            F.lit(0.0),
        ).alias("lag_in_one_hour"),
    )


def _fit_offset_rates(
    df: DataFrame, keys: Sequence[str], time_col: str, offset_col: str, current: Column
) -> DataFrame:
    """Return the least-squares slope in offsets per second and the ``current`` aggregate for each key.

    Keys with fewer than two distinct timestamps are dropped. Each key's minimum time and offset are
    subtracted using integer arithmetic first, because doubles cannot distinguish adjacent large values.
    """
    baselines = df.groupBy(*keys).agg(
        F.min(time_col).alias("first_time"), F.min(offset_col).alias("least_offset")
    )
    elapsed_us = micros_between("first_time", time_col)
    return (
        lookup_join(df, baselines, keys, spread_by=time_col)
        .groupBy(*keys)
        .agg(
            (
                F.regr_slope(F.col(offset_col) - F.col("least_offset"), elapsed_us)
                * SECOND_US
            ).alias("rate"),
            current.alias("current"),
            F.max(elapsed_us).alias("span_us"),
        )
        .where(F.col("span_us") > 0)
        .drop("span_us")
    )
