"""Jobs that measure event lateness, to tune the watermark delay and identify lagging partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import (
    MINUTE_US,
    SECOND_US,
    micros_between,
    epoch_minute,
    plus_seconds,
)
from logloom.jobs.ordering._inputs import read_valid_events
from logloom.model import ARRIVAL_ORDER, DEFAULT_DELAY_S, EVENT_POSITION_KEY
from logloom.operators.intervals import min_over_covering_intervals
from logloom.plans import running
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import stage

# Every TIMESTAMP is less than 2**38 minutes from the epoch.
_MINUTE_BITS = 38


def late_events(
    spark: SparkSession, data_dir: str, *, delay_s: float = DEFAULT_DELAY_S
) -> DataFrame:
    """List the events a global watermark would drop, and flag those a per-partition watermark would also drop."""
    prior_max_ts = running.greatest("event_ts", inclusive=False)
    events = running.apply_running_specs(
        read_valid_events(spark, data_dir),
        running.RunningSpec(
            ["partition_no"], ARRIVAL_ORDER, {"newest_in_partition": prior_max_ts}
        ),
        running.RunningSpec([], ARRIVAL_ORDER, {"newest": prior_max_ts}),
    )
    event_ts = F.col("event_ts")
    watermark = plus_seconds("newest", -delay_s)
    return events.where(event_ts < watermark).select(
        *EVENT_POSITION_KEY,
        event_ts,
        watermark.alias("watermark_ts"),
        micros_between(event_ts, watermark).alias("late_by_us"),
        F.coalesce(
            event_ts < plus_seconds("newest_in_partition", -delay_s), F.lit(False)
        ).alias("late_in_partition"),
    )


def watermark_progress(
    spark: SparkSession, data_dir: str, *, delay_s: float = DEFAULT_DELAY_S
) -> DataFrame:
    """Track each partition's watermark per arrival minute, and the merged watermark (the minimum across partitions).

    An idle partition keeps its watermark, so each value is valid until that partition's next active minute.
    """
    minute_stats = (
        read_valid_events(spark, data_dir)
        .groupBy("partition_no", epoch_minute("arrival_ts").alias("point"))
        .agg(F.count("*").alias("events"), F.max("event_ts").alias("newest_ts"))
    )
    minute_stats = stage(
        running.with_running_aggregates(
            minute_stats,
            ["partition_no"],
            ["point"],
            watermark_ts=running.greatest(plus_seconds("newest_ts", -delay_s)),
            next_point=running.nearest("point", backward=True, inclusive=False),
        )
    )
    intervals = minute_stats.select(
        F.col("point").alias("start"),
        F.coalesce("next_point", F.lit(2**_MINUTE_BITS)).alias("end"),
        F.col("watermark_ts").alias("value"),
    )
    merged_watermarks = min_over_covering_intervals(
        minute_stats, intervals, levels=_MINUTE_BITS + 1
    )
    return lookup_join(
        minute_stats, merged_watermarks, ["point"], spread_by="partition_no"
    ).select(
        "partition_no",
        F.timestamp_micros(F.col("point") * MINUTE_US).alias("minute_ts"),
        "events",
        "watermark_ts",
        F.col("least").alias("merged_watermark_ts"),
        (F.col("watermark_ts") == F.col("least")).alias("is_slowest"),
    )


def delay_setting_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    delays_s: Sequence[int] = (1, 2, 5, 10, 30, 60),
) -> DataFrame:
    """Compare candidate delays per partition by late event count, mean hold time and peak buffer size."""
    delays_us = {
        delay_s: F.lit(delay_s * SECOND_US).cast("bigint")
        for delay_s in sorted(set(delays_s))
    }
    lag_us = F.col("lag_us")
    release_delay_us = F.col("leaves_after_us")
    is_arrival = F.isnull(release_delay_us)
    # Explode each event into one arrival row shared by all buffers, plus a release row for each buffer that holds it.
    release_delays = F.filter(
        F.array(F.lit(None), *delays_us.values()),
        lambda delay: F.isnull(delay) | (delay > lag_us),
    )
    buffer_changes = (
        read_valid_events(spark, data_dir)
        .withColumn("lag_us", micros_between("event_ts", "arrival_ts"))
        .withColumn("leaves_after_us", F.explode(release_delays))
        .withColumn(
            "instant_us",
            F.unix_micros("event_ts") + F.coalesce(release_delay_us, lag_us),
        )
        .select(
            *EVENT_POSITION_KEY,
            lag_us,
            release_delay_us,
            "instant_us",
            is_arrival.alias("is_arrival"),
        )
    )

    def count_buffered(delay_us: Column) -> running.RunningAggregate:
        return running.total(
            F.when(is_arrival & (delay_us > lag_us), 1).when(
                release_delay_us == delay_us, -1
            )
        )

    def build_metrics(delay_s: int, delay_us: Column) -> Column:
        hold_us = F.when(is_arrival, F.greatest(delay_us - lag_us, F.lit(0)))
        return F.struct(
            F.lit(delay_s).alias("delay_s"),
            F.count_if(is_arrival).alias("events"),
            F.count_if(is_arrival & (lag_us > delay_us)).alias("late_events"),
            (F.avg(hold_us) / SECOND_US).alias("mean_hold_s"),
            F.max(f"buffered_{delay_s}").alias("peak_buffered"),
        )

    buffer_sizes = {
        f"buffered_{delay_s}": count_buffered(delay_us)
        for delay_s, delay_us in delays_us.items()
    }
    return (
        running.with_running_aggregates(
            buffer_changes,
            ["partition_no"],
            ["instant_us", "is_arrival", "log_offset"],
            **buffer_sizes,
        )
        .groupBy("partition_no")
        .agg(
            F.array(*(build_metrics(*delay) for delay in delays_us.items())).alias(
                "settings"
            )
        )
        .select("partition_no", F.inline("settings"))
    )


def arrival_delay_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p95 and p99 event-to-arrival delay per partition, with relative rank error 1 / ``accuracy``."""
    percentiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    events = read_valid_events(spark, data_dir)
    delay = micros_between("event_ts", "arrival_ts")
    quantiles = F.percentile_approx(delay, list(percentiles.values()), accuracy)
    estimates = stage(
        events.groupBy("partition_no").agg(
            F.count("*").alias("events"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )
    if estimates.where(F.greatest(*map(F.abs, percentiles)) >= 2**53).isEmpty():
        return estimates
    # The sketch stores doubles, which lose precision when clock skew spans centuries. Look up the exact delay.
    exact_delays = (
        F.min(F.when(delay.cast("double") == F.col(name).cast("double"), delay)).alias(
            name
        )
        for name in percentiles
    )
    return (
        lookup_join(events, estimates, ["partition_no"])
        .groupBy("partition_no", "events")
        .agg(*exact_delays)
    )


def learn_partition_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    on_time_percent: int = 95,
    max_delay_s: int = 60,
) -> DataFrame:
    """Fit a delay per partition on the first half of the arrival time range, and evaluate it on the second half.

    The delay is the exact quantile of the training delays, clipped to 0..``max_delay_s``. This is the constant that
    minimizes pinball loss, with ``on_time_percent`` setting the trade-off between lateness and wait time.
    """
    events = read_valid_events(spark, data_dir)
    arrival_us = F.unix_micros("arrival_ts")
    twice_midpoint = events.agg(F.min(arrival_us) + F.max(arrival_us)).scalar()
    delay_us = F.least(
        F.greatest(micros_between("event_ts", "arrival_ts"), F.lit(0)),
        F.lit(max_delay_s * SECOND_US),
    )
    histogram = (
        events.withColumn("is_training", arrival_us * 2 <= twice_midpoint)
        .groupBy("partition_no", delay_us.alias("delay_us"))
        .agg(
            F.count_if("is_training").alias("train"),
            F.count_if(~F.col("is_training")).alias("test"),
        )
    )
    cumulative_counts = running.with_running_aggregates(
        histogram,
        ["partition_no"],
        ["delay_us"],
        train_within=running.total("train"),
        train_above=running.total("train", backward=True, inclusive=False),
        test_above=running.total("test", backward=True, inclusive=False),
    )
    meets_target = (
        F.col("train_within") * 100
        >= (F.col("train_within") + F.col("train_above")) * on_time_percent
    )
    return (
        cumulative_counts.groupBy("partition_no")
        .agg(
            F.sum("train").alias("train_events"),
            F.sum("test").alias("test_events"),
            (F.min(F.when(meets_target, F.col("delay_us"))) / SECOND_US).alias(
                "delay_s"
            ),
            F.max(F.when(meets_target, F.col("test_above"))).alias("test_late"),
        )
        .where(F.col("train_events") > 0)
    )
