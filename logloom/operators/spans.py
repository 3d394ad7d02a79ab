"""Assigning records to consumer group members, based on a history of partition assignments and revocations.

A *span* lasts from an assignment until the partition's next change. Partitions are read in offset order, so a
record is *ready* once it and all earlier records have arrived. It is assigned to the first span ending after that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.model import GROUP_PARTITION_KEY, PARTITION_KEY
from logloom.operators.intervals import join_ranges
from logloom.plans import running
from logloom.plans.lookup import lookup_join

SPAN_KEY = (*GROUP_PARTITION_KEY, "change_id")

_MAX_TIMESTAMP_US = 2**63 - 1


def build_assignment_spans(changes: DataFrame) -> DataFrame:
    """Build the spans that can receive records, with member_name and a ready-time range [low, high) in microseconds."""
    window_args = (GROUP_PARTITION_KEY, ["change_id"])
    next_change_us = running.nearest(
        F.unix_micros("changed_ts"), backward=True, inclusive=False
    )
    assignments = running.with_running_aggregates(
        changes, *window_args, high=next_change_us
    ).where(F.col("change_kind") == "assigned")
    spans = assignments.select(
        *SPAN_KEY,
        "member_name",
        F.coalesce("high", F.lit(_MAX_TIMESTAMP_US)).alias("high")
    )
    return running.with_running_aggregates(
        spans, *window_args, low=running.greatest("high", inclusive=False)
    ).where("low IS NULL OR low < high")


def assign_records_to_spans(
    records: DataFrame, spans: DataFrame, prior_arrivals: DataFrame | None = None
) -> DataFrame:
    """Join each record to the span that receives it, in every consumer group that has one.

    ``prior_arrivals`` holds the latest arrival_ts per partition among the records that precede ``records``.
    """
    arrival_us = F.unix_micros("arrival_ts")
    if prior_arrivals is not None:
        records = lookup_join(
            records,
            prior_arrivals.withColumnRenamed("arrival_ts", "clock_ts"),
            PARTITION_KEY,
            "left",
        )
        arrival_us = F.unix_micros(F.greatest("arrival_ts", "clock_ts"))
    ready_time_spec = running.RunningSpec(
        PARTITION_KEY, ["log_offset"], {"ready_us": running.greatest(arrival_us)}
    )
    with_ready_time = running.apply_running_specs(
        records, ready_time_spec, distinct=True
    ).drop("clock_ts")
    return join_ranges(with_ready_time, "ready_us", spans, PARTITION_KEY).drop(
        "ready_us"
    )


def with_resumed_after(span_commits: DataFrame) -> DataFrame:
    """Add ``resumed_after`` to each committed span: the highest offset its group previously saved on the partition."""
    max_saved_offset = running.greatest(F.col("committed_offset") - 1, inclusive=False)
    resumed = running.with_running_aggregates(
        span_commits, GROUP_PARTITION_KEY, ["change_id"], resumed_after=max_saved_offset
    )
    return resumed.drop("committed_offset")
