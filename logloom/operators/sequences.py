"""Gap-free release of events with producer-assigned sequence numbers starting at 0.

Events have seq_no, a log position and arrival_ts. ``sequence_keys`` are the columns that identify a sequence,
such as a producer, or a producer and an epoch. Missing sequence numbers are never enumerated, so the
cost of a gap does not depend on its size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import plus_seconds
from logloom.model import ARRIVAL_ORDER
from logloom.operators.number_sets import rank_distinct_numbers
from logloom.plans import running


def filter_valid_sequence_events(events: DataFrame) -> DataFrame:
    return events.where("producer_id IS NOT NULL AND seq_no >= 0")


def deduplicate_by_first_arrival(
    events: DataFrame, sequence_keys: Sequence[str], *leading_order: str
) -> DataFrame:
    """Keep the first event to arrive for each sequence and seq_no. This also drops redeliveries.

    The ``leading_order`` columns, such as a batch number, take precedence over the arrival order.
    """
    value_columns = [
        name for name in events.columns if name not in (*sequence_keys, "seq_no")
    ]
    return (
        events.groupBy(*sequence_keys, "seq_no")
        .agg(
            F.min_by(
                F.struct(*value_columns), F.struct(*leading_order, *ARRIVAL_ORDER)
            ).alias("first")
        )
        .select(*sequence_keys, "seq_no", "first.*")
    )


def with_epoch(
    events: DataFrame, producer_keys: Sequence[str], prior_zero_count: Column | int = 0
) -> DataFrame:
    """Add ``epoch``, the producer's running count of seq_no 0. Events before the first 0 belong to epoch 1."""
    counted = running.with_running_aggregates(
        events,
        producer_keys,
        ARRIVAL_ORDER,
        epoch=running.total((F.col("seq_no") == 0).cast("int")),
    )
    return counted.withColumn(
        "epoch", F.greatest(F.col("epoch") + prior_zero_count, F.lit(1))
    )


def with_release(
    events: DataFrame,
    sequence_keys: Sequence[str],
    next_seq_no: Column | int = 0,
    arrival: Column | str = "arrival_ts",
) -> DataFrame:
    """Add ``released_at``: the ``arrival`` of the event that unblocks this one, or null while it is blocked.

    ``events`` must be deduplicated, with no seq_no below ``next_seq_no``. An event is released if and only if its
    rank shows that no lower seq_no is missing, at the latest arrival among itself and its predecessors.
    """
    ranked = running.with_running_aggregates(
        events,
        sequence_keys,
        ["seq_no"],
        lower_numbers=running.count(inclusive=False),
        released_at=running.greatest(arrival),
    )
    is_released = F.col("seq_no") - next_seq_no == F.col("lower_numbers")
    return ranked.withColumn(
        "released_at", F.when(is_released, F.col("released_at"))
    ).drop("lower_numbers")


def find_sequence_gaps(events: DataFrame, sequence_keys: Sequence[str]) -> DataFrame:
    """Return one row per gap below each sequence's highest seq_no, with the number of events it blocks."""
    ranked = rank_distinct_numbers(events, sequence_keys, "seq_no")
    # Gaps and islands: all sequence numbers in a contiguous run have the same count of missing numbers below them.
    runs = (
        ranked.withColumn("missing_below", F.col("seq_no") - F.col("lower_numbers"))
        .where(F.col("missing_below") > 0)
        .groupBy(*sequence_keys, "missing_below")
        .agg(F.min("seq_no").alias("run_start"), F.count("*").alias("next_run"))
    )
    runs = running.with_running_aggregates(
        runs,
        sequence_keys,
        ["run_start"],
        gap_no=running.count(),
        missing_earlier=running.nearest("missing_below", inclusive=False),
        blocked_events=running.total("next_run", backward=True),
    )
    gap_size = F.col("missing_below") - F.coalesce("missing_earlier", F.lit(0))
    return runs.select(
        *sequence_keys,
        "gap_no",
        (F.col("run_start") - gap_size).alias("first_missing"),
        (F.col("run_start") - 1).alias("last_missing"),
        gap_size.alias("missing_count"),
        "blocked_events",
        "next_run",
    )


def release_with_timeout(
    events: DataFrame, sequence_keys: Sequence[str], timeout_s: float
) -> DataFrame:
    """Return one row per received seq_no, where a missing one times out ``timeout_s`` after a higher one arrives.

    A sequence number is settled once it arrives or times out. Its outcome is 'expired' if it arrives after the
    timeout. Otherwise it is 'released' as soon as it and all lower sequence numbers are settled.
    """
    seq_no = F.col("seq_no")
    arrival = F.col("arrival_ts")
    first_arrivals = running.with_running_aggregates(
        events.groupBy(*sequence_keys, "seq_no").agg(
            F.min(arrival).alias("arrival_ts")
        ),
        sequence_keys,
        ["seq_no"],
        first_higher_ts=running.least(arrival, backward=True, inclusive=False),
        previous_seq=running.nearest(seq_no, inclusive=False),
    )
    deadline = plus_seconds("first_higher_ts", timeout_s)
    is_released = F.coalesce(arrival <= deadline, F.lit(True))
    follows_gap = seq_no - 1 > F.coalesce("previous_seq", F.lit(-1))
    gap_deadline = F.when(
        follows_gap, plus_seconds(F.least(arrival, "first_higher_ts"), timeout_s)
    )
    settled = running.with_running_aggregates(
        first_arrivals,
        sequence_keys,
        ["seq_no"],
        settled_ts=running.greatest(
            F.greatest(F.least(arrival, deadline), gap_deadline)
        ),
        previous_released=running.nearest(F.when(is_released, seq_no), inclusive=False),
    )
    return settled.select(
        *sequence_keys,
        "seq_no",
        F.when(is_released, "released").otherwise("expired").alias("outcome"),
        F.when(is_released, F.col("settled_ts")).alias("released_ts"),
        F.when(
            is_released, seq_no - 1 - F.coalesce("previous_released", F.lit(-1))
        ).alias("skipped_before"),
    )
