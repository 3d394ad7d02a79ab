"""Compute when a delay buffer releases events, using running aggregates instead of replaying the buffer.

Events have event_key, event_name, event_ts, a position and arrival_ts. Events with the same ``buffer_keys``,
such as an event key or a partition, share one buffer. An event's due time is its event_ts plus the delay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.expressions import (
    first_matching_status,
    is_missing,
    explode_one_or_two,
)
from logloom.functions.times import plus_seconds
from logloom.model import ARRIVAL_ORDER
from logloom.plans import running

# Sort by event time, breaking ties by arrival order.
EVENT_TIME_ORDER = ("event_ts", *ARRIVAL_ORDER)

# Buffer release order, using the columns added by ``with_wall_clock_release`` and ``with_event_clock_outcome``.
WALL_CLOCK_ORDER = ("released_ts", *EVENT_TIME_ORDER)
EVENT_CLOCK_ORDER = ("leaves_at", "is_held", *ARRIVAL_ORDER)


def event_validation_checks() -> dict[str, Column]:
    """Return the conditions under which a delay buffer rejects an event, in evaluation order."""
    return {
        "no_key": is_missing("event_key"),
        "no_name": is_missing("event_name"),
        "no_time": F.isnull("event_ts"),
    }


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep valid events, using predicates that can be pushed down to a Parquet scan."""
    return events.where("event_key != '' AND event_name != '' AND event_ts IS NOT NULL")


def with_wall_clock_release(events: DataFrame, delay_s: float) -> DataFrame:
    """Add released_ts and is_late for a buffer driven by arrival time."""
    due_ts = plus_seconds("event_ts", delay_s)
    return events.withColumns(
        {
            "released_ts": F.greatest("arrival_ts", due_ts),
            "is_late": F.col("arrival_ts") > due_ts,
        }
    )


def with_event_clock_outcome(
    events: DataFrame, buffer_keys: Sequence[str], delay_s: float
) -> DataFrame:
    """Add ``outcome`` for a buffer whose clock, clock_ts, is the running maximum event_ts per ``buffer_keys``.

    An event is released once the clock passes its due time. It is 'late' if that has already happened on arrival,
    'on_time' if a later arrival triggers it, and otherwise remains 'buffered'.

    The clock is monotonic, so its value determines the release order. ``leaves_at`` holds that value: the clock
    at arrival for a late event, or the due time that the clock must exceed when ``is_held`` is true.
    """
    events_with_clock = running.with_running_aggregates(
        events,
        buffer_keys,
        ARRIVAL_ORDER,
        clock_ts=running.greatest("event_ts"),
        coming_ts=running.greatest("event_ts", backward=True),
    )
    clock_ts = F.col("clock_ts")
    due_ts = plus_seconds("event_ts", delay_s)
    return events_with_clock.withColumns(
        {
            "outcome": first_matching_status(
                "buffered", late=clock_ts > due_ts, on_time=F.col("coming_ts") > due_ts
            ),
            "leaves_at": F.greatest(clock_ts, due_ts),
            "is_held": clock_ts <= due_ts,
        }
    ).drop("coming_ts")


def build_release_schedule(
    events: DataFrame, buffer_keys: Sequence[str], delay_s: float
) -> DataFrame:
    """Return each event's ``with_event_clock_outcome`` result, the arrival that releases it and its release number.

    Every arrival that sets the clock is duplicated as a tick row at the new clock value. In release order, the
    first tick after a buffered event is then the one that releases it, which avoids a range join.
    """
    arrival = F.struct("partition_no", "log_offset", "arrival_ts")
    is_tick = F.col("is_tick")
    events_and_ticks = (
        with_event_clock_outcome(
            events.select(*dict.fromkeys((*buffer_keys, *EVENT_TIME_ORDER))),
            buffer_keys,
            delay_s,
        )
        .withColumn(
            "is_tick",
            explode_one_or_two(
                F.lit(False), F.lit(True), F.col("event_ts") == F.col("clock_ts")
            ),
        )
        .withColumns(
            {
                "leaves_at": F.when(is_tick, F.col("clock_ts")).otherwise(
                    F.col("leaves_at")
                ),
                "is_held": F.col("is_held") & ~is_tick,
            }
        )
    )
    scheduled = running.with_running_aggregates(
        events_and_ticks,
        buffer_keys,
        EVENT_CLOCK_ORDER,
        place=running.total((~is_tick).cast("int")),
        next_tick=running.nearest(F.when(is_tick, arrival), backward=True),
    )
    return scheduled.where(~is_tick).select(
        *dict.fromkeys((*buffer_keys, *EVENT_TIME_ORDER)),
        "outcome",
        F.when(F.col("is_held"), F.col("next_tick"))
        .otherwise(arrival)
        .alias("released_by"),
        F.when(F.col("outcome") != "buffered", F.col("place")).alias("release_no"),
    )
