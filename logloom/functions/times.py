"""Timestamp arithmetic with microsecond precision, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US


def plus_seconds(timestamp: Column | str, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + round(seconds * SECOND_US))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    quotient = F.call_function("div", dividend, F.lit(divisor))
    return quotient - (dividend % divisor < 0).cast("int")


def epoch_minute(timestamp: Column | str) -> Column:
    """Return the number of minutes since the Unix epoch (UTC), rounded down."""
    return floor_divide(F.unix_micros(timestamp), MINUTE_US)


def minute_start(timestamp: Column | str) -> Column:
    return F.timestamp_micros(epoch_minute(timestamp) * MINUTE_US)


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to the microsecond."""
    return F.timestamp_micros(floor_divide(nanos, 1000))
