"""Record headers: an ordered list of (header_key, header_value). For duplicate keys, the last value takes precedence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.binary import utf8_bytes
from logloom.functions.expressions import bind_once

# Preserves the original event time, in decimal epoch microseconds, across logs that assign their own timestamps.
EVENT_TIME_HEADER = "event_ts_us"


def header_count(headers: Column | str) -> Column:
    return F.coalesce(F.array_size(headers), F.lit(0))


def last_header_value(headers: Column, key: str) -> Column:
    return F.try_element_at(
        F.filter(headers, lambda entry: entry["header_key"] == key), F.lit(-1)
    )["header_value"]


def format_headers(headers: Column) -> Column:
    """Format headers as comma-separated ``key=HEX`` pairs, rendering nulls as empty strings."""

    def format_entry(entry: Column) -> Column:
        return F.concat_ws(
            "", entry["header_key"], F.lit("="), F.hex(entry["header_value"])
        )

    return F.concat_ws(",", F.transform(headers, format_entry))


def extract_event_time(headers: Column) -> Column:
    """Parse the event time header as a timestamp. Return null if it is missing or is not 1 to 17 digits."""
    return bind_once(
        last_header_value(headers, EVENT_TIME_HEADER).cast("string"),
        lambda text: F.when(
            text.rlike(r"\A[0-9]{1,17}\z"), F.timestamp_micros(text.cast("bigint"))
        ),
    )


def set_event_time_header(headers: Column, event_ts: Column) -> Column:
    """Remove any existing event time headers, then append one for ``event_ts`` unless it is null."""
    other_headers = F.filter(
        headers, lambda entry: ~entry["header_key"].eqNullSafe(EVENT_TIME_HEADER)
    )
    new_header = F.struct(
        F.lit(EVENT_TIME_HEADER).alias("header_key"),
        utf8_bytes(F.unix_micros(event_ts).cast("string")).alias("header_value"),
    )
    return F.when(F.isnull(event_ts), other_headers).otherwise(
        F.coalesce(F.array_append(other_headers, new_header), F.array(new_header))
    )
