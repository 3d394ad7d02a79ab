"""Readers for the event tables used by the ordering jobs."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.event_time import EVENT_TIME_ORDER, filter_valid_events
from logloom.operators.sequences import filter_valid_sequence_events
from logloom.sources.tables import read_table, deduplicate_by_position


def read_valid_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read valid, deduplicated stream events with their timestamps, position and the given columns."""
    events = filter_valid_events(read_table(spark, data_dir, "stream_events"))
    return deduplicate_by_position(events.select(*EVENT_TIME_ORDER, *columns))


def read_valid_sequenced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sequenced events that have a producer ID and a sequence number, including redeliveries."""
    return filter_valid_sequence_events(read_table(spark, data_dir, "sequenced_events"))
