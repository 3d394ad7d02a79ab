"""Reading a log from start offsets.

``start_offsets`` holds a start_offset per consumer group and partition, where null means the earliest offset.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logloom.model import PARTITION_KEY
from logloom.plans.lookup import lookup_join, build_pushdown_filter
from logloom.sources.tables import deduplicate_by_position

_MAX_PUSHED_BOUNDS = 128


def read_from_offsets(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return deduplicated log records at or after any start offset. Earlier records are never shuffled."""
    return deduplicate_by_position(
        filter_by_start_offsets(
            log.where(build_seek_filter(start_offsets)), start_offsets
        )
    )


def join_start_offsets(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Join each record to every start offset at or before it in its partition; null means the earliest offset."""
    return lookup_join(records, start_offsets, PARTITION_KEY).where(
        "start_offset IS NULL OR log_offset >= start_offset"
    )


def filter_by_start_offsets(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep records at or after any start offset, including redeliveries. Intended to run before any shuffle."""
    return join_start_offsets(records, _min_start_offsets(start_offsets)).select(
        *records.columns
    )


def build_seek_filter(start_offsets: DataFrame) -> Column:
    """Build a pushdown filter that prunes the topics, partitions and row groups not covered by any start offset.

    With too many partitions for one expression, fall back to the minimum offset per topic, and with too many
    topics, to the global minimum. ``filter_by_start_offsets`` then applies the exact row-level filter.
    """
    for keys in (PARTITION_KEY, ["topic"]):
        min_offsets = _min_start_offsets(start_offsets, keys).take(
            _MAX_PUSHED_BOUNDS + 1
        )
        if len(min_offsets) <= _MAX_PUSHED_BOUNDS:
            return _balanced_or(
                [_start_offset_predicate(row, keys) for row in min_offsets]
            )
    return build_pushdown_filter(start_offsets, "topic") & _start_offset_predicate(
        _min_start_offsets(start_offsets, []).first(), []
    )


def _start_offset_predicate(offset_row: Row, keys: Sequence[str]) -> Column:
    offset_predicate = (
        F.lit(True)
        if offset_row.start_offset is None
        else F.col("log_offset") >= offset_row.start_offset
    )
    return reduce(
        operator.and_, (F.col(key) == offset_row[key] for key in keys), offset_predicate
    )


def _balanced_or(predicates: Sequence[Column]) -> Column:
    """Combine predicates into a balanced OR tree, so that a scan can evaluate them without deep recursion."""
    if len(predicates) > 1:
        return _balanced_or(predicates[::2]) | _balanced_or(predicates[1::2])
    return predicates[0] if predicates else F.lit(False)


def _min_start_offsets(
    start_offsets: DataFrame, keys: Sequence[str] = PARTITION_KEY
) -> DataFrame:
    # Wrap the offset in a struct so that min() treats null as the lowest value instead of ignoring it.
    return start_offsets.groupBy(*keys).agg(
        F.min(F.struct("start_offset"))["start_offset"].alias("start_offset")
    )
