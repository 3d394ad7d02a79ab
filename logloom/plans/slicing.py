"""Range partitioning of rows into slices of roughly equal size, regardless of key skew."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from logloom.plans.sizing import MIN_SLICE_ROWS, get_parallelism, get_int_setting

# Together these limit the sample sorted by one task. _MAX_SLICES also limits the boundaries embedded in the plan.
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32

_TARGET_SLICE_ROWS = 4_000_000

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Whether a row's key matches its slice's lower boundary, its upper boundary, or neither.
_LOWER_EDGE, _UPPER_EDGE, _INNER = -1, 0, 1


def _compact_key(rows: DataFrame, key: str) -> Column:
    """Limit a key to 32 bytes by hashing long values. Equal keys must be adjacent, but key order does not matter."""
    if not isinstance(rows.schema[key].dataType, (StringType, BinaryType)):
        return F.col(key)
    return F.when(F.octet_length(key) < 32, F.col(key).cast("binary")).otherwise(
        F.unhex(F.sha2(key, 256))
    )


class RangeSlicer:
    """A sample-based range partitioner on (keys, order), sized to keep the cluster busy and each task small."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        spark, row_count = rows.sparkSession, rows.count()
        target_slices = max(get_parallelism(spark), row_count // _TARGET_SLICE_ROWS)
        self.slices = max(
            1,
            min(
                target_slices,
                row_count // get_int_setting(spark, MIN_SLICE_ROWS),
                _MAX_SLICES,
            ),
        )
        self._keys = {name: _compact_key(rows, name) for name in keys}
        self._place = F.struct(
            *(value.alias(name) for name, value in self._keys.items()), *order
        )

        fraction = min(1.0, self.slices * _SAMPLES_PER_SLICE / max(row_count, 1))
        sample = rows.sample(fraction, seed=0).agg(
            F.sort_array(F.collect_list(self._place)).alias("places")
        )
        boundaries = F.transform(
            F.sequence(F.lit(1), F.lit(self.slices - 1)),
            lambda boundary_no: F.get(
                "places", (boundary_no / self.slices * F.size("places")).cast("int")
            ),
        )
        # Store the boundaries as JSON so that thousands of them become a plan literal in a single call.
        serialized = F.transform(
            F.array_compact(boundaries),
            lambda boundary: F.to_json(boundary, _TIMESTAMP_OPTIONS),
        )
        self._cuts = sample.select(serialized).first()[0] if self.slices > 1 else []
        self._cuts_type = sample.schema["places"].dataType

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before a row, and ``_edge``, which marks boundary keys."""
        # Binary search with one projection per level, so that it runs as generated code.
        rows = rows.withColumn("_place", self._place)
        node = F.lit(0)
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots = self._constant(self._cuts[2**level - 1 :: 2 ** (level + 1)])
            goes_right = F.when(F.get(pivots, node) <= F.col("_place"), 1).otherwise(0)
            rows = rows.withColumn("_slice", node * 2 + goes_right)
            node = F.col("_slice")

        # explode() acts as an optimizer barrier. Without it, Catalyst would inline the levels into each other
        # for every filter and join on the slice, doubling the expression size with each level.
        rows = rows.withColumn("_slice", F.explode(F.array(node))).drop("_place")
        is_lower, is_upper = (
            self._has_key_of_cut(F.col("_slice") + edge)
            for edge in (_LOWER_EDGE, _UPPER_EDGE)
        )
        return rows.withColumn(
            "_edge",
            F.when(is_lower, _LOWER_EDGE).when(is_upper, _UPPER_EDGE).otherwise(_INNER),
        )

    def chain(self) -> Column:
        """Derive a grouping value from ``_slice`` and ``_edge`` that is shared only by segments of the same key.

        A slice's inner keys form a group with a single segment, so nothing is carried to or from them.
        """
        slice_no, edge = F.col("_slice"), F.col("_edge")
        return F.struct(
            F.when(edge == _INNER, slice_no), *self._key_of_cut(slice_no + edge)
        )

    def _has_key_of_cut(self, boundary_no: Column) -> Column:
        matches = (
            key.eqNullSafe(boundary_key)
            for key, boundary_key in zip(
                self._keys.values(), self._key_of_cut(boundary_no)
            )
        )
        return reduce(operator.and_, matches, F.lit(True))

    def _key_of_cut(self, boundary_no: Column) -> list[Column]:
        boundaries = self._constant(self._cuts)
        return [F.get(boundaries[name], boundary_no) for name in self._keys]

    def _constant(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), self._cuts_type, _TIMESTAMP_OPTIONS
        )
