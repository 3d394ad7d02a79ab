"""Running counts, sums, min/max and last non-null values per key, exact even under extreme skew.

Offsets, ranks, clocks and watermarks are all running aggregates. A plain window processes each key in one
task, but a log has few partitions and very hot keys. Large inputs are therefore handled in three steps:

1. Range-partition the rows by (keys, order) into slices of roughly equal size. The boundaries come from a
   sample, which affects only the balance of the slices, never the result. A hot key spans many slices.
2. Evaluate the window within each slice, one task per slice.
3. Merge in the carry-over from earlier slices. Only a slice's first and last key can continue in another slice.
   With one more row for all its other keys, three rows per slice are broadcast, regardless of data size.

The rows are shuffled once, as with a plain window. A row's slice depends only on the row and the
boundaries, so tasks retried after an executor failure produce the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from logloom.plans.sizing import is_small
from logloom.plans.slicing import RangeSlicer
from logloom.plans.workspace import stage


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate; build one with ``count``, ``total``, ``greatest``, ``least`` or ``nearest``.

    The window frame extends from the key's first row to the current row, or with ``backward`` from the current
    row to the last. ``inclusive=False`` excludes the current row.
    """

    value: Column | str
    fold: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True
    backward: bool = False

    def over(
        self,
        value: Column | str,
        keys: Sequence[str],
        order: Sequence[str],
        inclusive: bool,
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            *(map(F.desc, order) if self.backward else order)
        )
        aggregated = self.fold(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )
        return F.coalesce(aggregated, F.lit(0)) if self.fold is F.sum else aggregated

    def summary(self, value: str, order: Sequence[str]) -> Column:
        """Return the partial aggregate for a whole slice, independent of input row order."""
        if self.fold is not _last_not_null:
            return self.fold(value)
        sort_key = F.when(
            F.isnotnull(value), F.struct(*order) if len(order) > 1 else F.col(order[0])
        )
        return F.min_by(value, sort_key) if self.backward else F.max_by(value, sort_key)


def _last_not_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def total(value: Column | str, **extent: bool) -> RunningAggregate:
    """Return a running sum, which is 0 if the frame has no non-null values."""
    return RunningAggregate(
        value,
        F.sum,
        lambda slice_sum, carry: slice_sum + F.coalesce(carry, F.lit(0)),
        **extent,
    )


def count(**extent: bool) -> RunningAggregate:
    """Return a running row count, starting at 1, or at 0 with ``inclusive=False``."""
    return total(F.lit(1), **extent)


def greatest(value: Column | str, **extent: bool) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest, **extent)


def least(value: Column | str, **extent: bool) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, **extent)


def nearest(value: Column | str, **extent: bool) -> RunningAggregate:
    """Return the nearest non-null value in the frame; ``inclusive=False`` acts as lag/lead ignoring nulls."""
    return RunningAggregate(value, _last_not_null, F.coalesce, **extent)


@dataclass(frozen=True)
class RunningSpec:
    """Running aggregate ``columns`` per ``keys``, which may be empty. ``order`` is ascending and must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]
    columns: Mapping[str, RunningAggregate]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add the columns of a single ``RunningSpec``."""
    return apply_running_specs(rows, RunningSpec(keys, order, columns))


def apply_running_specs(
    rows: DataFrame, *specs: RunningSpec, distinct: bool = False
) -> DataFrame:
    """Add the columns of several specs. They can share one staged table, so none may depend on another's output.

    Small inputs use plain windows, unless a spec has no keys, since its window would run in a single task.
    With ``distinct``, duplicate rows are dropped within the first spec's shuffle, which avoids an extra shuffle.
    """
    aggregates = {name: agg for spec in specs for name, agg in spec.columns.items()}
    inputs = {_input_column_name(name): agg.value for name, agg in aggregates.items()}
    result = rows.withColumns(
        {name: F.col(v) if isinstance(v, str) else v for name, v in inputs.items()}
    )
    if all(spec.keys for spec in specs) and is_small(rows):
        result = result.repartition(*specs[0].keys).distinct() if distinct else result
        for spec in specs:
            result = result.withColumns(_build_window_columns(spec, spec.keys))
    else:
        sort_columns = dict.fromkeys(
            name for spec in specs for name in (*spec.keys, *spec.order)
        )
        result, projection = _stage_projection(
            result, [*sort_columns, *inputs], distinct
        )
        for spec in specs:
            result = _aggregate_in_slices(
                result, projection, spec, distinct and spec is specs[0]
            )
    return result.select(*dict.fromkeys([*rows.columns, *aggregates]))


def number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    start: int = 0,
    used: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add a column ``name`` with consecutive row numbers per key, beginning at ``start``.

    Pass ``used`` to continue an earlier numbering: it holds the keys and a ``used`` column with the count of
    numbers already assigned. Its rows sort first within their key and seed the running sum, which avoids a join.
    """
    if used is None:
        counted = apply_running_specs(
            rows, RunningSpec(keys, order, {name: count()}), distinct=distinct
        )
        return counted.withColumn(name, F.col(name) + (start - 1))
    seeded = rows.unionByName(
        used.select(*keys, F.col("used").alias("_used")), allowMissingColumns=True
    )
    return (
        apply_running_specs(
            seeded,
            RunningSpec(keys, order, {name: total(F.coalesce("_used", F.lit(1)))}),
            distinct=distinct,
        )
        .where(F.isnull("_used"))
        .select(*rows.columns, (F.col(name) + (start - 1)).alias(name))
    )


def _input_column_name(name: str) -> str:
    return f"_input_{name}"


def _build_window_columns(
    spec: RunningSpec, partition_by: Sequence[str]
) -> dict[str, Column]:
    return {
        name: agg.over(
            _input_column_name(name), partition_by, spec.order, agg.inclusive
        )
        for name, agg in spec.columns.items()
    }


def _aggregate_in_slices(
    rows: DataFrame, projection: DataFrame, spec: RunningSpec, distinct: bool
) -> DataFrame:
    aggregates = spec.columns.items()
    slicer = RangeSlicer(
        projection, spec.keys, [name for name in spec.order if name not in spec.keys]
    )
    carry_columns = {
        f"_carry_{name}": agg.over(name, ["_chain"], ["_slice"], inclusive=False)
        for name, agg in aggregates
    }
    carry_df = (
        slicer.assign(projection)
        .groupBy("_slice", "_edge")
        .agg(
            *(
                agg.summary(_input_column_name(name), spec.order).alias(name)
                for name, agg in aggregates
            )
        )
        .withColumn("_chain", slicer.chain())
        .withColumns(carry_columns)
        .select("_slice", "_edge", *carry_columns)
    )
    sliced = slicer.assign(rows).repartitionById(slicer.slices, "_slice")
    return (
        (sliced.distinct() if distinct else sliced)
        .withColumns(_build_window_columns(spec, [*spec.keys, "_slice"]))
        .join(F.broadcast(carry_df), ["_slice", "_edge"], "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col(f"_carry_{name}"))
                for name, agg in aggregates
            }
        )
        .drop("_slice", "_edge", *carry_columns)
    )


def _stage_projection(
    rows: DataFrame, columns: Sequence[str], distinct: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to shuffle and a staged table containing ``columns`` for sampling and partial aggregation.

    All columns are staged to avoid recomputing the rows, unless that would copy binary record payloads.
    """
    if any(
        isinstance(field.dataType, BinaryType) and field.name not in columns
        for field in rows.schema
    ):
        projection = rows.select(*columns)
        return rows, stage(projection.distinct() if distinct else projection)
    staged = stage(rows.distinct() if distinct else rows)
    return staged, staged
