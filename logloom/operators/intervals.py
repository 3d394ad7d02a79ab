"""Point-in-interval range joins that avoid a Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.plans import running
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import stage

_ROWS_PER_BLOCK = 256
_BLOCKS_PER_LIST = 2**16


def join_ranges(
    df: DataFrame, value_col: str, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``df`` to ``ranges`` on ``keys`` where low <= ``value_col`` < high. A null low is unbounded.

    log_offset must be unique per key in ``df``. The bounds are unioned with the rows and sorted, mapping each range
    to a range of ranks. Ranks are contiguous, so the join uses equal-sized blocks regardless of key skew or
    range width. The cost is proportional to the size of the inputs and the result.
    """
    extra_columns = [
        name for name in ranges.columns if name not in (*keys, "low", "high")
    ]
    bounds = ranges.select(
        *keys, F.explode(F.array("low", "high")).alias(value_col)
    ).distinct()
    # Bounds have a null _is_row, so they sort before rows with the same value.
    combined = df.withColumn("_is_row", F.lit(1)).unionByName(
        bounds, allowMissingColumns=True
    )
    is_row = F.isnotnull("_is_row")
    order_by = list(dict.fromkeys([value_col, "_is_row", "log_offset"]))
    ranked = stage(
        running.with_running_aggregates(
            combined, keys, order_by, _rank=running.total("_is_row", inclusive=False)
        )
    )

    for bound in ("low", "high"):
        bound_ranks = ranked.where(~is_row).select(
            *keys, F.col(value_col).alias(bound), F.col("_rank").alias(f"_{bound}")
        )
        ranges = ranges.join(bound_ranks, [*keys, bound], "left")
    first_block, last_block = (
        F.expr(f"{rank} div {_ROWS_PER_BLOCK}") for rank in ("_low", "(_high - 1)")
    )
    range_blocks = (
        ranges.fillna({"_low": 0})
        .where("_low < _high")
        .withColumn(
            "_block",
            F.explode(F.sequence(first_block, last_block, F.lit(_BLOCKS_PER_LIST))),
        )
        .withColumn(
            "_block",
            F.explode(
                F.sequence(
                    "_block",
                    F.least(F.col("_block") + _BLOCKS_PER_LIST - 1, last_block),
                )
            ),
        )
    )
    row_blocks = ranked.where(is_row).withColumn(
        "_block", F.expr(f"_rank div {_ROWS_PER_BLOCK}")
    )
    joined = lookup_join(
        row_blocks, stage(range_blocks), [*keys, "_block"], spread_by="_block"
    )
    return joined.where("_low <= _rank AND _rank < _high").select(
        *df.columns, *extra_columns
    )


def min_over_covering_intervals(
    points: DataFrame, intervals: DataFrame, levels: int
) -> DataFrame:
    """Return each distinct ``point`` with ``least``, the minimum ``value`` over intervals where start <= point < end.

    Points and bounds are BIGINT. Intervals must be non-empty and span fewer than 2**levels points.

    A level-k block is an aligned range of 2**k points (a dyadic interval). Each interval is covered exactly by its
    first and last full blocks at each level, and each point falls in one block per level. Both sides therefore grow
    by at most a logarithmic factor. Intervals are aggregated per block, then equi-joined to the points.
    """

    def get_block_index(point: Column) -> Column:
        return F.call_function("shiftright", point, F.col("level"))

    first_block = get_block_index(F.col("start") - 1) + 1
    last_block = get_block_index(F.col("end")) - 1
    max_level = F.length(F.bin(F.col("end") - F.col("start"))) - 1
    interval_blocks = (
        intervals.withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
        .where(first_block <= last_block)
        .withColumn(
            "block", F.explode(F.array_distinct(F.array(first_block, last_block)))
        )
        .groupBy("level", "block")
        .agg(F.min("value").alias("value"))
    )
    point_blocks = (
        points.select("point")
        .distinct()
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
        .withColumn("block", get_block_index(F.col("point")))
    )
    return (
        lookup_join(
            point_blocks, interval_blocks, ["level", "block"], "left", spread_by="point"
        )
        .groupBy("point")
        .agg(F.min("value").alias("least"))
    )
