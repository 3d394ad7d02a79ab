"""Joins between a large, possibly skewed DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.plans.sizing import fits_broadcast, get_parallelism
from logloom.plans.workspace import stage_if_large

_MAX_PUSHED_VALUES = 1_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "log_offset",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` without sending a hot key of ``df`` to a single task.

    ``lookup_df`` is broadcast if its measured size allows it, which avoids shuffling ``df``. Otherwise
    ``df`` is salted by ``spread_by``, a column that varies within a key, and each lookup row is replicated
    only for the salts that occur with its key. Salting is skipped if ``spread_by`` is itself a join key.
    ``how`` is inner, left, left_semi or left_anti.
    """
    on = list(on)
    lookup_df = stage_if_large(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)
    if spread_by in on:
        return df.join(lookup_df.hint("merge"), on, how)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(get_parallelism(df.sparkSession)))
    )
    salted_lookup = (
        salted.select(*on, "_salt").distinct().join(lookup_df.hint("merge"), on)
    )
    return salted.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")


def build_pushdown_filter(lookup_df: DataFrame, column: str) -> Column:
    """Build a filter that can be pushed down to a scan before joining with ``lookup_df`` on ``column``.

    Uses an IN list of the distinct values. If there are too many, uses their min/max range and leaves exact
    matching to the join.
    """
    values = [
        row[0]
        for row in lookup_df.select(column).distinct().take(_MAX_PUSHED_VALUES + 1)
    ]
    if len(values) <= _MAX_PUSHED_VALUES:
        return F.col(column).isin(values)
    return F.col(column).between(*lookup_df.agg(F.min(column), F.max(column)).first())
