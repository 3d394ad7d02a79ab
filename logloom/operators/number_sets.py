"""Bitmap sets of offsets or sequence numbers, stored as one 64-bit word per row.

Each row has its keys, ``word_no`` and ``bits``, where bit b is set if word_no * 64 + b is in the set.
Adjacent numbers are usually in the same file, so map-side aggregation packs them and the shuffle moves
up to 64 times fewer rows. Packing also deduplicates, so redeliveries need no separate handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.plans import running
from logloom.plans.lookup import lookup_join


def word_index(number_col: str) -> Column:
    return F.shiftright(number_col, 6).alias("word_no")


def bit_mask(number_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int({number_col} & 63))")


def mask_below(number_col: str) -> Column:
    """Return a mask of the bits in the row's word for numbers below ``number_col``, or 0 if that column is null."""
    return F.expr(
        f"CASE WHEN word_no < shiftright({number_col}, 6) THEN -1L "
        f"WHEN word_no = shiftright({number_col}, 6) THEN ~shiftleft(-1L, int({number_col} & 63)) ELSE 0L END"
    )


def highest_set_number(bits: Column) -> Column:
    """Return the highest number encoded by ``bits`` in the row's word, or null if no bit is set."""
    return F.when(bits != 0, F.shiftleft("word_no", 6) + (F.length(F.bin(bits)) - 1))


def pack_bitmaps(
    df: DataFrame, keys: Sequence[str], number_col: str, *aggregates: Column
) -> DataFrame:
    """Pack each key's numbers into bitmap words, computing any extra ``aggregates`` over each word's rows."""
    return df.groupBy(*keys, word_index(number_col)).agg(
        F.bit_or(bit_mask(number_col)).alias("bits"), *aggregates
    )


def anti_join_bitmaps(
    df: DataFrame, bitmaps: DataFrame, keys: Sequence[str], number_col: str
) -> DataFrame:
    """Return the rows whose number is not in the bitmap for their key."""
    join_keys = [*keys, "word_no"]
    joined = lookup_join(
        df.withColumn("word_no", word_index(number_col)),
        bitmaps.select(*join_keys, "bits"),
        join_keys,
        "left",
        spread_by=number_col,
    )
    return joined.where(
        F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask(number_col)) == 0
    ).select(*df.columns)


def unpack(bitmaps: DataFrame, number_col: str) -> DataFrame:
    """Explode ``bitmaps`` into one row per number, keeping the other columns."""
    return (
        bitmaps.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(F.getbit("bits", "bit") == 1)
        .withColumn(number_col, F.shiftleft("word_no", 6) + F.col("bit"))
        .drop("bit")
    )


def with_contiguous_count(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``unbroken``, the count of a word's numbers in the contiguous run from 0. Numbers must be non-negative."""
    counted = running.with_running_aggregates(
        bitmaps,
        keys,
        ["word_no"],
        below=running.total(F.bit_count("bits"), inclusive=False),
    )
    trailing_ones = F.length(F.substring_index(F.bin("bits"), "0", -1))
    lower_words_full = F.col("below") == F.shiftleft("word_no", 6)
    return counted.withColumn(
        "unbroken", F.when(lower_words_full, trailing_ones).otherwise(0)
    ).drop("below")


def rank_distinct_numbers(
    df: DataFrame, keys: Sequence[str], number_col: str
) -> DataFrame:
    """Return each key's distinct numbers with their zero-based rank (``lower_numbers``) and ``previous`` number, if any."""
    bits = F.col("bits")
    bitmaps = running.with_running_aggregates(
        pack_bitmaps(df, keys, number_col),
        keys,
        ["word_no"],
        in_lower_words=running.total(F.bit_count(bits), inclusive=False),
        before_word=running.greatest(highest_set_number(bits), inclusive=False),
    )
    lower_bits = bits.bitwiseAND(mask_below(number_col))
    return unpack(bitmaps, number_col).select(
        *keys,
        number_col,
        (F.col("in_lower_words") + F.bit_count(lower_bits)).alias("lower_numbers"),
        F.coalesce(highest_set_number(lower_bits), "before_word").alias("previous"),
    )
