"""Spark helpers shared by the operators: reading text columns, calling Python UDFs, and joining results back."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.plans.sizing import fits_broadcast
from logloom.plans.workspace import build_and_stage
from logloom.session import overridden, ship_library

# Composite document key. The text hash distinguishes different texts that share an id.
DOCUMENT_KEY = ("doc_id", "text_hash")

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size for long texts, unless the session already sets it."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(4 * 2**20))


def utf8(column: str = "text") -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def document_key() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(utf8()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text bytes of each row with a non-null id."""
    return docs.where(F.isnotnull("doc_id")).select(
        *document_key(), utf8().alias("text")
    )


def with_arrow_columns(
    df: DataFrame, func: Callable, fields_ddl: str, *input_columns: Column
) -> DataFrame:
    """Add the columns in ``fields_ddl`` using ``func``, which maps Arrow arrays to a struct array."""
    prepare_workers(df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter and column that uses its result.
    udf = F.arrow_udf(
        lambda *arrays: func(*arrays), f"STRUCT<{fields_ddl}>"
    ).asNondeterministic()
    struct_column = unused_column_prefix(df)
    return _flatten_struct(
        df.withColumn(struct_column, udf(*input_columns)), struct_column
    )


def join_results(
    df: DataFrame,
    results: DataFrame,
    join_keys: Sequence[Column],
    *,
    sparse: bool = False,
) -> DataFrame:
    """Left-join ``results`` to ``df``, leaving nulls for unmatched rows.

    The leading columns of ``results`` form a unique key matching ``join_keys``, expressions over ``df``. Dense results
    grow with the corpus and always use a sort-merge join. ``sparse`` results are broadcast if their measured size fits.
    """
    prefix = unused_column_prefix(df, results)
    key_names = results.columns[: len(join_keys)]
    join_columns = [prefix + column for column in key_names]
    packed_results = results.select(
        *key_names, F.struct(*results.columns[len(join_keys) :])
    ).toDF(*join_columns, prefix)
    packed_results = (
        F.broadcast(packed_results)
        if sparse and fits_broadcast(results)
        else packed_results.hint("merge")
    )
    # Compute the join keys first to avoid shuffling text that is not needed downstream.
    return _flatten_struct(
        df.withColumns(dict(zip(join_columns, join_keys)))
        .join(packed_results, join_columns, "left")
        .drop(*join_columns),
        prefix,
    )


def unused_column_prefix(*dfs: DataFrame) -> str:
    """Return a prefix that no column name in ``dfs`` starts with."""
    prefix = "_result"
    while any(column.lower().startswith(prefix) for df in dfs for column in df.columns):
        prefix += "_"
    return prefix


def run_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Run a series of staged steps and keep only the final table.

    Each step's shuffle files are deleted once its table is written, so only one step's shuffle is on disk at a time.
    """
    prepare_workers(spark)
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        return build_and_stage(spark, steps)


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(column)[field] for field in df.schema[column].dataType.names}
    ).drop(column)
