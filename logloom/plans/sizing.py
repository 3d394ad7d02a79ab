"""Size checks for choosing between a plain plan and a skew-resistant one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

SMALL_INPUT_BYTES = "spark.logloom.smallInputBytes"
MAX_BROADCAST_BYTES = "spark.logloom.maxBroadcastBytes"
MIN_SLICE_ROWS = "spark.logloom.minSliceRows"

_DEFAULTS = {
    # Matches the default of spark.sql.autoBroadcastJoinThreshold.
    SMALL_INPUT_BYTES: 10 * 2**20,
    MAX_BROADCAST_BYTES: 64 * 2**20,
    MIN_SLICE_ROWS: 10_000,
}


def get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to keep the cluster busy."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the stored size of the largest source of ``df``, or a very large value if unknown. Triggers no job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether every source of ``df`` is a small fraction of one input split.

    A single task decodes such a source anyway, so splitting its keys has no benefit. Files are compressed, so
    this does not reflect memory usage and must not be used to decide on a broadcast.
    """
    return estimate_source_bytes(df) <= get_int_setting(
        df.sparkSession, SMALL_INPUT_BYTES
    )


def measure_decoded_bytes(df: DataFrame) -> int:
    """Return the approximate in-memory size of ``df`` once decoded. Triggers one job."""
    column_sizes = (
        _value_bytes(df[index], field.dataType) for index, field in enumerate(df.schema)
    )
    return df.agg(F.sum(sum(column_sizes, F.lit(8).cast("bigint")))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the broadcast limit."""
    limit = get_int_setting(df.sparkSession, MAX_BROADCAST_BYTES)
    return limit >= 0 and measure_decoded_bytes(df) <= limit


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(data_type, StructType):
        size = sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(8),
        )
    elif isinstance(data_type, ArrayType):
        size = F.aggregate(
            value,
            F.lit(16).cast("bigint"),
            lambda acc, x: acc + _value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, (MapType, VariantType)):
        size = F.octet_length(F.to_json(value))
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(0)) + 8
