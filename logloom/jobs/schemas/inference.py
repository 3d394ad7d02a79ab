"""Schema inference for schemaless JSON topics."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import json_values
from logloom.functions.binary import utf8_text
from logloom.functions.expressions import first_matching_status
from logloom.model import POSITION_KEY, TEXT_FORMATS
from logloom.plans.lookup import lookup_join, build_pushdown_filter
from logloom.plans.workspace import stage
from logloom.session import ship_library
from logloom.sources.tables import read_table, deduplicate_by_position

# Maps each JSON type to its count column.
_COUNT_COLUMN_BY_TYPE = {
    "null": "nulls",
    "boolean": "booleans",
    "integer": "integers",
    "number": "other_numbers",
    "string": "strings",
    "array": "arrays",
    "object": "objects",
}
# JSON Pointer to the root of a record.
_ROOT_PATH = ""


def infer_json_topic_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member path of each schemaless JSON topic, with its observed types and whether it is required.

    Records that are not JSON objects are ignored. Nested objects are traversed to any depth; arrays are not traversed.
    Nulls make a member optional without changing its type. A mix of integers and other numbers is inferred as
    'number', and any other mix as 'mixed'.
    """
    ship_library(spark)
    settings = read_table(spark, data_dir, "topic_settings")
    topics = settings.where(F.col("value_format").isin(*TEXT_FORMATS)).select("topic")
    log = read_table(spark, data_dir, "topic_log").where(
        build_pushdown_filter(topics, "topic")
    )
    records = deduplicate_by_position(
        lookup_join(log, topics, ["topic"], "left_semi").select(
            *POSITION_KEY, "record_value"
        )
    )
    partial_counts = records.select("topic", utf8_text("record_value")).mapInArrow(
        _count_member_types,
        "topic STRING, member_path STRING, kind STRING, records BIGINT",
    )
    count_exprs = (
        F.expr(f"sum(if(kind = '{json_type}', records, 0))").alias(column)
        for json_type, column in _COUNT_COLUMN_BY_TYPE.items()
    )
    path_counts = stage(
        partial_counts.groupBy("topic", "member_path").agg(
            F.sum("records").alias("present"), *count_exprs
        )
    )

    is_root = F.col("member_path") == _ROOT_PATH
    non_null_count = F.col("present") - F.col("nulls")
    inferred_type = first_matching_status(
        "mixed",
        null=non_null_count == 0,
        **{
            json_type: F.col(column) == non_null_count
            for json_type, column in _COUNT_COLUMN_BY_TYPE.items()
            if json_type not in ("null", "number")
        },
        number=F.col("integers") + F.col("other_numbers") == non_null_count,
    )
    topic_totals = path_counts.where(is_root).select(
        "topic", F.col("present").alias("records")
    )
    return (
        lookup_join(
            path_counts.where(~is_root),
            topic_totals,
            ["topic"],
            spread_by="member_path",
        )
        .withColumns(
            {
                "inferred_type": inferred_type,
                "is_required": non_null_count == F.col("records"),
            }
        )
        .drop("records")
    )


def _count_member_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts per batch, so that only distinct (topic, path, type) rows are sent back to the JVM."""
    for batch in batches:
        counts = Counter()
        for topic, text in zip(*(column.to_pylist() for column in batch.columns)):
            if (members := json_values.parse_object(text)) is not None:
                counts.update(
                    (topic, *member)
                    for member in [
                        (_ROOT_PATH, "object"),
                        *json_values.iter_member_types(members),
                    ]
                )
        if counts:
            topics, paths, json_types = zip(*counts)
            columns = [
                topics,
                list(map(json_values.storable, paths)),
                json_types,
                list(counts.values()),
            ]
            yield pa.record_batch(
                list(map(pa.array, columns)),
                ["topic", "member_path", "kind", "records"],
            )
