"""Schemas and readers for the input tables in a data folder.

Each table is stored at ``<data_dir>/<name>.parquet``, as either a single Parquet file or a folder of files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.model import FIELD_LIST_TYPE, HEADERS_TYPE, POSITION_KEY
from logloom.paths import SharedPath
from logloom.sources.pace import DRAIN, Pace

_SCHEMA_REQUEST_DDL = f"""
    request_id BIGINT, requested_ts TIMESTAMP, subject STRING, schema_format STRING, record_name STRING,
    schema_text STRING, field_list {FIELD_LIST_TYPE}"""

SCHEMAS = {
    "topic_log": f"""
        topic STRING, partition_no INT, log_offset BIGINT, event_ts TIMESTAMP, arrival_ts TIMESTAMP,
        record_key BINARY, record_value BINARY, headers {HEADERS_TYPE}""",
    "stream_events": """
        event_key STRING, event_name STRING, event_ts TIMESTAMP,
        partition_no INT, log_offset BIGINT, arrival_ts TIMESTAMP""",
    "sequenced_events": """
        producer_id BIGINT, seq_no BIGINT, event_name STRING,
        partition_no INT, log_offset BIGINT, arrival_ts TIMESTAMP""",
    "outbox": f"""
        message_id BIGINT, producer_id BIGINT, created_ts TIMESTAMP, message_key STRING,
        wanted_partition INT, headers {HEADERS_TYPE},
        person STRUCT<name STRING, age FLOAT, address STRING, code_postal INT, firstname STRING,
                      mytest STRUCT<text STRING>>,
        address STRUCT<street STRING, city STRING>,
        contact STRUCT<name STRING, age BIGINT>,
        profile STRUCT<name STRING, favorite_number BIGINT, favorite_color STRING>,
        note STRING""",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "delivery_reports": """
        report_id BIGINT, producer_id BIGINT, report_ts TIMESTAMP, report_kind STRING, topic STRING,
        partition_no INT, log_offset BIGINT, record_key BINARY, attempts INT, error_text STRING""",
    "trace_lines": "line_id BIGINT, consumer_group STRING, line_text STRING",
    "offset_commits": """
        commit_id BIGINT, consumer_group STRING, topic STRING, partition_no INT,
        committed_offset BIGINT, commit_ts TIMESTAMP""",
    "assignment_changes": """
        change_id BIGINT, consumer_group STRING, member_name STRING, topic STRING, partition_no INT,
        change_kind STRING, start_offset BIGINT, changed_ts TIMESTAMP""",
    "schema_versions": f"""
        subject STRING, version_no INT, schema_id BIGINT, schema_format STRING, record_name STRING,
        schema_text STRING, field_list {FIELD_LIST_TYPE}""",
    "schema_requests": _SCHEMA_REQUEST_DDL,
    "schema_uploads": _SCHEMA_REQUEST_DDL,
    "topic_settings": "topic STRING, value_format STRING, subject_strategy STRING, collection_name STRING",
    "key_routes": "route_key STRING, target_topic STRING, target_partition INT",
}


def table_path(folder: SharedPath, name: str) -> SharedPath:
    return folder / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a table, including redelivered duplicates."""
    path = table_path(SharedPath(spark, data_dir), name)
    return spark.read.schema(SCHEMAS[name]).parquet(str(path)).drop("batch")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, pace: Pace = DRAIN
) -> DataFrame:
    """Stream a table's existing files, oldest first, followed by new files as they arrive."""
    return stream_parquet(
        table_path(SharedPath(spark, data_dir), name), SCHEMAS[name], pace
    ).drop("batch")


def stream_parquet(
    path: SharedPath, schema: StructType | str, pace: Pace = DRAIN
) -> DataFrame:
    """Stream a single Parquet file or a folder of Parquet files."""
    folder, separator, name = str(path).rpartition("/")
    # The file source requires a folder or a glob, so use a glob that matches only the single file.
    location = f"{folder}{separator}{{{name}}}" if path.is_file() else str(path)
    return (
        path.spark.readStream.schema(schema)
        .options(**pace.file_options())
        .parquet(location)
    )


def deduplicate_by_position(df: DataFrame) -> DataFrame:
    """Return one row per log position. ``df`` should contain only the position and any other required columns.

    Redeliveries are exact duplicates, so a hash aggregation suffices, whereas picking one value per position
    would need a sort. Duplicates are combined before the shuffle, so heavily repeated records cause no skew.
    """
    return df.distinct()


def read_records(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Read deduplicated log records with all columns, optionally filtered to one topic."""
    log_df = read_table(spark, data_dir, "topic_log")
    return deduplicate_by_position(
        log_df if topic is None else log_df.where(F.col("topic") == topic)
    )


def read_positions(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read deduplicated log positions with the given columns. No other columns are scanned or shuffled."""
    return deduplicate_by_position(
        read_table(spark, data_dir, "topic_log").select(*POSITION_KEY, *columns)
    )
