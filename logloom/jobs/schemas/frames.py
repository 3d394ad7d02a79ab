"""Jobs that inspect record frames in all topics configured with a framed format. Payloads are never decoded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import frames
from logloom.functions.schemas import subject_name
from logloom.model import FRAMED_FORMATS, OK, POSITION_KEY, PROTOBUF
from logloom.operators.catalogue import get_latest_versions, get_schemas_by_id
from logloom.operators.decoding import with_frame
from logloom.plans.lookup import lookup_join, build_pushdown_filter
from logloom.sources.tables import read_table, deduplicate_by_position


def inspect_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's frame, and split valid frames into schema id, header length and payload."""
    value = F.col("record_value")
    has_index = F.col("value_format") == PROTOBUF
    return (
        deduplicate_by_position(
            _read_framed_rows(spark, data_dir).select(
                *POSITION_KEY, value, "value_format"
            )
        )
        .withColumns(
            {
                "status": frames.frame_status(value, has_index),
                "header_bytes": frames.header_bytes(value, has_index),
            }
        )
        .select(
            *POSITION_KEY,
            "status",
            F.when(
                F.col("status").isin(OK, "bad_index"), frames.extract_schema_id(value)
            ).alias("schema_id"),
            "header_bytes",
            F.hex(frames.extract_payload(value, F.col("header_bytes"))).alias(
                "payload_hex"
            ),
        )
    )


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by topic and schema id, to find unknown ids and versions that can be retired."""
    catalogue = read_table(spark, data_dir, "schema_versions")
    usage = (
        deduplicate_by_position(_read_schema_ids(spark, data_dir, "arrival_ts"))
        .groupBy("topic", "schema_id")
        .agg(
            F.count("*").alias("records"),
            F.min("arrival_ts").alias("first_arrival_ts"),
            F.max("arrival_ts").alias("last_arrival_ts"),
        )
    )
    latest_versions = get_latest_versions(catalogue, "schema_id").withColumnRenamed(
        "schema_id", "latest_id"
    )
    registered_schemas = (
        lookup_join(catalogue, latest_versions, ["subject"], spread_by="version_no")
        .groupBy("schema_id")
        .agg(
            F.count_distinct("subject").alias("subjects"),
            F.bool_or(F.col("schema_id") == F.col("latest_id")).alias("is_latest"),
        )
        .join(get_schemas_by_id(catalogue, "schema_format", "record_name"), "schema_id")
    )
    return (
        usage.join(registered_schemas, "schema_id", "left")
        .fillna({"subjects": 0, "is_latest": False})
        .select(*usage.columns, "subjects", "schema_format", "record_name", "is_latest")
    )


def subject_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records whose schema is not registered under the subject required by their topic's naming strategy."""
    catalogue = read_table(spark, data_dir, "schema_versions")
    schema_names = get_schemas_by_id(catalogue, "record_name", "subject")
    expected_subjects = lookup_join(
        _read_schema_ids(spark, data_dir, "subject_strategy"),
        schema_names,
        ["schema_id"],
        "left",
    ).select(
        *POSITION_KEY,
        "schema_id",
        subject_name(
            F.col("subject_strategy"), F.col("topic"), F.col("record_name")
        ).alias("expected_subject"),
        F.isnotnull("subject").alias("id_known"),
    )
    registered_subjects = catalogue.select(
        "schema_id", F.col("subject").alias("expected_subject")
    )
    # Deduplicate redeliveries last, so that only the violations are shuffled.
    violations = lookup_join(
        expected_subjects,
        registered_subjects,
        ["schema_id", "expected_subject"],
        "left_anti",
    )
    return deduplicate_by_position(violations).select(*expected_subjects.columns)


def _read_framed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log rows of framed topics, including redeliveries, joined with their topic settings."""
    settings = read_table(spark, data_dir, "topic_settings").where(
        F.col("value_format").isin(*FRAMED_FORMATS)
    )
    return lookup_join(
        read_table(spark, data_dir, "topic_log").where(
            build_pushdown_filter(settings, "topic")
        ),
        settings,
        ["topic"],
    )


def _read_schema_ids(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the position, ``schema_id`` and given columns of rows with a valid frame."""
    rows = with_frame(_read_framed_rows(spark, data_dir), F.col("value_format"))
    return rows.where(F.isnotnull("schema_id")).select(
        *POSITION_KEY, "schema_id", *columns
    )
