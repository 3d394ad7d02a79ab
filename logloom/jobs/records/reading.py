"""Jobs that decode stored records into rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import json_objects, protobuf
from logloom.functions.binary import utf8_text
from logloom.functions.times import from_epoch_nanos
from logloom.messages import PERSON, READING
from logloom.model import EVENT_POSITION_KEY, JSON_SCHEMA, POSITION_KEY, PROTOBUF
from logloom.operators import decoding
from logloom.operators.catalogue import get_schemas_by_id
from logloom.plans.lookup import lookup_join
from logloom.sources.tables import read_positions, read_table


def decode_sensor_readings(
    spark: SparkSession, data_dir: str, *, topic: str = "sensor-readings"
) -> DataFrame:
    """Decode and flatten sensor readings, converting epoch nanoseconds to timestamps. Drop undecodable records."""
    epoch_nanos = F.col("message.date_time")
    return (
        decoding.with_frame(_read_values(spark, data_dir, topic), PROTOBUF)
        .select(
            *EVENT_POSITION_KEY,
            protobuf.decode(F.col("payload"), READING).alias("message"),
        )
        .where(F.isnotnull("message"))
        .select(
            *EVENT_POSITION_KEY,
            F.isnotnull("message.device").alias("has_device"),
            F.coalesce("message.device.device_id", F.lit("")).alias("device_id"),
            F.coalesce("message.device.enabled", F.lit(False)).alias("enabled"),
            epoch_nanos,
            F.when(epoch_nanos != 0, from_epoch_nanos(epoch_nanos)).alias("reading_ts"),
            "message.reading",
        )
    )


def decode_unframed_protobuf(
    spark: SparkSession, data_dir: str, *, topic: str = "people-raw"
) -> DataFrame:
    """Decode a topic of unframed Protobuf person records, flagging malformed or unexpectedly framed values."""
    return decoding.decode_unframed(
        _read_values(spark, data_dir, topic), PERSON
    ).select(
        *EVENT_POSITION_KEY,
        "status",
        *(
            f"message.{name}"
            for name in ("name", "age", "address", "code_postal", "firstname")
        ),
        F.col("message.mytest.text").alias("mytest_text"),
    )


def validate_json_schema_records(
    spark: SparkSession, data_dir: str, *, topic: str = "profiles-json"
) -> DataFrame:
    """Validate each framed JSON record against the schema it references; count missing, mistyped and extra fields.

    Extra fields are allowed. Only the 'string' and 'integer' types are checked, with no type coercion.
    """
    schemas = get_schemas_by_id(
        read_table(spark, data_dir, "schema_versions"), "schema_format", "field_list"
    )
    framed_records = decoding.with_frame(
        _read_values(spark, data_dir, topic), JSON_SCHEMA
    )
    members = F.col("members")
    member_names = F.col("names")

    def is_present(field: Column) -> Column:
        return F.coalesce(
            F.array_contains(member_names, field["field_name"]), F.lit(False)
        )

    def has_type_mismatch(field: Column) -> Column:
        field_name = field["field_name"]
        field_type = field["field_type"]
        return is_present(field) & (
            (
                (field_type == "string")
                & F.isnull(json_objects.string_member(members, field_name))
            )
            | (
                (field_type == "integer")
                & F.isnull(json_objects.integer_member(members, field_name))
            )
        )

    expected_fields = F.when(F.isnotnull(members), F.col("field_list"))
    field_counts = {
        "missing_fields": F.array_size(
            F.filter(expected_fields, lambda field: ~is_present(field))
        ),
        "wrong_types": F.array_size(F.filter(expected_fields, has_type_mismatch)),
        "extra_fields": F.array_size(
            F.array_except(member_names, "field_list.field_name")
        ),
    }
    status = decoding.decoding_status(
        unknown_schema=F.isnull("field_list"),
        bad_payload=F.isnull(members),
        invalid=F.col("missing_fields") + F.col("wrong_types") > 0,
    )
    return (
        lookup_join(
            framed_records,
            schemas.where(F.col("schema_format") == JSON_SCHEMA),
            ["schema_id"],
            "left",
        )
        .withColumn("members", json_objects.members(utf8_text("payload")))
        .withColumn("names", json_objects.names(members))
        .withColumns(field_counts)
        .select(*EVENT_POSITION_KEY, status.alias("status"), *field_counts)
    )


def list_record_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record header, flagging each key's last occurrence, which takes precedence."""
    records = read_positions(spark, data_dir, "headers").where(F.size("headers") > 0)
    key = F.col("header.header_key")
    value = F.col("header.header_value")
    subsequent_keys = F.slice("header_keys", F.col("place") + 2, F.size("header_keys"))
    return records.select(
        *POSITION_KEY,
        F.col("headers.header_key").alias("header_keys"),
        F.posexplode("headers").alias("place", "header"),
    ).select(
        *POSITION_KEY,
        (F.col("place") + 1).alias("header_no"),
        key,
        F.hex(value).alias("value_hex"),
        utf8_text(value).alias("value_text"),
        (~F.exists(subsequent_keys, lambda other_key: other_key.eqNullSafe(key))).alias(
            "is_last"
        ),
    )


def _read_values(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_positions(spark, data_dir, "record_value").where(
        F.col("topic") == topic
    )
