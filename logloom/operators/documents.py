"""Convert records of any value format to documents (JSON objects stored as strings)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import avro, json_objects, protobuf
from logloom.functions.binary import utf8_text
from logloom.functions.expressions import first_matching_status
from logloom.functions.schemas import flatten_fields
from logloom.model import AVRO, FRAMED_FORMATS, JSON_SCHEMA, PROTOBUF, TEXT_FORMATS
from logloom.operators.catalogue import get_schemas_by_id
from logloom.operators.decoding import with_checks, with_frame
from logloom.plans.lookup import lookup_join

CONVERTIBLE_FORMATS = (*TEXT_FORMATS, *FRAMED_FORMATS)


def text_to_documents(records: DataFrame) -> DataFrame:
    """Add ``document`` and ``status`` to plain-text records. JSON objects are preserved verbatim."""
    status = first_matching_status(
        no_value=F.isnull("record_value"),
        bad_text=F.isnull(utf8_text("record_value")),
        not_document=F.isnull("document"),
    )
    return records.withColumn(
        "document", _validate_json_object("record_value")
    ).withColumn("status", status)


def unwrap_documents(documents: DataFrame, field_name: str) -> DataFrame:
    """Replace each document with the object nested under ``field_name``, or set status 'no_payload' if there is none."""
    nested_object = json_objects.object_member(F.col("document"), field_name)
    return with_checks(
        documents.withColumn("document", nested_object), no_payload=F.isnull("document")
    )


def to_documents(
    records: DataFrame,
    catalogue: DataFrame,
    formats: Sequence[str] = CONVERTIBLE_FORMATS,
) -> DataFrame:
    """Convert each record according to its ``value_format`` column, handling all the given formats in one pass.

    Framed records are decoded with the schema referenced by their header. Adds ``document``, ``status``,
    schema_id and record_name; the last two are null for plain text.
    """
    value_format = F.col("value_format")
    is_framed = value_format.isin(*FRAMED_FORMATS)
    fields = F.col("field_list")
    schemas = get_schemas_by_id(
        catalogue, "schema_format", "record_name", "field_list"
    ).select(
        "schema_id",
        "schema_format",
        "record_name",
        F.when(
            (F.col("schema_format") == AVRO) & avro.is_decodable(fields), fields
        ).alias("avro_fields"),
        F.when(
            F.col("schema_format") == PROTOBUF, protobuf.serialize_field_list(fields)
        ).alias("protobuf_fields"),
    )
    framed = with_frame(records, value_format).withColumn(
        "schema_id", F.when(is_framed, F.col("schema_id"))
    )
    status = first_matching_status(
        no_value=F.isnull("record_value"),
        no_converter=~value_format.isin(*formats),
        bad_text=~is_framed & F.isnull(utf8_text("record_value")),
        not_document=~is_framed & F.isnull("document"),
        bad_frame=is_framed & F.isnull("schema_id"),
        unknown_schema=is_framed & F.isnull("schema_format"),
        wrong_format=value_format != F.col("schema_format"),
        bad_payload=F.isnull("document"),
    )
    return (
        lookup_join(framed, schemas, ["schema_id"], "left")
        .withColumn("document", F.coalesce(*map(_convert_to_document, formats)))
        .select(
            *records.columns,
            "schema_id",
            "record_name",
            "document",
            status.alias("status"),
        )
    )


def _convert_to_document(value_format: str) -> Column:
    """Convert records in the given format to documents, returning null for all other records."""
    source = F.col("payload" if value_format in FRAMED_FORMATS else "record_value")
    data = F.when(F.col("value_format") == value_format, source)
    if value_format == PROTOBUF:
        return protobuf.to_document(data, F.col("protobuf_fields"))
    if value_format == AVRO:
        return F.when(
            F.isnotnull(data),
            avro.to_document(avro.decode(source, F.col("avro_fields"))),
        )
    if value_format in (JSON_SCHEMA, *TEXT_FORMATS):
        return _validate_json_object(data)
    raise ValueError(f"no converter for format {value_format!r}")


def _validate_json_object(data: Column | str) -> Column:
    text = utf8_text(data)
    return F.when(F.isnotnull(json_objects.members(text)), text)


def explode_document_fields(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Explode Avro or Protobuf documents into one row per scalar field, typed according to their schema.

    Adds field_pos, field_path (outer and inner name joined by a dot), and one of text_value, int_value
    and float_value. Nested messages are flattened when present in the document.
    """

    def parse_json_map(text: Column) -> Column:
        return F.from_json(text, "MAP<STRING, STRING>")

    schemas = get_schemas_by_id(catalogue, "field_list").select(
        "schema_id", flatten_fields(F.col("field_list")).alias("scalars")
    )
    outer_text = F.col("outer_text")
    text = F.col("text")
    scalar_type = F.col("scalar_type")
    return (
        lookup_join(
            documents.withColumn("members", parse_json_map(F.col("document"))),
            schemas,
            ["schema_id"],
            spread_by="doc_id",
        )
        .select("doc_id", "record_name", "members", F.inline("scalars"))
        .withColumn("outer_text", F.try_element_at("members", F.col("outer_name")))
        .where(F.isnotnull(outer_text))
        .withColumn(
            "text",
            F.when(F.isnull("inner_name"), outer_text).otherwise(
                F.try_element_at(parse_json_map(outer_text), F.col("inner_name"))
            ),
        )
        .select(
            "doc_id",
            "record_name",
            "field_pos",
            F.concat_ws(".", "outer_name", "inner_name").alias("field_path"),
            F.when(scalar_type == "string", text).alias("text_value"),
            F.when(scalar_type.isin("int32", "int64", "long"), text.cast("bigint"))
            .when(scalar_type == "bool", (text == "true").cast("bigint"))
            .alias("int_value"),
            F.when(scalar_type.isin("float", "double"), text.cast("double")).alias(
                "float_value"
            ),
        )
    )
