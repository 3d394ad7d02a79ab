"""Avro binary encoding and decoding for flat records of strings and longs, using built-in expressions.

Decoding takes the field list from a column, so a single pass can read records with mixed schema versions.
A decoded record is an ARRAY<STRUCT<field_name, text_value, int_value>> with one of the two values set.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from logloom.functions import json_objects
from logloom.functions.binary import read_varint, zigzag_decode, utf8_text
from logloom.functions.expressions import bind_once, struct_field_sql
from logloom.functions.number_bytes import varint, zigzag

FIELD_TYPES = ("string", "long")

_AVRO_TYPES = {StringType(): "string", LongType(): "long"}
_DECODED_TYPE = "ARRAY<STRUCT<field_name STRING, text_value STRING, int_value BIGINT>>"


def derive_fields(struct_type: StructType) -> list[tuple[str, str]]:
    """Return the (name, Avro type) pair for each field of a struct."""
    unsupported = [
        field.simpleString()
        for field in struct_type
        if field.dataType not in _AVRO_TYPES
    ]
    if unsupported:
        raise TypeError(
            f"only STRING and BIGINT fields can be written as Avro, not {', '.join(unsupported)}"
        )
    return [(field.name, _AVRO_TYPES[field.dataType]) for field in struct_type]


def is_decodable(field_list: Column) -> Column:
    """Check that a field list has only supported types, no nulls, and no duplicate field numbers or names."""

    def is_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(F.array_compact(values))) == F.size(field_list)

    has_known_types = (
        F.size(F.array_except(field_list["field_type"], F.lit(list(FIELD_TYPES)))) == 0
    )
    return (
        has_known_types
        & is_distinct(field_list["field_no"])
        & is_distinct(field_list["field_name"])
    )


def encode(record: str, fields: Sequence[tuple[str, str]]) -> Column:
    """Encode a struct (a column name or SQL expression) as an Avro payload with the given (name, type) fields."""
    return _encode_values(
        (struct_field_sql(record, name), avro_type) for name, avro_type in fields
    )


def _encode_values(values: Iterable[tuple[str, str]]) -> Column:
    """Encode (SQL expression, type) pairs. Unions are unsupported, so null is written as '' or 0 (both byte 00)."""
    parts = [F.lit(b"")]
    for value, avro_type in values:
        if avro_type == "string":
            encoded_sql = (
                f"concat({varint(f'octet_length({value}) * 2L')}, binary({value}))"
            )
        else:
            encoded_sql = varint(zigzag(value))
        parts.append(F.expr(f"coalesce({encoded_sql}, X'00')"))
    return F.concat(*parts)


def decode(payload: Column, field_list: Column) -> Column:
    """Decode a payload using a decodable ``field_list``. Return null unless the fields consume the payload exactly."""

    def read_field(state: Column, field: Column) -> Column:
        is_string = field["field_type"] == "string"

        def read_value(leading_varint: Column) -> Column:
            number = zigzag_decode(leading_varint["number"])
            start = state["at"] + leading_varint["size"]
            is_in_bounds = number.between(0, F.length(payload) + 1 - start)
            byte_length = F.when(~is_string, 0).when(is_in_bounds, number).cast("int")
            value = F.struct(
                field["field_name"].alias("field_name"),
                F.when(
                    is_string, utf8_text(F.substring(payload, start, byte_length))
                ).alias("text_value"),
                F.when(~is_string, number).alias("int_value"),
            )
            return F.struct(
                (start + byte_length).alias("at"),
                F.array_append(state["values"], value).alias("values"),
            )

        return bind_once(read_varint(payload, state["at"]), read_value)

    def finish(state: Column) -> Column:
        all_decoded = F.forall(
            state["values"],
            lambda v: F.isnotnull(v["text_value"]) | F.isnotnull(v["int_value"]),
        )
        return F.when(
            (state["at"] == F.length(payload) + 1) & all_decoded, state["values"]
        )

    initial_state = F.struct(
        F.lit(1).alias("at"), F.array().cast(_DECODED_TYPE).alias("values")
    )
    return F.aggregate(field_list, initial_state, read_field, finish)


def resolve_record(decoded: Column, field_list: Column) -> Column:
    """Project a decoded record onto a reader field list, matching by name and type. Missing fields are null."""

    def find_writer_value(field: Column) -> Column:
        def matches(value: Column) -> Column:
            same_type = F.isnotnull(value["text_value"]) == (
                field["field_type"] == "string"
            )
            return (value["field_name"] == field["field_name"]) & same_type

        return F.get(F.filter(decoded, matches), 0)

    return F.transform(field_list, find_writer_value)


def encode_resolved(resolved_col: str, field_types: Sequence[str]) -> Column:
    """Re-encode the named column, a ``resolve_record`` result with the given field types, as an Avro payload."""
    value_fields = {"string": "text_value", "long": "int_value"}
    return _encode_values(
        (f"{resolved_col}[{i}].{value_fields[avro_type]}", avro_type)
        for i, avro_type in enumerate(field_types)
    )


def to_document(decoded: Column) -> Column:
    """Serialize a decoded record as a JSON object, preserving field order."""

    def format_member(value: Column) -> Column:
        json_value = F.coalesce(
            value["int_value"].cast("string"), json_objects.quote(value["text_value"])
        )
        return F.concat(json_objects.quote(value["field_name"]), F.lit(":"), json_value)

    return F.concat(
        F.lit("{"), F.array_join(F.transform(decoded, format_member), ","), F.lit("}")
    )
