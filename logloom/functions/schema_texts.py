"""Parse schema definitions into a record name and a field list in the catalogue's format."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from logloom.functions.json_values import json_type_of, parse_object, storable
from logloom.functions.proto_texts import first_message
from logloom.model import AVRO, FIELD_LIST_TYPE, JSON_SCHEMA, PROTOBUF
from logloom.session import ship_library

Declaration = tuple[str | None, list[tuple[int, str, str]]]


def parse_schema_column(schema_format: Column, text: Column) -> Column:
    """Parse schema text into STRUCT<record_name, field_list>, or null if any of it is invalid for the format.

    Schemas can be arbitrarily nested and reference their own types, so they are parsed in a Python Arrow UDF.
    """
    ship_library(SparkSession.active())
    result_type = DataType.fromDDL(
        f"STRUCT<record_name STRING, field_list {FIELD_LIST_TYPE}>"
    )
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def parse_schemas(formats: pa.Array, texts: pa.Array) -> pa.Array:
        schemas = list(zip(formats.to_pylist(), texts.to_pylist()))
        declarations = {schema: parse_declaration(*schema) for schema in set(schemas)}
        return pa.array([declarations[schema] for schema in schemas], arrow_type)

    return parse_schemas.asNondeterministic()(schema_format, text)


def parse_declaration(
    schema_format: str | None, text: str | None
) -> Declaration | None:
    """Parse a schema into its name and (number, name, type) fields. Field numbers that overflow INT become None."""
    parser = {
        PROTOBUF: first_message,
        AVRO: _parse_avro_schema,
        JSON_SCHEMA: _parse_json_schema,
    }.get(schema_format)
    declaration = parser(text) if parser and text else None
    if declaration is None:
        return None
    record_name, fields = declaration
    fields = [
        (number if number < 2**31 else None, storable(name), storable(type_name))
        for number, name, type_name in fields
    ]
    return record_name and storable(record_name), fields


def _parse_avro_schema(text: str) -> Declaration | None:
    schema = parse_object(text) or {}
    name = _get_string_member(schema, "name")
    namespace = _get_string_member(schema, "namespace")
    fields = schema.get("fields")
    if (
        _get_string_member(schema, "type") != "record"
        or name is None
        or not isinstance(fields, list)
    ):
        return None
    if not all(
        isinstance(field, dict)
        and _get_string_member(field, "name") is not None
        and "type" in field
        for field in fields
    ):
        return None
    full_name = f"{namespace}.{name}" if namespace and "." not in name else name
    return full_name, [
        (number, field["name"], _get_type_name(field))
        for number, field in enumerate(fields, 1)
    ]


def _parse_json_schema(text: str) -> Declaration | None:
    schema = parse_object(text) or {}
    properties = schema.get("properties")
    if _get_string_member(schema, "type") != "object" or not isinstance(
        properties, dict
    ):
        return None
    fields = [
        (number, name, _get_type_name(value))
        for number, (name, value) in enumerate(properties.items(), 1)
    ]
    return _get_string_member(schema, "title"), fields


def _get_string_member(json_object: dict, key: str) -> str | None:
    return json_object[key] if json_type_of(json_object.get(key)) == "string" else None


def _get_type_name(value) -> str:
    """Resolve a type name: objects use their ``type`` member, arrays are unions, and other non-strings are ``any``."""
    parts, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            stack.append(value.get("type"))
        elif isinstance(value, list):
            union_tokens = [token for element in value for token in (",", element)][1:]
            stack += reversed(["union<", *union_tokens, ">"])
        else:
            parts.append(value if json_type_of(value) == "string" else "any")
    return "".join(parts)
