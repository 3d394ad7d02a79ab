"""Proto3 encoding and decoding without Spark's optional Protobuf package.

Encoding uses built-in expressions. Decoding needs a variable-length loop, which expressions handle poorly,
so it passes Arrow batches of payloads to the Protobuf runtime.
"""

import json
import math
import re
import sys
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from logloom.functions.expressions import struct_field_sql
from logloom.functions.number_bytes import little_endian_float, varint

# Pickle the decoders by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scalar field types: (Spark type, wire type).
_SCALAR_TYPES = {
    "string": (StringType(), 2),
    "int32": (IntegerType(), 0),
    "int64": (LongType(), 0),
    "bool": (BooleanType(), 0),
    "float": (FloatType(), 5),
    "double": (DoubleType(), 1),
}
_LENGTH_DELIMITED = 2
_MAX_FIELD_NUMBER = 2**29 - 1


class Field(NamedTuple):
    """A field of a message type. ``type`` is either a scalar type name or the fields of a nested message."""

    number: int
    name: str
    type: "str | MessageType"


MessageType = tuple[Field, ...]


def to_spark_type(message_type: MessageType) -> StructType:
    return StructType(
        [
            StructField(
                name,
                (
                    _SCALAR_TYPES[field_type][0]
                    if isinstance(field_type, str)
                    else to_spark_type(field_type)
                ),
            )
            for _, name, field_type in message_type
        ]
    )


def derive_message_type(schema: StructType) -> MessageType:
    """Derive a message type from a Spark schema, numbering the fields from 1."""
    scalar_names = {data_type: name for name, (data_type, _) in _SCALAR_TYPES.items()}

    def to_field_type(data_type: DataType) -> "str | MessageType":
        if isinstance(data_type, StructType):
            return derive_message_type(data_type)
        if data_type not in scalar_names:
            raise TypeError(
                f"{data_type.simpleString()} cannot be written as a Protobuf field"
            )
        return scalar_names[data_type]

    return tuple(
        Field(number, field.name, to_field_type(field.dataType))
        for number, field in enumerate(schema, 1)
    )


def encode(message: str, message_type: MessageType) -> Column:
    """Encode a struct (a column name or SQL expression) as a Protobuf payload.

    Fields are written in field number order, omitting null, '' and 0. A nested struct is written unless it is null.
    """
    return F.expr(_message_sql(message, message_type))


def _message_sql(message: str, message_type: MessageType) -> str:
    fields = (
        _field_sql(struct_field_sql(message, field.name), field)
        for field in sorted(message_type)
    )
    return f"binary(concat({', '.join(fields)}))"


def _field_sql(value: str, field: Field) -> str:
    if not isinstance(field.type, str):
        is_set = f"{value} IS NOT NULL"
        encoded_sql = f"transform(array({_message_sql(value, field.type)}), body -> concat({varint('length(body)')}, body))[0]"
    elif field.type == "string":
        is_set = f"{value} != ''"
        encoded_sql = f"concat({varint(f'octet_length({value})')}, binary({value}))"
    elif field.type in ("float", "double"):
        value = f"{field.type}({value})"
        is_set = f"{value} != 0"
        encoded_sql = little_endian_float(value, 4 if field.type == "float" else 8)
    else:
        is_set = f"bigint({value}) != 0"
        encoded_sql = varint(value)
    wire_type = (
        _SCALAR_TYPES[field.type][1]
        if isinstance(field.type, str)
        else _LENGTH_DELIMITED
    )
    return f"if({is_set}, concat(X'{_constant_varint(field.number << 3 | wire_type).hex()}', {encoded_sql}), X'')"


def _constant_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _constant_varint(number >> 7)
    )


def decode(payload: Column, message_type: MessageType) -> Column:
    """Decode a payload into a struct, returning null if it is null or malformed.

    Missing scalars default to '', 0 or false, and missing nested messages to null. Unknown fields are skipped.
    """
    result_type = to_spark_type(message_type)
    arrow_type = to_arrow_type(result_type)
    parser_cache = _ParserCache()

    @F.arrow_udf(result_type)
    def decode_protobuf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            list(map(parser_cache[message_type], payloads.to_pylist())), arrow_type
        )

    # Prevent the optimizer from evaluating the UDF twice, once for a filter on the result and once for the projection.
    return decode_protobuf.asNondeterministic()(payload)


def to_document(payload: Column, field_list: Column) -> Column:
    """Convert a payload to JSON using its row's catalogue field list, returning null if decoding fails.

    Missing nested messages are omitted. JSON has no NaN or infinity, so these are written as strings.
    """
    parser_cache = _ParserCache()

    @F.arrow_udf("string")
    def protobuf_document(payloads: pa.Array, field_lists: pa.Array) -> pa.Array:
        schemas = field_lists.fill_null("null").dictionary_encode()
        parsers = [
            parser_cache[_parse_message_type(json.loads(text))]
            for text in schemas.dictionary.to_pylist()
        ]
        messages = (
            parsers[schema_index](data)
            for schema_index, data in zip(
                schemas.indices.to_pylist(), payloads.to_pylist()
            )
        )
        to_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
        return pa.array(
            [
                None if message is None else to_json(_to_json_value(message))
                for message in messages
            ],
            pa.string(),
        )

    return protobuf_document.asNondeterministic()(payload, field_list)


def serialize_field_list(field_list: Column) -> Column:
    """Serialize a catalogue field list for ``to_document`` as a JSON array of [number, name, type] entries."""
    entries = F.transform(
        field_list,
        lambda f: F.array(
            f["field_no"].cast("string"), f["field_name"], f["field_type"]
        ),
    )
    return F.to_json(entries)


def _parse_message_type(
    entries: list | None, allow_nested: bool = True
) -> MessageType | None:
    """Parse a field list into a message type. Return None for nulls, unknown types, or duplicate numbers or names."""
    if entries is None or any(len(entry) != 3 or None in entry for entry in entries):
        return None
    fields = []
    for number, name, field_type in entries:
        if field_type not in _SCALAR_TYPES:
            nested_match = (
                re.fullmatch("message<(.*)>", field_type) if allow_nested else None
            )
            field_type = nested_match and _parse_message_type(
                [entry.split(":") for entry in nested_match[1].split(",") if entry],
                False,
            )
        if (
            field_type is None
            or not number.isdecimal()
            or not 1 <= int(number) <= _MAX_FIELD_NUMBER
        ):
            return None
        fields.append(Field(int(number), name, field_type))
    is_distinct = (
        len(fields)
        == len({field.number for field in fields})
        == len({field.name for field in fields})
    )
    return tuple(fields) if is_distinct else None


class _ParserCache(dict):
    """Cache of parsers keyed by message type. Each task gets its own copy and reuses parsers across batches."""

    def __missing__(
        self, message_type: MessageType | None
    ) -> Callable[[bytes | None], dict | None]:
        return self.setdefault(message_type, _build_parser(message_type))


def _build_parser(
    message_type: MessageType | None,
) -> Callable[[bytes | None], dict | None]:
    """Build a parser that returns a payload's field values, or None if decoding fails or ``message_type`` is None."""
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
        from google.protobuf.message import DecodeError
    except ImportError as error:
        raise ImportError(
            "decoding Protobuf needs the 'protobuf' package on every executor"
        ) from error
    if message_type is None:
        return lambda payload: None

    file_proto = descriptor_pb2.FileDescriptorProto(
        name="message.proto", syntax="proto3"
    )

    def declare_message(name: str, fields: MessageType) -> Callable:
        """Declare a message and return its reader. Fields are named by number because catalogue names can be any string."""
        message_proto = file_proto.message_type.add(name=name)
        field_readers = []
        for number, field_name, field_type in fields:
            field_proto = message_proto.field.add(
                name=f"f{number}", number=number, label="LABEL_OPTIONAL"
            )
            if isinstance(field_type, str):
                field_proto.type = field_proto.Type.Value(f"TYPE_{field_type.upper()}")
                field_readers.append((field_name, field_proto.name, None))
            else:
                field_proto.type, field_proto.type_name = (
                    field_proto.TYPE_MESSAGE,
                    f".{name}_{number}",
                )
                field_readers.append(
                    (
                        field_name,
                        field_proto.name,
                        declare_message(f"{name}_{number}", field_type),
                    )
                )
        return lambda message: {
            field_name: (
                getattr(message, proto_name)
                if read_nested is None
                else read_nested(getattr(message, proto_name))
            )
            for field_name, proto_name, read_nested in field_readers
            if read_nested is None or message.HasField(proto_name)
        }

    read_values = declare_message("Message", message_type)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    from_bytes = message_factory.GetMessageClass(
        pool.FindMessageTypeByName("Message")
    ).FromString

    def parse(payload: bytes | None) -> dict | None:
        try:
            return None if payload is None else read_values(from_bytes(payload))
        except (DecodeError, UnicodeDecodeError):
            return None

    return parse


def _to_json_value(value):
    if isinstance(value, dict):
        return {name: _to_json_value(member) for name, member in value.items()}
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )
