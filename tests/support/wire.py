"""Pure-Python reference codecs for Protobuf, Avro, JSON and framing, used to verify the library's codecs."""

import json
import re
import struct
from decimal import Decimal

PERSON = [
    (1, "name", "string"),
    (2, "age", "float"),
    (3, "address", "string"),
    (4, "code_postal", "int32"),
    (5, "firstname", "string"),
    (6, "mytest", "message<1:text:string>"),
]
ADDRESS = [(1, "street", "string"), (2, "city", "string")]
NOTE = [(1, "text", "string")]
KEYED = [(1, "key", "string"), (2, "text", "string")]
ENTRY = [(1, "name", "string"), (2, "seq", "int64")]
READING = [
    (1, "device", "message<1:device_id:string,2:enabled:bool>"),
    (2, "date_time", "int64"),
    (3, "reading", "double"),
]
CONTACT = [(1, "name", "string"), (2, "age", "long")]

WIRE_TYPES = {"string": 2, "int32": 0, "int64": 0, "bool": 0, "float": 5, "double": 1}
DEFAULTS = {
    "string": "",
    "int32": 0,
    "int64": 0,
    "bool": False,
    "float": 0.0,
    "double": 0.0,
}


class PayloadReader:
    """Sequential byte reader that raises ValueError if the payload is truncated."""

    def __init__(self, data):
        self.data, self.at = data, 0

    def take(self, size):
        if not 0 <= size <= len(self.data) - self.at:
            raise ValueError("cut short")
        self.at += size
        return self.data[self.at - size : self.at]

    def varint(self):
        number = 0
        for shift in range(0, 70, 7):
            byte = self.take(1)[0]
            number |= (byte & 0x7F) << shift
            if byte < 0x80:
                return number % 2**64
        raise ValueError("varint too long")

    def is_done(self):
        return self.at == len(self.data)


def to_signed(number, bits):
    return (number + 2 ** (bits - 1)) % 2**bits - 2 ** (bits - 1)


def varint(number):
    number, data = number % 2**64, b""
    while number >= 0x80:
        number, data = number >> 7, data + bytes([number & 0x7F | 0x80])
    return data + bytes([number])


def fnv1a(data):
    hash_value = 2166136261
    for byte in data or b"":
        hash_value = (hash_value ^ byte) * 16777619 % 2**32
    return hash_value


def frame(schema_id, payload, message_index=b""):
    return b"\x00" + struct.pack(">I", schema_id % 2**32) + message_index + payload


def unframe(value, has_index):
    """Return the (schema id, payload) of a framed value, or (None, None) if the frame is invalid."""
    match = re.fullmatch(
        rb"\x00(.{4})" + (rb"(?:\x00|\x02\x00)" if has_index else b"") + rb"(.*)",
        value or b"",
        re.S,
    )
    return (struct.unpack(">I", match[1])[0], match[2]) if match else (None, None)


def parse_nested_fields(field_type):
    """Return the fields of a nested message type, or None for any other type."""
    match = re.fullmatch("message<(.*)>", field_type)
    entries = match and [entry.split(":") for entry in match[1].split(",") if entry]
    return match and [
        (int(field_no), name, nested_type) for field_no, name, nested_type in entries
    ]


def is_valid_field_list(fields, types, may_nest=False):
    def is_supported(field_type):
        return field_type in types or (
            may_nest
            and parse_nested_fields(field_type) is not None
            and is_valid_field_list(parse_nested_fields(field_type), types)
        )

    is_distinct = (
        len({field[0] for field in fields})
        == len({field[1] for field in fields})
        == len(fields)
    )
    return is_distinct and all(
        None not in field and is_supported(field[2]) for field in fields
    )


def encode_protobuf(message, fields):
    data = b""
    for field_no, name, field_type in sorted(fields):
        value = message.get(name)
        wire_type = WIRE_TYPES.get(field_type, 2)
        if value is None or value == DEFAULTS.get(field_type):
            continue
        if wire_type == 2:
            body = (
                value.encode()
                if field_type == "string"
                else encode_protobuf(value, parse_nested_fields(field_type))
            )
            body = varint(len(body)) + body
        else:
            body = (
                varint(int(value))
                if wire_type == 0
                else struct.pack("<f" if field_type == "float" else "<d", value)
            )
        data += varint(field_no << 3 | wire_type) + body
    return data


def decode_protobuf(payload, fields):
    """Decode a payload into a dict keyed by field name, or return None if decoding fails."""
    if payload is None or not is_valid_field_list(fields, WIRE_TYPES, may_nest=True):
        return None
    try:
        return _read_message(payload, fields, None)
    except ValueError:
        return None


def _read_message(payload, fields, merge_into):
    message = merge_into or {
        name: DEFAULTS.get(field_type) for _, name, field_type in fields
    }
    fields_by_tag = {
        (field_no, WIRE_TYPES.get(field_type, 2)): (name, field_type)
        for field_no, name, field_type in fields
    }
    reader = PayloadReader(payload)
    while not reader.is_done():
        field_no, wire_type = divmod(reader.varint(), 8)
        if field_no == 0 or wire_type not in (0, 1, 2, 5):
            raise ValueError("bad tag")
        raw = (
            reader.varint()
            if wire_type == 0
            else reader.take({1: 8, 5: 4}.get(wire_type) or reader.varint())
        )
        name, field_type = fields_by_tag.get((field_no, wire_type), (None, None))
        if field_type == "string":
            message[name] = raw.decode()
        elif field_type in ("float", "double"):
            message[name] = struct.unpack("<f" if field_type == "float" else "<d", raw)[
                0
            ]
        elif field_type in ("int32", "int64"):
            message[name] = to_signed(raw, int(field_type[3:]))
        elif field_type == "bool":
            message[name] = raw != 0
        elif field_type is not None:
            message[name] = _read_message(
                raw, parse_nested_fields(field_type), message[name]
            )
    return message


def encode_avro(record, fields):
    def encode_long(number):
        return varint(number * 2 if number >= 0 else -number * 2 - 1)

    data = b""
    for _, name, field_type in fields:
        text = (record.get(name) or "").encode() if field_type == "string" else None
        data += (
            encode_long(record.get(name) or 0)
            if text is None
            else encode_long(len(text)) + text
        )
    return data


def decode_avro(payload, fields):
    if payload is None or not is_valid_field_list(fields, ("string", "long")):
        return None
    reader, record = PayloadReader(payload), {}
    try:
        for _, name, field_type in fields:
            half, is_negative = divmod(reader.varint(), 2)
            number = -half - 1 if is_negative else half
            record[name] = (
                reader.take(number).decode() if field_type == "string" else number
            )
    except ValueError:
        return None
    return record if reader.is_done() else None


def decode_utf8(data):
    try:
        return None if data is None else data.decode()
    except UnicodeDecodeError:
        return None


def parse_json_object(data):
    """Parse bytes as exactly one strict JSON object, preserving numeric precision. Return None for any other input."""

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_integer(digits):
        return int(digits) if len(digits) < 100 else Decimal(digits)

    try:
        value = json.loads(
            decode_utf8(data) or "",
            parse_constant=reject_constant,
            parse_float=Decimal,
            parse_int=parse_integer,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_string(value):
    return value if isinstance(value, str) else None


def json_integer(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None
