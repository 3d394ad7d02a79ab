"""Wire-format framing: magic byte 00, a 4-byte big-endian schema id, a message index (Protobuf only), then the payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.binary import big_endian_uint32, decode_unsigned
from logloom.functions.expressions import first_matching_status

MAGIC = b"\x00"

# The two encodings of the Protobuf message index for a schema's first message. Other formats have no index.
SHORT_INDEX = b"\x00"
LONG_INDEX = b"\x02\x00"

SCHEMA_ID_END = len(MAGIC) + 4
FIXED_HEADER_BYTES = SCHEMA_ID_END + len(LONG_INDEX)


def frame(schema_id: Column, payload: Column, index: bytes = b"") -> Column:
    """Build a record value by prefixing the payload with a header containing the low 32 bits of ``schema_id``."""
    return F.concat(F.lit(MAGIC), big_endian_uint32(schema_id), F.lit(index), payload)


def extract_schema_id(value: Column) -> Column:
    """Extract the unsigned schema id without validating the frame."""
    return decode_unsigned(F.substring(value, len(MAGIC) + 1, 4))


def header_bytes(value: Column, has_index: Column) -> Column:
    """Return the header length (5, 6 or 7 bytes), or null if the frame is invalid."""
    length = F.when(~has_index, SCHEMA_ID_END)
    for index in (SHORT_INDEX, LONG_INDEX):
        length = length.when(
            F.substring(value, SCHEMA_ID_END + 1, len(index)) == F.lit(index),
            SCHEMA_ID_END + len(index),
        )
    return F.when((F.length(value) >= SCHEMA_ID_END) & _has_magic(value), length)


def frame_status(value: Column, has_index: Column) -> Column:
    """Return the frame's validation status: no_value, too_short, bad_magic, bad_index or ok."""
    return first_matching_status(
        no_value=F.isnull(value),
        too_short=F.length(value) < SCHEMA_ID_END,
        bad_magic=~_has_magic(value),
        bad_index=F.isnull(header_bytes(value, has_index)),
    )


def extract_payload(value: Column, header_length: Column) -> Column:
    """Return the possibly empty payload after ``header_length`` bytes, or null if the value is shorter than that."""
    return F.when(F.length(value) >= header_length, F.substr(value, header_length + 1))


def _has_magic(value: Column) -> Column:
    return F.substring(value, 1, len(MAGIC)) == F.lit(MAGIC)
