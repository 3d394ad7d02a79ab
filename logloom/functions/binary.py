"""Conversions between bytes, strings and integers, using built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.expressions import bind_once

# Matches a hex-encoded varint: any bytes with the continuation bit set, then one without.
_VARINT_HEX_PATTERN = "^(?:[89A-F].)*[0-7]."


def utf8_bytes(text: Column | str) -> Column:
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def utf8_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(
        (F.col(data) if isinstance(data, str) else data).cast("string")
    )


def big_endian_uint32(number: Column) -> Column:
    """Encode the low 32 bits as four big-endian bytes."""
    return F.unhex(F.lpad(F.hex(number.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0"))


def decode_unsigned(data: Column) -> Column:
    """Decode an unsigned big-endian integer of up to seven bytes as a BIGINT."""
    return F.conv(F.hex(data), 16, 10).cast("bigint")


def read_varint(data: Column, pos: Column) -> Column:
    """Read the varint at 1-based byte ``pos`` as STRUCT<number, size>. Both fields are null if it is unterminated."""

    def decode_hex(hex_digits: Column) -> Column:
        def add_group(acc: Column, start: Column) -> Column:
            group = (
                F.conv(F.substring(hex_digits, start, 2), 16, 10)
                .cast("bigint")
                .bitwiseAND(0x7F)
            )
            return F.shiftleft(acc, 7).bitwiseOR(group)

        group_starts = F.sequence(F.length(hex_digits) - 1, F.lit(1), F.lit(-2))
        number = F.aggregate(group_starts, F.lit(0).cast("bigint"), add_group)
        return F.struct(
            number.alias("number"), F.shiftright(F.length(hex_digits), 1).alias("size")
        )

    first_byte = F.substring(data, pos, 1)
    single_byte = F.struct(
        F.ascii(first_byte.cast("string")).cast("bigint").alias("number"),
        F.lit(1).alias("size"),
    )
    multi_byte = bind_once(
        F.regexp_substr(F.hex(F.substring(data, pos, 10)), F.lit(_VARINT_HEX_PATTERN)),
        decode_hex,
    )
    return F.when(first_byte.between(b"\x00", b"\x7f"), single_byte).otherwise(
        multi_byte
    )


def zigzag_decode(number: Column) -> Column:
    """Map 0, 1, 2, 3, ... back to 0, -1, 1, -2, ..."""
    return F.shiftrightunsigned(number, 1).bitwiseXOR(-number.bitwiseAND(1))
