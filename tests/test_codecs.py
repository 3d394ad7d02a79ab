"""Tests for framing and payload codecs against the reference implementations. Corrupted payloads are synthetic."""

import json
import math
import random
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.functions import avro, frames, json_objects, number_bytes, protobuf
from logloom.functions.binary import read_varint, utf8_text
from logloom.functions.protobuf import Field
from logloom.model import FIELD_LIST_TYPE
from tests.support import wire
from tests.support.data import collect_rows
from tests.support.odd_rows import (
    BROKEN_JSON,
    EXTREME_JSON,
    FLOATS,
    INTS,
    LONGS,
    TEXTS,
    field_list,
)

ALL_TYPES_MESSAGE = (
    Field(1, "text", "string"),
    Field(2, "small", "int32"),
    Field(16, "odd.`name", "int64"),
    Field(4, "flag", "bool"),
    Field(5, "single", "float"),
    Field(2**29 - 1, "double", "double"),
    Field(19_500, "inner", (Field(1, "text", "string"), Field(2, "count", "int64"))),
)
ALL_TYPES_FIELD_LIST = [
    *ALL_TYPES_MESSAGE[:-1],
    (19_500, "inner", "message<1:text:string,2:count:int64>"),
]


def evaluate_column(spark, values, value_type, column):
    """Evaluate ``column`` on a DataFrame whose ``value`` column holds ``values`` and collect the results."""
    schema = (
        StructType().add("value", value_type)
        if not isinstance(value_type, str)
        else f"value {value_type}"
    )
    df = spark.createDataFrame([(value,) for value in values], schema)
    return [row["result"] for row in collect_rows(df.select(column.alias("result")))]


def generate_mutations(samples, count, alphabet):
    rng = random.Random(1)
    for _ in range(count):
        data = bytearray(rng.choice(samples))
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(data))
            data[start : start + rng.choice([0, 1, 1, 3])] = bytes(
                rng.choices(alphabet, k=rng.randint(0, 1))
            )
        yield bytes(data)


def random_messages(count):
    rng = random.Random(2)
    choices = [
        TEXTS,
        INTS,
        LONGS,
        [None, True, False],
        FLOATS,
        FLOATS,
        [None, {}, {"text": "y" * 200, "count": -1}],
    ]
    return [
        {
            field.name: rng.choice(values)
            for field, values in zip(ALL_TYPES_MESSAGE, choices)
        }
        for _ in range(count)
    ]


def test_frame_encodes_low_32_bits_of_schema_id(spark):
    framed = F.hex(frames.frame(F.col("value"), F.lit(b"payload"), frames.LONG_INDEX))
    assert evaluate_column(spark, [1, 300, 2**32 - 1, 2**32 + 1], "BIGINT", framed) == [
        f"00{digits}02007061796C6F6164"
        for digits in ("00000001", "0000012C", "FFFFFFFF", "00000001")
    ]


def test_frame_status_reports_first_error(spark):
    cases = {
        None: "no_value",
        b"\x01\x00\x00\x00": "too_short",
        b"\x01\x00\x00\x00\x07\x00": "bad_magic",
        b"\x00\x00\x00\x00\x07": "bad_index",
        b"\x00\x00\x00\x00\x07\x02": "bad_index",
        b"\x00\x00\x00\x00\x07\x00": "ok",
        b"\x00\x00\x00\x00\x07\x02\x00": "ok",
    }
    assert evaluate_column(
        spark, cases, "BINARY", frames.frame_status(F.col("value"), F.lit(True))
    ) == list(cases.values())


def test_varints_of_every_length_round_trip(spark):
    numbers = [
        wire.to_signed(2**bits + delta, 64) for bits in range(65) for delta in (-1, 0)
    ]
    encoded = evaluate_column(
        spark, numbers, "BIGINT", F.expr(number_bytes.varint("value"))
    )
    assert encoded == [wire.varint(number) for number in numbers]
    padded = [b"x" + data + b"\xff" for data in encoded]
    assert evaluate_column(
        spark, padded, "BINARY", read_varint(F.col("value"), F.lit(2))
    ) == [
        {"number": number, "size": len(data)} for number, data in zip(numbers, encoded)
    ]


@pytest.mark.parametrize("width, code, fraction_bits", [(4, "<f", 23), (8, "<d", 52)])
def test_float_encoding_is_exact_around_every_power_of_two(
    spark, width, code, fraction_bits
):
    exponents = range(2 ** (8 * width - fraction_bits))
    patterns = [
        (exponent << fraction_bits) + fraction
        for exponent in exponents
        for fraction in (0, 1, 2**fraction_bits - 1)
    ]
    values = [
        struct.unpack(code, bits.to_bytes(width, "little"))[0] for bits in patterns
    ]
    values = [value for value in values if value != 0 and not math.isnan(value)] + [
        math.nan
    ]
    encoded = evaluate_column(
        spark,
        values,
        "DOUBLE",
        F.expr(number_bytes.little_endian_float("value", width)),
    )
    assert encoded == [struct.pack(code, value) for value in values]


def test_protobuf_encoding_of_every_field_type(spark):
    messages = [*random_messages(300), {"text": "z" * 2**21}]
    encoded = evaluate_column(
        spark,
        messages,
        protobuf.to_spark_type(ALL_TYPES_MESSAGE),
        protobuf.encode("value", ALL_TYPES_MESSAGE),
    )
    assert encoded == [
        wire.encode_protobuf(message, ALL_TYPES_FIELD_LIST) for message in messages
    ]


def test_protobuf_decoding_of_valid_concatenated_and_truncated_payloads(spark):
    encoded = [
        wire.encode_protobuf(message, ALL_TYPES_FIELD_LIST)
        for message in random_messages(200)
    ]
    payloads = [None, b"\x00\x01", b"\x0e", b"\x0a\x01\xff", *encoded]
    payloads += [first + second for first, second in zip(encoded, encoded[1:])] + [
        data[:-2] for data in encoded
    ]
    decoded = evaluate_column(
        spark, payloads, "BINARY", protobuf.decode(F.col("value"), ALL_TYPES_MESSAGE)
    )
    assert repr(decoded) == repr(
        [wire.decode_protobuf(payload, ALL_TYPES_FIELD_LIST) for payload in payloads]
    )


@pytest.mark.parametrize("decoder", ["protobuf", "avro"])
def test_decoders_reject_invalid_field_lists(spark, decoder):
    valid_fields = [(1, "a", "string")]
    invalid_fields = [
        (1, "b", "string"),
        (2, "a", "string"),
        (None, "b", "string"),
        (2, None, "string"),
        (2, "b", None),
    ]
    invalid_fields += [
        (2, "b", field_type)
        for field_type in (
            "bytes",
            "message<1:x:bytes>",
            "message<x>",
            "message<1:x:message<>>",
        )
    ]
    field_lists = [
        field_list(valid_fields),
        field_list(valid_fields) + [None],
        *(field_list([*valid_fields, field]) for field in invalid_fields),
    ]
    is_decodable = {
        "protobuf": F.isnotnull(
            protobuf.to_document(
                F.lit(b""), protobuf.serialize_field_list(F.col("value"))
            )
        ),
        "avro": avro.is_decodable(F.col("value")),
    }
    assert evaluate_column(
        spark, field_lists, FIELD_LIST_TYPE, is_decodable[decoder]
    ) == [True] + [False] * (len(field_lists) - 1)


def test_avro_codec_matches_reference_on_valid_and_corrupted_payloads(spark):
    records = [{"name": name, "age": age} for name in TEXTS for age in LONGS]
    fields = avro.derive_fields(StructType.fromDDL("name STRING, age BIGINT"))
    encoded = evaluate_column(
        spark, records, "STRUCT<name STRING, age BIGINT>", avro.encode("value", fields)
    )
    assert encoded == [wire.encode_avro(record, wire.CONTACT) for record in records]

    payloads = [
        None,
        b"",
        b"\xfe" * 9 + b"\x01",
        *encoded,
        *generate_mutations(encoded, 3_000, range(256)),
    ]
    fields_col = F.from_json(
        F.lit(json.dumps(field_list(wire.CONTACT))), FIELD_LIST_TYPE
    )
    documents = evaluate_column(
        spark,
        payloads,
        "BINARY",
        avro.to_document(avro.decode(F.col("value"), fields_col)),
    )
    assert [text and json.loads(text) for text in documents] == [
        wire.decode_avro(p, wire.CONTACT) for p in payloads
    ]


def test_avro_schema_derivation_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="score:double"):
        avro.derive_fields(StructType.fromDDL("name STRING, score DOUBLE"))


def test_json_members_match_strict_parser_on_fuzzed_input(spark):
    valid_json = [
        b'{"a":"x\\"y\\\\","b":{"a":[1,{"s":"s"}],"c":1.50},"a":-12}',
        b' {"a" : "\\u00e9\\ud834\\udd1e" ,"":null, "b": {}}\n',
        b'{"a":9223372036854775807,"b":"{}","end":true}',
        b'{"a":1e2,"\\u0061":"7","b":[]}',
    ]
    texts = [
        *valid_json,
        *(text.encode() for text in BROKEN_JSON),
        *generate_mutations(valid_json, 20_000, b'{}[]",:\\ 01.e-su\t\xff'),
    ]
    members = json_objects.members(utf8_text("value"))
    parsed_col = F.struct(
        json_objects.names(members).alias("names"),
        json_objects.string_member(members, "a").alias("text"),
        json_objects.integer_member(members, "a").alias("number"),
        json_objects.object_member(
            F.when(F.isnotnull(members), utf8_text("value")), "b"
        ).alias("inner"),
    )

    def replace_lone_surrogates(text):
        return text and text.encode(errors="replace").decode()

    for text, row in zip(texts, evaluate_column(spark, texts, "BINARY", parsed_col)):
        expected = wire.parse_json_object(text)
        assert row["names"] == (
            None if expected is None else list(map(replace_lone_surrogates, expected))
        ), text
        if expected is not None:
            nested = expected.get("b")
            assert row["text"] == replace_lone_surrogates(
                wire.json_string(expected.get("a"))
            ), text
            assert row["number"] == wire.json_integer(expected.get("a")), text
            assert wire.parse_json_object((row["inner"] or "").encode()) == (
                nested if isinstance(nested, dict) else None
            ), text


def test_parses_long_json_strings_with_many_escapes(spark):
    name = 'a"\\\n' * 100_000
    texts = [json.dumps({"name": name}), json.dumps({"name": name})[:-2]]
    name_col = json_objects.string_member(json_objects.members(F.col("value")), "name")
    assert evaluate_column(spark, texts, "STRING", name_col) == [name, None]


def test_parses_deeply_nested_json_objects(spark):
    deep_json = (
        '{"name":"deep","in":' + '{"a":[' * 50_000 + '"]}"' + "]}" * 50_000 + "}"
    )
    texts = [
        deep_json,
        deep_json[:-1],
        deep_json + "]",
        deep_json.replace('"]}"', "NaN"),
        deep_json.replace('"]}"', "1,"),
        *EXTREME_JSON,
    ]
    name_col = json_objects.string_member(json_objects.members(F.col("value")), "name")
    expected = [
        "deep",
        None,
        None,
        None,
        None,
        "long number",
        "long name",
        "deep arrays",
        "fractions",
    ]
    assert evaluate_column(spark, texts, "STRING", name_col) == expected


def test_extracts_nested_json_object_verbatim(spark):
    nested_json = [*EXTREME_JSON, "{}", r'{ "b" : {"b":"}\ud800\"{"} }']
    texts = [
        r'{"b":{"first":1},"x":[{"b":{}}],"\u0062" : %s,"y":"b","z":{"b":2}}' % text
        for text in nested_json
    ]
    object_col = json_objects.object_member(F.col("value"), "b")
    assert evaluate_column(
        spark, [*texts, '{"b":{},"b":[{}]}', "{}", None], "STRING", object_col
    ) == [*nested_json, None, None, None]
