"""Strict, schemaless parsing of JSON objects, using built-in expressions.

``from_json`` alone is too permissive for validation: it ignores trailing content after the first value, and
parses 68 and "68" as the same string. To distinguish strings from other values, every string token is prefixed
with a marker before parsing. The input is also wrapped in an array that ends in an unmarked sentinel,
which the parser only reaches if the input was exactly one value.

The built-in parser also rejects deep nesting, long numbers and long names. Rejected input that is long enough
to hit one of these limits falls back to a Python parser, which has no such limits.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.expressions import bind_once
from logloom.functions.json_values import json_type_of, parse_object, storable

# Shorter input cannot hit any of the built-in parser's limits.
_PARSER_LIMIT_MIN_BYTES = 1_000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# No JSON number, literal, array or object starts with this letter.
_STRING_MARKER = "s"

# Matches a string token after its opening quote. Possessive quantifiers and an optional closing quote keep matching linear.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\[\s\S])*+"?)'

# Tokenizes valid JSON into strings (a key includes its colon and any opening brace), braces, and runs of other text.
_TOKEN_PATTERN = rf'"{_STRING_TAIL_PATTERN}(?:\s*+:\s*+\{{?)?|[{{}}]|[^"{{}}]++'


def members(text: Column) -> Column:
    """Parse the top-level members for this module's accessors. Return null unless ``text`` is exactly one RFC 8259 object."""
    marked_text = F.regexp_replace(
        text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1'
    )
    values = F.from_json(
        F.concat(F.lit("["), marked_text, F.lit(',{"end":0}]')),
        "ARRAY<MAP<STRING, STRING>>",
        _STRICT_JSON_OPTIONS,
    )
    parsed = bind_once(
        values,
        lambda pair: F.when(
            F.map_contains_key(F.get(pair, 1), "end"), F.map_entries(F.get(pair, 0))
        ),
    )
    fallback_text = F.when(
        (F.octet_length(text) > _PARSER_LIMIT_MIN_BYTES) & F.isnull(parsed), text
    )
    return F.coalesce(_parse_members_without_limits(fallback_text), parsed)


def _parse_members_without_limits(text: Column) -> Column:
    entries_type = pa.list_(pa.struct({"key": pa.string(), "value": pa.string()}))

    def build_entry(name: str, value) -> tuple[str, str | None]:
        """Build a marked (key, value) entry. Only string and integer values are ever read, so others become None."""
        marker = {"string": _STRING_MARKER, "integer": ""}.get(json_type_of(value))
        return _STRING_MARKER + storable(name), (
            None if marker is None else marker + storable(value)
        )

    def parse_entries(text: str | None) -> list | None:
        parsed = None if text is None else parse_object(text)
        return (
            None
            if parsed is None
            else [build_entry(*member) for member in parsed.items()]
        )

    @F.arrow_udf("ARRAY<STRUCT<key STRING, value STRING>>")
    def json_members(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), entries_type)
        return pa.array(list(map(parse_entries, texts.to_pylist())), entries_type)

    # Prevent the optimizer from inlining the UDF into a lambda, where Python UDFs cannot run.
    return json_members.asNondeterministic()(text)


def names(parsed: Column) -> Column:
    """Return the distinct member names."""
    return F.array_distinct(
        F.transform(parsed, lambda member: F.substr(member["key"], F.lit(2)))
    )


def string_member(parsed: Column, name: Column | str) -> Column:
    """Return the named member if it is a string, else null. All member accessors use the last value of a duplicate key."""
    return bind_once(
        _last_member_value(parsed, name),
        lambda value: F.when(
            value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))
        ),
    )


def integer_member(parsed: Column, name: Column | str) -> Column:
    """Return the named member if it is an integer (no fraction or exponent) that fits a BIGINT, else null."""
    return bind_once(
        _last_member_value(parsed, name),
        lambda value: F.when(value.rlike("^-?[0-9]+$"), value.try_cast("bigint")),
    )


def object_member(document: Column, name: str) -> Column:
    """Extract the named member verbatim if it is an object, else null. ``document`` must be a valid JSON object."""

    def matches_name(token: Column) -> Column:
        quoted_key = F.regexp_extract(token, f'^"{_STRING_TAIL_PATTERN}', 0)
        return (
            F.get(
                F.from_json(
                    F.concat(F.lit("["), quoted_key, F.lit("]")), "ARRAY<STRING>"
                ),
                0,
            )
            == name
        )

    def scan_token(state: Column, token: Column) -> Column:
        pos, depth = state["place"] + 1, state["depth"]
        opens_object = token.endswith("{")
        closes_object = token == "}"
        is_target_key = (
            (depth == 1)
            & token.startswith('"')
            & ~token.endswith('"')
            & matches_name(token)
        )
        is_inside_target = state["last"] < state["first"]
        return F.struct(
            pos.alias("place"),
            (depth + opens_object.cast("int") - closes_object.cast("int")).alias(
                "depth"
            ),
            F.when(is_target_key, F.when(opens_object, pos + 1).otherwise(0))
            .otherwise(state["first"])
            .alias("first"),
            F.when(is_inside_target & closes_object & (depth == 2), pos)
            .otherwise(state["last"])
            .alias("last"),
        )

    def extract_object(tokens: Column) -> Column:
        def join_tokens(span: Column) -> Column:
            object_tokens = F.slice(
                tokens, span["first"], span["last"] - span["first"] + 1
            )
            return F.when(
                span["first"] > 0, F.concat(F.lit("{"), F.array_join(object_tokens, ""))
            )

        initial_state = F.struct(
            *(F.lit(0).alias(field) for field in ("place", "depth", "first", "last"))
        )
        return F.aggregate(tokens, initial_state, scan_token, join_tokens)

    return bind_once(
        F.regexp_extract_all(document, F.lit(_TOKEN_PATTERN), 0), extract_object
    )


def quote(text: Column) -> Column:
    """Quote and escape text as a JSON string literal."""
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    return F.when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(
        F.concat(F.lit('"'), text, F.lit('"'))
    )


def _last_member_value(parsed: Column, name: Column | str) -> Column:
    key = F.concat(F.lit(_STRING_MARKER), F.lit(name))
    return F.try_element_at(
        F.filter(parsed, lambda member: member["key"] == key), F.lit(-1)
    )["value"]
