"""Strict JSON parsing in Python, with no limits on nesting depth, number length or key length."""

import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(
    r'[\[\]{}]|"[^"\\]*(?:\\.[^"\\]*)*"?|[^\[\]{}"]+', re.DOTALL
)
_SHORT_INTEGER_PATTERN = re.compile("-?[0-9]{1,19}")


class Number(str):
    """A JSON number stored as its original text."""


def parse_object(text: str | None) -> dict | None:
    """Parse ``text``, returning None unless it is exactly one RFC 8259 object. Duplicate keys keep the last value."""
    try:
        try:
            value = _parse([text or ""], [])
        except RecursionError:
            value = _parse_iteratively(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_type_of(value) -> str:
    """Return the JSON type: null, boolean, string, array, object, integer (64-bit, no fraction or exponent) or number."""
    if isinstance(value, Number):
        return (
            "integer"
            if _SHORT_INTEGER_PATTERN.fullmatch(value)
            and -(2**63) <= int(value) < 2**63
            else "number"
        )
    return {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }[type(value)]


def iter_member_types(members: dict) -> Iterator[tuple[str, str]]:
    """Yield the JSON Pointer and type of every member, traversing nested objects to any depth but not arrays."""
    stack = [("", members)]
    while stack:
        prefix, members = stack.pop()
        for name, value in members.items():
            path = f"{prefix}/{name.replace('~', '~0').replace('/', '~1')}"
            yield path, json_type_of(value)
            if isinstance(value, dict):
                stack.append((path, value))


def storable(text: str) -> str:
    """Replace unpaired surrogates with ``?``, as Spark does. JSON can escape them, but UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()


def _parse(fragments: list[str], nested_values: list):
    """Parse the joined fragments, replacing NaN placeholders with ``nested_values`` in order. Extra NaNs raise ValueError."""
    remaining_values = nested_values[::-1]

    def resolve_placeholder(constant: str):
        if not remaining_values:
            raise ValueError(f"{constant} is not JSON")
        return remaining_values.pop()

    return json.loads(
        "".join(fragments),
        parse_int=Number,
        parse_float=Number,
        parse_constant=resolve_placeholder,
    )


def _parse_iteratively(text: str):
    """Parse each array and object separately as it closes, using an explicit stack to avoid recursion."""
    stack = [([], [])]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = _parse(*stack.pop())
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(value)
    if len(stack) > 1:
        raise ValueError("an array or object is not closed")
    return _parse(*stack[0])
