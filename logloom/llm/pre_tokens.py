"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries."""

from collections.abc import Iterator

import regex

# The split pattern used by public byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No pre-token spans a transition from non-whitespace to whitespace, or from a letter or digit to punctuation.
# PRE_TOKEN_PATTERN has no lookbehind and only looks ahead from whitespace, so splitting here preserves the pre-tokens.
_SAFE_BOUNDARY_PATTERN = regex.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[A-Za-z0-9ぁ-ゖ一-龥])[!-/:-@、。，]"
)


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters, yielding at least one chunk."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
