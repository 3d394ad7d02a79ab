"""Exact token counts for a byte-level BPE tokenizer, without encoding most of the text.

Most pre-tokens are in the vocabulary, but that does not guarantee they encode to a single token, since the merge
rules may never produce them. Each vocabulary entry is therefore encoded once up front, and those that yield a
single token are counted by lookup. BPE merges run only on the remaining pre-tokens.
"""

import json
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, decoders, pre_tokenizers

from logloom.llm.arrays import make_struct_array
from logloom.llm.frames import utf8, with_arrow_columns
from logloom.llm.pre_tokens import PRE_TOKEN_PATTERN, split_at_safe_boundaries

_CHUNK_CHARS = 2**16
# Size and key length limits for each worker's cache of pre-token counts computed by BPE merges.
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_CHARS = 64


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizers library with no special tokens inserted, truncation or padding.

    An added token in the text, such as an end-of-text marker, counts as one token. Null or empty text counts as
    zero. Rows are counted independently, so ids, duplicates and other columns pass through unchanged.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (definition, prove_whole_tokens(definition))
    )

    def count_batch(texts: pa.Array) -> pa.StructArray:
        counter = _get_token_counter(*tokenizer_broadcast.value)
        counts = [
            counter.count(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        return make_struct_array(n_tokens=pa.array(counts, pa.int64()))

    return with_arrow_columns(docs, count_batch, "n_tokens BIGINT", utf8())


@lru_cache(maxsize=4)
def prove_whole_tokens(definition: str) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token, given a tokenizer's JSON definition."""
    _require_plain_byte_bpe(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    decoder = decoders.ByteLevel()
    model = tokenizer.model
    whole_tokens = (
        token
        for token in tokenizer.get_vocab(with_added_tokens=False)
        if len(model.tokenize(token)) == 1
    )
    # A token that ends mid-character decodes to U+FFFD and can never be a pre-token.
    return frozenset(
        text
        for text in (decoder.decode([token]) for token in whole_tokens)
        if "�" not in text
    )


def _require_plain_byte_bpe(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or model.get("dropout")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that neither normalises nor pads its input"
        )


class _PreTokenCounts(dict):
    """Cache of token counts by pre-token. Seeded with 1 for each of ``whole_tokens``; runs BPE on a cache miss."""

    def __init__(self, tokenizer: Tokenizer, whole_tokens: frozenset[str]):
        super().__init__(dict.fromkeys(whole_tokens, 1))
        self._whole_tokens = whole_tokens
        self._model = tokenizer.model
        self._byte_level = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )

    def __missing__(self, pre_token: str) -> int:
        [(symbols, _)] = self._byte_level.pre_tokenize_str(pre_token)
        count = len(self._model.tokenize(symbols))
        if len(self) >= len(self._whole_tokens) + _MAX_CACHE_ENTRIES:
            self.clear()
            self.update(dict.fromkeys(self._whole_tokens, 1))
        if len(pre_token) <= _MAX_CACHE_KEY_CHARS:
            self[pre_token] = count
        return count


class _TokenCounter:
    def __init__(self, definition: str, whole_tokens: frozenset[str]):
        tokenizer = Tokenizer.from_str(definition)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_token = (
            regex.compile(r"\L<added>", added=added_tokens) if added_tokens else None
        )
        self._splitter = tokenizer.pre_tokenizer
        self._counts = _PreTokenCounts(tokenizer, whole_tokens)
        self._agreed_characters: set[str] = set()

    def count(self, text: str) -> int:
        parts = self._added_token.split(text) if self._added_token else [text]
        chunks = (
            chunk
            for part in parts
            for chunk in split_at_safe_boundaries(part, _CHUNK_CHARS)
        )
        return (
            len(parts)
            - 1
            + sum(
                sum(map(self._counts.__getitem__, self._split(chunk)))
                for chunk in chunks
            )
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize by regex, falling back to the slower library if its Unicode tables disagree on a character."""
        for character in () if text.isascii() else set(text) - self._agreed_characters:
            probe = character.join("a1!\ta")
            if PRE_TOKEN_PATTERN.findall(probe) != self._split_by_library(probe):
                return self._split_by_library(text)
            self._agreed_characters.add(character)
        return PRE_TOKEN_PATTERN.findall(text)

    def _split_by_library(self, text: str) -> list[str]:
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]


@lru_cache(maxsize=2)
def _get_token_counter(definition: str, whole_tokens: frozenset[str]) -> _TokenCounter:
    return _TokenCounter(definition, whole_tokens)
