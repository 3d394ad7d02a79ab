"""Test encoding, decoding and token counting against tiktoken and tokenizers run on unsplit texts."""

import base64
import json
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models, pre_tokenizers

from logloom.llm.byte_bpe import ByteBpe
from logloom.llm.jobs import RANK_FILE, TOKENIZER_FILE, vocabulary_file
from logloom.llm.pre_tokens import PRE_TOKEN_PATTERN, split_at_safe_boundaries
from logloom.llm.token_counts import count_tokens, prove_whole_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, frame

# Code points sampled across Unicode, including some assigned only in recent versions.
UNICODE_CHARS = [
    chr(code_point)
    for code_point in range(0, 0x33480, 7)
    if not 0xD800 <= code_point < 0xE000
]
MIXED_UNICODE_TEXTS = [
    "".join(
        random.Random(seed).choices([*UNICODE_CHARS[seed::40], *"a1 'st\n" * 90], k=400)
    )
    for seed in range(40)
]
DOCS = dict(
    enumerate([*EDGE_CASE_TEXTS, *MIXED_UNICODE_TEXTS, TextGenerator(0).prose(30_000)])
)


@settings(database=None, deadline=None)
@given(
    strategies.text(" \t\n\x1c\x85\xa0'stvea1.!é漢、。", max_size=60),
    strategies.integers(1, 8),
)
def test_chunking_preserves_pre_tokens(text, piece_chars):
    chunks = split_at_safe_boundaries(text, piece_chars)
    assert [
        token for chunk in chunks for token in PRE_TOKEN_PATTERN.findall(chunk)
    ] == PRE_TOKEN_PATTERN.findall(text)


@pytest.mark.parametrize("piece_chars", [700, 2**15])
def test_token_ids_match_tiktoken_and_round_trip(spark, piece_chars):
    lines = vocabulary_file(RANK_FILE).read_bytes().splitlines()
    ranks = {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in lines}
    reference_encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    bpe = ByteBpe(spark, vocabulary_file(RANK_FILE), piece_chars)
    actual = collect_by_id(
        bpe.decode(bpe.encode(frame(spark, DOCS))), "token_ids", "packed_ids", "decoded"
    )
    for doc_id, text in DOCS.items():
        token_ids = reference_encoding.encode_ordinary(text or "")
        assert actual[doc_id] == (
            token_ids,
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            (text or "").encode(),
        )


def test_long_runs_without_safe_boundary_round_trip(spark):
    docs = {1: " " * 1_100_000 + "end", 2: "a" * 300_000}
    bpe = ByteBpe(spark, vocabulary_file(RANK_FILE))
    assert collect_by_id(bpe.round_trip(frame(spark, docs)), "decoded") == {
        doc_id: text.encode() for doc_id, text in docs.items()
    }


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark):
    bpe = ByteBpe(spark, vocabulary_file(RANK_FILE))
    first_id, *remaining_ids = bpe.encode(frame(spark, {0: "𝄞"})).first().token_ids
    id_lists = [[first_id], remaining_ids, [], None, [first_id, None], [-1], [10**6]]
    decoded = collect_by_id(
        bpe.decode(
            spark.createDataFrame(
                enumerate(id_lists), "doc_id INT, token_ids ARRAY<INT>"
            )
        ),
        "decoded",
    )
    assert decoded.pop(0) + decoded.pop(1) == "𝄞".encode() and remaining_ids
    assert decoded == {2: b"", 3: None, 4: None, 5: None, 6: None}


def test_token_counts_match_reference_tokenizer(spark):
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_file(TOKENIZER_FILE)))
    expected = {
        doc_id: len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in DOCS.items()
    }
    assert (
        collect_by_id(
            count_tokens(frame(spark, DOCS), vocabulary_file(TOKENIZER_FILE)),
            "n_tokens",
        )
        == expected
    )


def test_fast_path_excludes_tokens_unreachable_by_merges(spark, tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert prove_whole_tokens(tokenizer.to_str()) == vocabulary.keys() - {"abc"}
    assert collect_by_id(
        count_tokens(frame(spark, {1: "abc", 2: "bc"}), tmp_path / "tiny.json"),
        "n_tokens",
    ) == {1: 2, 2: 1}


def test_rejects_tokenizer_with_normalizer():
    tokenizer_config = json.loads(
        vocabulary_file(TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="byte-level"):
        prove_whole_tokens(
            json.dumps({**tokenizer_config, "normalizer": {"type": "Lowercase"}})
        )
