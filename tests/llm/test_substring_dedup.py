"""Test suffix sorting and substring deduplication against brute-force references."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from logloom.llm.substring_dedup import remove_repeated_substrings
from logloom.llm.suffix_array import compute_bucket_pointers
from logloom.session import overridden
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, frame


def assert_dedup_matches_brute_force(spark, docs, min_length=100):
    actual = collect_by_id(
        remove_repeated_substrings(frame(spark, docs), min_length),
        "removed_spans",
        "kept_bytes",
    )
    expected = brute_force.removed_spans(docs, min_length)
    assert actual == {
        doc_id: (spans, brute_force.remove_spans(docs[doc_id], spans))
        for doc_id, spans in expected.items()
    }
    return expected


@settings(database=None, deadline=None)
@given(
    strategies.lists(strategies.sampled_from([0, 1, 255]), max_size=80).map(bytes),
    strategies.integers(1, 90),
)
def test_bucket_pointer_counts_suffixes_in_preceding_buckets(text, depth):
    prefixes = [text[start : start + depth] for start in range(len(text))]
    pointers = compute_bucket_pointers(
        np.frombuffer(text, np.uint8), depth, np.zeros(len(text))
    )
    assert pointers.tolist() == [
        sum(other < prefix for other in prefixes) for prefix in prefixes
    ]


def test_duplicate_substring_must_reach_min_length_within_one_document(spark):
    passage = TextGenerator(0).prose(90).encode("ascii", "ignore").decode()
    docs = {
        5: passage[:60],
        6: passage[60:220],
        7: passage[:120],
        8: f"#{passage[70:169]}#",
        9: f"@{passage[70:170]}@",
    }
    assert assert_dedup_matches_brute_force(spark, docs) == {
        5: [],
        6: [],
        7: [],
        8: [],
        9: [(1, 101)],
    }


@pytest.mark.parametrize("min_length", [24, 100])
def test_dedup_handles_duplicates_edits_overlaps_and_edge_cases(spark, min_length):
    generator = TextGenerator(min_length)
    sources = [generator.prose(generator.choice([15, 40, 300])) for _ in range(12)]
    texts = [
        generator.edited(generator.choice(sources), generator.randrange(4))[
            generator.randrange(9) :
        ]
        for _ in range(80)
    ]
    texts += ["".join(generator.choices("ab", [30, 1], k=900)) for _ in range(5)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        sources[0] * 4,
        "é" + sources[1],
        "©" + sources[1],
        " ".join(sources * 20),
    ]
    assert_dedup_matches_brute_force(
        spark, dict(zip(generator.sample(range(-500, 500), 200), texts)), min_length
    )


def test_dedup_stays_exact_when_splitting_skewed_passage(spark):
    generator = TextGenerator(1)
    shared_passage = generator.prose(40)
    duplicate_text = generator.prose(50)
    texts = [
        (
            f"{generator.prose(9)} {shared_passage} {generator.prose(9)}"
            if i % 3
            else duplicate_text
        )
        for i in range(1_500)
    ]
    with overridden(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert_dedup_matches_brute_force(spark, dict(enumerate(texts)))
