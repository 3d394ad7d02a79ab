"""Tests for the Jaccard join against a brute-force all-pairs comparison, and for its underlying operations."""

import itertools

import pytest
from hypothesis import given, settings, strategies

from logloom.llm import jaccard_join
from logloom.llm.components import connected_components
from logloom.llm.jaccard_join import group_similar, find_similar_pairs
from logloom.llm.shingles import hash_shingles, hash_words
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, frame

TEXT_FRAGMENTS = strategies.sampled_from(
    ["a", "A", "é", "\x00", "abcdefgh", " ", " ", "\n", "\xa0"]
)


@settings(database=None, deadline=None)
@given(
    strategies.lists(
        strategies.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
        min_size=2,
        max_size=4,
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(hashes)
        for hashes in hash_shingles(
            hash_words([text.encode() for text in texts]), 3
        ).as_sets()
    ]
    unhashed = [brute_force.shingle_set(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = TextGenerator(0).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()
    )
    assert actual == {
        **dict.fromkeys(range(-19, 40), -20),
        **dict.fromkeys([*range(101, 200), 500], 100),
    }


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{number}" for number in range(40)]
    spans = {1: (0, 11), 2: (1, 12), 3: (2, 13), 4: (20, 30), 5: (21, 31)}
    docs = {
        doc_id: " ".join(words[start:end]) for doc_id, (start, end) in spans.items()
    }
    assert collect_by_id(group_similar(frame(spark, docs)), "component_id") == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 5,
    }


@pytest.mark.parametrize("percent, width, orders", [(75, 5, 3), (50, 2, 5)])
def test_components_match_brute_force(spark, monkeypatch, percent, width, orders):
    """Use very small tiles, and many near-threshold pairs so that pivot comparisons cannot resolve their buckets."""
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 12_000)
    generator = TextGenerator(percent)
    sources = [generator.prose(100) for _ in range(4)]
    passages = [generator.prose(30) for _ in range(9)]
    edit_counts = [2, 2, 3, 3, 4] if width == 5 else range(8, 14)
    texts = [
        generator.edited(generator.choice(sources), generator.choice(edit_counts))
        for _ in range(160)
    ]
    texts += [
        " ".join(
            generator.sample(passages, generator.randint(1, 6 if width == 5 else 2))
        )
        for _ in range(50)
    ]
    long_text = generator.prose(20_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[texts[0]] * 30,
        long_text,
        generator.edited(long_text, 300),
        long_text.upper(),
    ]
    docs = dict(zip(generator.sample(range(-500, 500), len(texts)), texts))
    actual = collect_by_id(
        group_similar(frame(spark, docs), percent / 100, width, orders),
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force.similarity_components(docs, percent, width)


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 30_000)
    generator = TextGenerator(1)
    source = generator.prose(120)
    docs = {
        doc_id: generator.edited(source, generator.randint(1, 3))
        for doc_id in range(60)
    }
    expected = [(0, 60, 1.0)]
    for (left_id, left), (right_id, right) in itertools.combinations(docs.items(), 2):
        left_shingles = brute_force.shingle_set(left)
        right_shingles = brute_force.shingle_set(right)
        if (
            similarity := len(left_shingles & right_shingles)
            / len(left_shingles | right_shingles)
        ) >= 0.75:
            expected.append((left_id, right_id, similarity))
    assert sorted(
        find_similar_pairs(frame(spark, {**docs, 60: docs[0], 61: None})).collect()
    ) == sorted(expected)
