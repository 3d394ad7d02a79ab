"""Test the cuckoo filter and incremental updates to the line index."""

import numpy as np
import pytest

from logloom.llm.cuckoo import CuckooFilter, FilterFullError
from logloom.llm.line_dedup import LineIndex
from logloom.paths import SharedPath
from logloom.plans.sizing import MAX_BROADCAST_BYTES
from logloom.session import overridden
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, frame


def random_keys(count, seed=0):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def generate_corpus(doc_ids, seed):
    generator, shared_lines = TextGenerator(seed), [
        TextGenerator(line_seed).prose(6) for line_seed in range(60)
    ]
    shared_lines += ["é" * 19, "é" * 20, "É" * 20, "short line", ""]
    transforms = [
        str,
        str,
        lambda line: f" \t{line}\r",
        lambda line: line.replace("a", "A"),
        lambda line: generator.prose(6),
    ]
    return {
        doc_id: "\n".join(
            generator.choice(transforms)(line)
            for line in generator.choices(shared_lines, k=8)
        )
        for doc_id in doc_ids
    }


def assert_index_matches_brute_force(spark, index, docs):
    actual = collect_by_id(
        index.drop_common_lines(frame(spark, docs)), "n_lines", "n_dropped", "kept_text"
    )
    assert actual == brute_force.remove_common_lines(docs)


def test_filter_has_no_false_negatives_and_few_false_positives():
    keys = random_keys(29_000)
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.of(keys).to_bytes())
    assert cuckoo.contains(keys).all() and len(cuckoo.to_bytes()) < 2.3 * len(keys)
    assert cuckoo.contains(random_keys(200_000, seed=1)).mean() < 3e-4
    with pytest.raises(FilterFullError):
        cuckoo.insert(random_keys(4_000, seed=2))


def test_delete_preserves_other_keys_with_same_fingerprint_and_bucket():
    keys = random_keys(3_000)
    colliding_keys = [keys[:100] ^ (1 << bit) for bit in (30, 31)]
    cuckoo = CuckooFilter.of(np.concatenate([keys, *colliding_keys]))
    cuckoo.delete(np.concatenate([*colliding_keys, keys[2_000:]]))
    assert (
        cuckoo.contains(keys[:2_000]).all() and cuckoo.contains(keys[2_000:]).sum() < 3
    )
    cuckoo.delete(keys[:2_000])
    assert not any(cuckoo.to_bytes())


def test_upserts_and_deletes_match_full_recompute(spark, output):
    def open_index():
        return LineIndex(SharedPath(spark, output), shards=2)

    first_batch = generate_corpus(range(20), 1) | dict(enumerate(EDGE_CASE_TEXTS, -30))
    second_batch = generate_corpus(range(15, 70), 2)
    open_index().insert(frame(spark, first_batch))
    assert_index_matches_brute_force(spark, open_index(), first_batch)
    open_index().insert(frame(spark, second_batch))
    assert_index_matches_brute_force(spark, open_index(), first_batch | second_batch)

    index = open_index()
    index.delete(spark.range(15, 999).toDF("doc_id"))
    assert_index_matches_brute_force(
        spark,
        index,
        {doc_id: text for doc_id, text in first_batch.items() if doc_id < 15},
    )
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.filter, np.uint16))
        for row in index.filters.read().collect()
    )
    assert n_fingerprints == index.counts.read().where("n_docs >= 3").count() > 0
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(SharedPath(spark, output), shards=3)


def test_recovers_interrupted_update_with_filters_over_broadcast_limit(
    spark, output, monkeypatch
):
    docs = generate_corpus(range(40), 3)
    interrupted_index = LineIndex(SharedPath(spark, output), shards=8)
    monkeypatch.setattr(interrupted_index.filters, "write", lambda version, rows: None)
    interrupted_index.insert(frame(spark, docs))
    with overridden(spark, {MAX_BROADCAST_BYTES: "60"}):
        assert_index_matches_brute_force(
            spark, LineIndex(SharedPath(spark, output), shards=8), docs
        )
