"""Tests for streaming exact deduplication across multiple runs, against an in-memory reference implementation."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logloom.llm.exact_dedup import ExactDeduplicator
from logloom.paths import SharedPath
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_by_id

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "digest": pa.int32(),
        "file": pa.string(),
    }
)


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "landing zone"
    folder.mkdir()
    return folder


def append_parquet_file(source, rows):
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], SCHEMA
    )
    pq.write_table(
        table, source / f"{len(list(source.iterdir()))}.parquet", row_group_size=7
    )


def run(spark, source, output, **options):
    deduplicator = ExactDeduplicator(
        SharedPath(spark, source), SharedPath(spark, output), **options
    )
    deduplicator.run()
    return deduplicator


@pytest.mark.parametrize("digest_chars", [64, 1])
def test_groups_are_exact_across_runs_despite_hash_collisions(
    spark, source, output, digest_chars
):
    generator, docs = TextGenerator(0), {}
    texts = [
        *EDGE_CASE_TEXTS,
        *(generator.prose(20) for _ in range(20)),
        generator.prose(50_000),
    ]
    for ids in (range(100, 160), range(60)):
        sampled = zip(ids, generator.choices(texts, k=60))
        batch = {
            doc_id: text and text.replace(" ", generator.choice([" ", "", "\t\n"]))
            for doc_id, text in sampled
        }
        append_parquet_file(source, batch.items())
        docs |= batch
        groups = run(
            spark,
            source,
            output,
            digest=lambda text: F.sha2(text, 256).substr(1, digest_chars),
        ).groups()
        assert collect_by_id(
            groups, "keep_id", "group_size"
        ) == brute_force.exact_duplicate_groups(docs)


def test_original_id_is_preserved_after_crash_and_later_duplicates(
    spark, source, output, monkeypatch
):
    append_parquet_file(source, [(5, "a b")])
    run(spark, source, output)
    append_parquet_file(source, [(1, "ab"), (1, "ab"), (9, "a  b"), (None, "a   b")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            ExactDeduplicator, "_differing", lambda deduplicator, matches: 1 / 0
        )
        run(spark, source, output)

    deduplicator = run(spark, source, output)
    assert deduplicator.verdicts.read().select(
        "original_id", "differing_text"
    ).distinct().collect() == [(5, None)]
    assert collect_by_id(deduplicator.groups(), "keep_id", "group_size", "kept") == {
        1: (9, 3, False),
        5: (9, 3, False),
        9: (9, 3, True),
        None: (None, 1, True),
    }
    assert (
        "RocksDBStateStoreProvider"
        in SharedPath(spark, f"{output}/checkpoint/offsets/1").read_text()
    )


def test_empty_file_produces_no_groups(spark, source, output):
    append_parquet_file(source, [])
    assert run(spark, source, output).groups().isEmpty()
