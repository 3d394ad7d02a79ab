"""Test the jobs and pipeline on the provided tables against SQL and brute-force references."""

import hashlib

import duckdb
import pytest

import corpus_pipeline
from logloom.llm import jobs
from logloom.llm.__main__ import main
from logloom.plans.workspace import stage
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, collect_by_id
from tests.support.data import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def docs(given):
    return {row["doc_id"]: row["text"] for row in given["documents"]}


@pytest.fixture(scope="module")
def items(given):
    return {row["item_id"]: row["text"] for row in given["benchmark"]}


@pytest.mark.parametrize(
    "name", ["dedup_lines", "dedup_exact", "group_near_duplicates"]
)
def test_job_matches_reference_sql(spark, given, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{given.path}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs.result_sql(name)).to_arrow_table()
    assert_same_rows(
        collect_rows(getattr(jobs, name)(spark, given.path)), expected.to_pylist()
    )


def test_dedup_substrings_matches_brute_force(spark, given, docs):
    expected = {}
    for doc_id, spans in brute_force.removed_spans(docs).items():
        n_bytes = len((docs[doc_id] or "").encode())
        kept_bytes = brute_force.remove_spans(docs[doc_id], spans)
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    assert (
        collect_by_id(
            jobs.dedup_substrings(spark, given.path),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_find_benchmark_leaks_matches_brute_force(spark, given, docs, items):
    expected = brute_force.contained_items(docs, items)
    assert (
        any(expected.values())
        and collect_by_id(jobs.find_benchmark_leaks(spark, given.path), "item_ids")
        == expected
    )


def test_classify_quality_agrees_with_held_out_labels(spark, given):
    predictions = collect_by_id(jobs.classify_quality(spark, given.path), "keep")
    matches = [
        predictions[row["doc_id"]] == row["quality"]
        for row in given["labels"]
        if row["quality"] is not None
    ]
    assert sum(matches) >= 0.95 * len(matches)


def test_token_counts_match_encoding_and_text_round_trips(spark, given, docs):
    encoded = collect_by_id(
        jobs.encode_documents(spark, given.path), "n_tokens", "decoded_sha256"
    )
    counts = collect_by_id(
        jobs.count_document_tokens(spark, given.path),
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    for doc_id, text in docs.items():
        text_bytes, (n_tokens, decoded_sha256) = (text or "").encode(), encoded[doc_id]
        assert counts[doc_id] == (len(text_bytes), n_tokens, n_tokens > 512)
        assert decoded_sha256 == hashlib.sha256(text_bytes).hexdigest()


def test_cli_writes_result(spark, given, docs, output):
    main(["count_document_tokens", "--data", given.path, "--result", output])
    assert collect_by_id(spark.read.parquet(output), "n_tokens").keys() == docs.keys()


def test_each_pipeline_stage_processes_previous_stage_output(spark, given, items):
    stage_dfs = [jobs.read_corpus_table(spark, given.path)]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], given.path)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, line_deduped, deduped, decontaminated, encoded = (
        collect_by_id(df, "text") for df in stage_dfs
    )

    assert filtered.items() < raw.items() and len(filtered) > 0.7 * len(raw)
    line_results = brute_force.remove_common_lines(filtered)
    assert (
        line_deduped
        == {
            doc_id: text
            for doc_id, (_, _, text) in line_results.items()
            if text.strip()
        }
        != filtered
    )
    assert deduped == {
        root: line_deduped[root]
        for _, root in brute_force.similarity_components(line_deduped).values()
    }
    leaks = brute_force.contained_items(deduped, items)
    assert (
        encoded
        == decontaminated
        == {doc_id: text for doc_id, text in deduped.items() if not leaks[doc_id]}
    )
    assert (
        stage_dfs[-1]
        .where(
            "NOT round_trips OR n_chars != length(text) OR n_tokens != size(token_ids)"
        )
        .isEmpty()
    )


def test_pipeline_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, tmp_path
):
    generator = TextGenerator(0)
    conflicting_cols = [
        "row",
        "keep",
        "kept_text",
        "component_id",
        "contaminated",
        "a.b",
    ]
    texts = {doc_id: generator.prose(80) for doc_id in range(30)}
    rows = [
        *texts.items(),
        (0, texts[0]),
        (30, texts[1]),
        (31, None),
        (32, ""),
        (None, generator.prose(50_000)),
    ]
    docs_df = spark.createDataFrame(
        [(*row, *conflicting_cols) for row in rows],
        ["doc_id", "text", *conflicting_cols],
    )
    benchmark_df = spark.createDataFrame(
        [(1, texts[2][:200]), (2, None)], "item_id BIGINT, text STRING"
    )
    for folder, limit in (("odd", 99), ("empty", 0)):
        docs_df.limit(limit).write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        benchmark_df.limit(limit).write.parquet(
            f"{tmp_path}/{folder}/benchmark.parquet"
        )

    result = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()
    assert sorted(str(row.doc_id) for row in result) == sorted(
        map(str, [0, None, *texts.keys() - {2}])
    )
    assert all(
        row.round_trips and [row[name] for name in conflicting_cols] == conflicting_cols
        for row in result
    )
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").isEmpty()
