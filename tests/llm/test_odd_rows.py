"""Test the contract shared by all operators for nulls, duplicate rows, empty tables and pass-through columns."""

import pytest

from logloom.llm.byte_bpe import ByteBpe
from logloom.llm.decontamination import find_benchmark_items
from logloom.llm.html_extraction import extract_main_text, train_extractor
from logloom.llm.jaccard_join import group_similar
from logloom.llm.jobs import RANK_FILE, TOKENIZER_FILE, vocabulary_file
from logloom.llm.licenses import scan_licenses
from logloom.llm.line_dedup import LineIndex
from logloom.llm.quality import score_quality, train_quality_model
from logloom.llm.substring_dedup import remove_repeated_substrings
from logloom.llm.token_counts import count_tokens
from logloom.plans.workspace import resolve_output_folder, stage
from tests.llm.corpora import TextGenerator

TEXT = TextGenerator(1).prose(60)
OTHER = TextGenerator(2).prose(60)
# The row with ID 1 is duplicated, ID 2 has two different texts, and one copy of TEXT has a null ID.
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (2, OTHER),
    (2, ""),
    (3, None),
    (None, TEXT),
    (None, None),
    (-(2**63), OTHER * 900),
]
EXTRA_COLUMNS = [
    "_result",
    "_RESULT_",
    "text_hash",
    "count",
    "shard",
    "lot",
    "size",
    "dotted.name",
    "_salt",
    "notices",
]
COLUMNS = ["text", "html", "repo", "path", *EXTRA_COLUMNS]


def drop_common_lines(docs):
    index = LineIndex(resolve_output_folder(docs.sparkSession, None), min_docs=2)
    index.insert(docs)
    return index.drop_common_lines(docs)


def round_trip(docs):
    return ByteBpe(docs.sparkSession, vocabulary_file(RANK_FILE)).round_trip(docs)


def find_first_text(docs):
    return find_benchmark_items(
        docs, docs.where("doc_id IN (1, 3)").selectExpr("doc_id AS item_id", "text")
    )


# Operator, result column, and expected values for a null text, the duplicate row, and its null-ID copy.
CASES = {
    "html": (
        lambda docs: extract_main_text(docs, train_extractor(docs)),
        "text",
        ["", "", ""],
    ),
    "bpe": (round_trip, "decoded", [b"", TEXT.encode(), TEXT.encode()]),
    "licenses": (scan_licenses, "license", [None, None, None]),
    "quality": (
        lambda docs: score_quality(docs, train_quality_model(docs)),
        "keep",
        [False, True, True],
    ),
    "substrings": (
        remove_repeated_substrings,
        "kept_bytes",
        [b"", TEXT.encode(), TEXT.encode()],
    ),
    "lines": (drop_common_lines, "kept_text", ["", TEXT, TEXT]),
    "benchmark": (find_first_text, "item_ids", [[], [1], [1]]),
    "counts": (
        lambda docs: count_tokens(docs, vocabulary_file(TOKENIZER_FILE)),
        "n_tokens",
        [0],
    ),
    "jaccard": (group_similar, "component_id", [3, 1, None]),
}


def table(spark, rows, columns):
    values = [(doc_id, text, text, None, None, *columns[4:]) for doc_id, text in rows]
    return stage(
        spark.createDataFrame(
            values,
            ", ".join(["doc_id BIGINT", *(f"`{name}` STRING" for name in columns)]),
        )
    )


@pytest.mark.parametrize("operator, column, expected", CASES.values(), ids=CASES)
def test_edge_case_rows_produce_expected_results(spark, operator, column, expected):
    result_df = operator(table(spark, ROWS, list(dict.fromkeys([*COLUMNS, column]))))
    rows = result_df.collect()
    assert result_df.columns.count(column) == 1
    assert sorted(((row.doc_id, row.html) for row in rows), key=repr) == sorted(
        ROWS, key=repr
    )
    assert all([row[name] for name in EXTRA_COLUMNS] == EXTRA_COLUMNS for row in rows)
    for key, value in zip([(3, None), (1, TEXT), (None, TEXT)], expected):
        assert all(
            row[column] == value for row in rows if (row.doc_id, row.html) == key
        )


@pytest.mark.parametrize("operator, column, expected", CASES.values(), ids=CASES)
def test_empty_input_produces_empty_output(spark, operator, column, expected):
    assert operator(table(spark, [], COLUMNS)).select(column).collect() == []
