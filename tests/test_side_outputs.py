"""Verify that job results and their side outputs (trace and quarantine tables) account for every input row."""

import re

import pytest

from logloom.jobs.index import all_jobs
from tests.support import wire
from tests.support.models import decode_after_fixed_header, doc_id, records

POSITION_LINE = re.compile(r"[A-Za-z0-9._-]+\[[0-9]{1,9}\]@[0-9]{1,18}\r?")


@pytest.fixture
def run(spark, odd, output):
    """Return a function that runs a job on the edge-case dataset and collects its result and the named tables."""

    def run_job(job_name, *tables):
        result = all_jobs()[job_name](spark, odd.path, output).collect()
        return result, *(
            spark.read.parquet(f"{output}/{table}").collect() for table in tables
        )

    return run_job


def assert_contains_full_records(quarantine, expected):
    assert expected and all(row.status != "ok" for row in quarantine)
    actual = sorted(
        (doc_id(row.asDict()), row.record_key, row.record_value) for row in quarantine
    )
    assert actual == sorted(
        (doc_id(row), row["record_key"], row["record_value"]) for row in expected
    )


def assert_contains_invalid_lines(quarantine, odd):
    invalid_ids = [
        row["line_id"]
        for row in odd["trace_lines"]
        if not POSITION_LINE.fullmatch(row["line_text"])
    ]
    assert invalid_ids and sorted(row.line_id for row in quarantine) == sorted(
        invalid_ids
    )


def sorted_trace_lines(trace):
    assert sorted(row.line_id for row in trace) == list(range(len(trace)))
    return [(row.consumer_group, row.line_text) for row in sorted(trace)]


def line_of(row):
    return f"{row.topic}[{row.partition_no}]@{row.log_offset}"


@pytest.mark.parametrize(
    "name, topics",
    [
        ("sink_json_documents", ["contacts-json"]),
        ("sink_avro_documents", ["contacts-avro", "mixed-avro"]),
        ("sink_protobuf_documents", ["people-proto", "mixed-proto"]),
    ],
)
def test_records_not_stored_as_documents_are_quarantined(run, odd, name, topics):
    _, documents, quarantine = run(name, "documents", "quarantine")
    stored_ids = {row.doc_id for row in documents}
    assert_contains_full_records(
        quarantine,
        [row for row in records(odd, *topics) if doc_id(row) not in stored_ids],
    )


@pytest.mark.parametrize(
    "name, topic",
    [
        ("consume_in_event_time_order", "site-keyed"),
        ("route_and_reorder_stream", "site-input"),
    ],
)
def test_unreleased_records_are_quarantined(run, odd, name, topic):
    result, quarantine = run(name, "quarantine")
    released_ids = {doc_id({**row.asDict(), "topic": topic}) for row in result}
    assert_contains_full_records(
        quarantine,
        [row for row in records(odd, topic) if doc_id(row) not in released_ids],
    )


def test_traces_sequenced_records_in_order_and_quarantines_invalid_records(run, odd):
    result, trace, quarantine = run(
        "consume_in_sequence_order", "trace_lines.parquet", "quarantine"
    )
    released = {row.trace_line: row for row in result}
    traced = [released.pop(line) for _, line in sorted_trace_lines(trace)]
    assert not released
    for sequence_key in {(row.key_hex, row.epoch) for row in traced}:
        seq_numbers = [
            row.seq_no for row in traced if (row.key_hex, row.epoch) == sequence_key
        ]
        assert seq_numbers == list(range(len(seq_numbers)))

    def is_invalid(record):
        entry = decode_after_fixed_header(record, wire.ENTRY)
        return record["record_key"] is None or entry is None or entry["seq"] < 0

    assert_contains_full_records(
        quarantine, list(filter(is_invalid, records(odd, "ledger-seq")))
    )


def test_resumed_consumer_group_traces_saved_records_and_commits_offsets(run, odd):
    tables = ("trace_lines.parquet", "offset_commits.parquet", "setup/quarantine")
    result, trace, commits, quarantine = run("consume_from_saved_trace", *tables)
    assert sorted_trace_lines(trace) == [
        (row.consumer_group, line_of(row)) for row in sorted(result)
    ]
    next_offsets = {row[:3]: row.log_offset + 1 for row in sorted(result)}
    assert {row[1:4]: row.committed_offset for row in commits} == next_offsets
    assert_contains_invalid_lines(quarantine, odd)


@pytest.mark.parametrize(
    "name", ["save_records_exactly_once", "consume_from_explicit_offsets"]
)
def test_every_saved_record_has_one_trace_line(run, name):
    result, trace = run(name, "trace_lines.parquet")
    assert result and sorted(line for _, line in sorted_trace_lines(trace)) == sorted(
        map(line_of, result)
    )


def test_recovery_quarantines_malformed_trace_lines(run, odd):
    assert_contains_invalid_lines(
        run("recover_commits_after_crash", "quarantine")[1], odd
    )
