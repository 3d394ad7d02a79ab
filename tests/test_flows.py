"""Tests with hand-computed expected results, and integration tests that chain jobs. All names are fictional."""

import json

import pytest
from pyspark.sql import functions as F

from logloom.functions import partitioners
from logloom.jobs.consume import forwarding, ordered, resuming, typed
from logloom.jobs.ordering import by_number, lateness
from logloom.jobs.produce import protobuf_records
from logloom.jobs.records import rewriting
from logloom.jobs.schemas import registry
from logloom.jobs.sink import document_sinks
from logloom.operators import registration
from logloom.sources.pace import Pace
from logloom.sources.tables import read_table
from tests.support import models, wire
from tests.support.data import DataFolder, collect_rows
from tests.support.odd_rows import at, field_list


def make_sequenced_events(seq_numbers, first_offset=0):
    return [
        {
            "producer_id": 1,
            "seq_no": seq_no,
            "partition_no": 0,
            "log_offset": offset,
            "arrival_ts": at(offset),
        }
        for offset, seq_no in enumerate(seq_numbers, first_offset)
    ]


def test_filling_sequence_gap_releases_buffered_events(spark, data, output):
    data.add("sequenced_events", make_sequenced_events([0, 1, 2, 3, 4, 6, 5, 10, 8, 9]))
    standby_df = by_number.sequence_standby_stream(spark, data.path, output)
    assert sorted(standby_df.select("seq_no", "awaited_seq").collect()) == [
        (8, 7),
        (9, 7),
        (10, 7),
    ]

    data.add("sequenced_events", make_sequenced_events([7], first_offset=10))
    assert by_number.sequence_standby_stream(spark, data.path, output).isEmpty()
    released = collect_rows(spark.read.parquet(f"{output}/released").orderBy("seq_no"))
    assert [row["released_ts"] for row in released] == [
        at(second) for second in (0, 1, 2, 3, 4, 6, 6, 10, 10, 10, 10)
    ]


def test_closed_epoch_records_are_evicted_from_buffer(spark, data, output):
    for offset, seq_no in enumerate([0, 2, 0, 1]):
        value = wire.frame(
            1, wire.encode_protobuf({"seq": seq_no}, wire.ENTRY), b"\x02\x00"
        )
        row = {"topic": "ledger-seq", "record_key": b"w", "record_value": value}
        data.add("topic_log", [make_sequenced_events([seq_no], offset)[0] | row])
    released_df = ordered.consume_in_sequence_order(
        spark, data.path, output, pace=Pace(files_per_batch=1)
    )
    assert sorted(released_df.select("epoch", "seq_no").collect()) == [
        (1, 0),
        (2, 0),
        (2, 1),
    ]
    assert spark.read.parquet(f"{output}/abandoned").select(
        "epoch", "seq_no"
    ).collect() == [(1, 2)]


def test_merges_on_time_and_lagging_producers_by_event_time(spark, data):
    def make_record(partition, offset, key, event_time, arrival_time):
        payload = wire.encode_protobuf(
            {"key": key, "text": f"{key}@{event_time}"}, wire.KEYED
        )
        position = {
            "topic": "site-input",
            "partition_no": partition,
            "log_offset": offset,
        }
        content = {
            "record_key": key.encode(),
            "record_value": wire.frame(1, payload, b"\x02\x00"),
        }
        return {
            **position,
            **content,
            "event_ts": at(event_time),
            "arrival_ts": at(arrival_time),
        }

    on_time = [
        make_record(0, 0, "1", 1, 1),
        make_record(0, 1, "2", 2, 2),
        make_record(0, 2, "1", 3, 3),
        make_record(0, 3, "3", 4, 4),
    ]
    lagging = [
        make_record(1, 0, "1", 0, 5),
        make_record(1, 1, "2", 1, 6),
        make_record(1, 2, "1", 2, 9),
    ]
    data.add("topic_log", on_time).add("topic_log", lagging)
    data.add(
        "key_routes",
        [
            {"route_key": str(n + 1), "target_topic": "merged", "target_partition": n}
            for n in (0, 1)
        ],
    )
    released_df = ordered.route_and_reorder_stream(spark, data.path).orderBy(
        "target_partition", "release_no"
    )
    assert released_df.select("event_name", "is_late").collect() == [
        *[("1@0", False), ("1@1", False), ("1@3", False), ("1@2", True)],
        *[("2@1", False), ("2@2", False)],
    ]


def test_key_hash_matches_published_fnv1a_vectors(spark):
    keys_df = spark.createDataFrame(
        [(b"",), (None,), (b"a",), (b"foobar",)], "key BINARY"
    )
    key = F.col("key")
    partition = partitioners.zero_to_one(
        key == F.lit(b"a"), partitioners.key_hash(key), 3
    )
    assert keys_df.select(partitioners.fnv1a32(key), partition).collect() == [
        (0x811C9DC5, 1),
        (0x811C9DC5, 1),
        (0xE40C292C, 0),
        (0xBF9CF968, 1),
    ]


def test_later_arrivals_do_not_affect_learned_delay(spark, data):
    delays = [*range(1, 21), *[19, 19.5, 3600, 0] * 5]
    event = {"event_key": "k", "event_name": "n", "partition_no": 0}
    data.add(
        "stream_events",
        [
            {**event, "log_offset": n, "arrival_ts": at(n), "event_ts": at(n - delay)}
            for n, delay in enumerate(delays)
        ],
    )
    assert lateness.learn_partition_delays(spark, data.path).collect() == [
        (0, 20, 20, 19.0, 10)
    ]


def test_person_records_round_trip_from_producer_to_consumer(spark, odd, output):
    sent_df = protobuf_records.produce_person_records(spark, odd.path, output)
    received = collect_rows(
        typed.consume_person_records(spark, output).join(
            sent_df, ["partition_no", "log_offset"]
        )
    )
    persons = {
        message["message_id"]: message["person"]
        for message in models.messages(odd, "person")
    }
    assert {
        row["message_id"]: (row["status"], row["name"], row["code_postal"])
        for row in received
    } == {
        message_id: ("ok", person["name"] or "", person["code_postal"] or 0)
        for message_id, person in persons.items()
    }


def test_each_sequenced_producer_run_is_released_as_new_epoch(spark, odd, output):
    for _ in range(2):
        sent_count = protobuf_records.produce_sequenced_records(
            spark, odd.path, f"{output}/log"
        ).count()
        released_df = ordered.consume_in_sequence_order(
            spark, f"{output}/log", f"{output}/consumer"
        )
    assert sorted(released_df.groupBy("epoch").count().collect()) == [
        (1, sent_count),
        (2, sent_count),
    ]


def test_republishing_twice_preserves_event_times(spark, odd, output):
    first_df = forwarding.republish_with_event_time(spark, odd.path, output).where(
        "unix_micros(original_ts) >= 0"
    )
    second_df = forwarding.republish_with_event_time(spark, output).where(
        "time_source = 'header'"
    )
    assert sorted(
        second_df.select(
            "topic", "partition_no", "log_offset", "header_text", "header_count"
        ).collect()
    ) == (
        sorted(
            first_df.select(
                "topic", "partition_no", "target_offset", "header_text", "header_count"
            ).collect()
        )
    )


def test_avro_upgrade_preserves_record_metadata_and_is_idempotent(
    spark, odd, odd_rows, output
):
    first_run = (
        rewriting.upgrade_avro_records(spark, odd.path, output)
        .orderBy("partition_no", "log_offset")
        .collect()
    )
    source = {
        (row["partition_no"], row["log_offset"]): row
        for row in models.records(odd, "contacts-avro")
    }
    preserved_cols = ("record_key", "event_ts", "headers")
    for upgraded in collect_rows(spark.read.parquet(f"{output}/topic_log.parquet")):
        assert models.only(upgraded, *preserved_cols) == models.only(
            source.pop((upgraded["partition_no"], upgraded["source_offset"])),
            *preserved_cols,
        )
    for rejected in collect_rows(spark.read.parquet(f"{output}/quarantine/batch=0")):
        assert rejected == {
            **source.pop((rejected["partition_no"], rejected["log_offset"])),
            "status": rejected["status"],
        }
    assert not source

    DataFolder(output).add("schema_versions", odd_rows["schema_versions"])
    second_run = (
        rewriting.upgrade_avro_records(spark, output)
        .orderBy("partition_no", "log_offset")
        .collect()
    )
    assert [(row.value_hex, row.filled_fields) for row in second_run] == [
        (row.value_hex, 0) for row in first_run
    ]


def test_sink_counts_match_stored_and_forwarded_documents(spark, odd, output):
    forwarded = []
    counts_df = document_sinks.sink_configured_topics(
        spark,
        odd.path,
        output,
        forward=lambda documents_df, batch_id: forwarded.extend(documents_df.collect()),
    )
    contacts = spark.read.parquet(
        f"{output}/documents/batch=0/collection_name=contacts"
    ).collect()
    assert (
        len(contacts)
        == counts_df.where("collection_name = 'contacts'")
        .agg(F.sum("stored"))
        .first()[0]
    )
    assert (
        len({row.doc_id for row in forwarded})
        == counts_df.agg(F.sum("stored")).first()[0]
    )
    assert all(
        wire.parse_json_object(row.document.encode()) is not None for row in forwarded
    )


def test_replay_starts_at_explicit_offsets_and_traces_consumed_records(
    spark, odd, output
):
    start_offsets = [("replay", "site-input", 0, 7), ("replay", "site-input", 1, -1)]
    consumed_df = resuming.consume_from_explicit_offsets(
        spark, odd.path, output, start_offsets=start_offsets
    ).orderBy("read_no")
    offsets = sorted(
        r["log_offset"]
        for r in models.records(odd, "site-input")
        if r["partition_no"] == 0
    )
    offsets = [offset for offset in offsets if offset >= 7]
    assert [row.log_offset for row in consumed_df.collect()] == offsets
    trace = spark.read.parquet(f"{output}/trace_lines.parquet").collect()
    assert sorted(row.line_text for row in trace) == sorted(
        f"site-input[0]@{offset}" for offset in offsets
    )


def test_schema_registration_is_idempotent_on_merged_catalogue(spark, odd, output):
    first_df = registry.register_schemas(spark, odd.path, output)
    merged_df, original_df = (
        read_table(spark, folder, "schema_versions") for folder in (output, odd.path)
    )
    assert original_df.exceptAll(merged_df).isEmpty()
    assert (
        merged_df.count()
        == original_df.count() + first_df.where("outcome = 'created'").count()
    )
    for dir_param in ("catalogue_dir", "output_dir"):
        second_df = registry.register_schemas(spark, odd.path, **{dir_param: output})
        assert sorted(second_df.collect()) == sorted(
            first_df.replace("created", "existing", "outcome").collect()
        )
    assert read_table(spark, output, "schema_versions").count() == merged_df.count()


def test_compatibility_check_matches_model_when_subject_needs_multiple_passes(
    spark, odd
):
    requests_df, catalogue_df = (
        read_table(spark, odd.path, name)
        for name in ("schema_requests", "schema_versions")
    )
    accepted = registration.accept_compatible(
        requests_df, catalogue_df, turns_per_pass=2
    ).collect()
    expected = [
        row["request_id"]
        for row in models.register_compatible_schemas(odd, [])
        if row["outcome"] == "created"
    ]
    assert sorted(row.request_id for row in accepted) == sorted(expected)


PROTO_TEXT = """syntax = "proto3";
// message Old { string gone = 9; }
package shop.v2;
option go_package = "shop";
message Order {
  option deprecated = 1;
  int64 id=1; /* string draft = 8; */
  repeated string tags = 2 [deprecated = true];
  shop.v2.Buyer buyer = 7;
}
message Buyer { string name = 1; bool known = 2; }
"""
PROTO_FIELDS = (
    "1:id:int64 2:tags:repeated<string> 7:buyer:message<1:name:string,2:known:bool>"
)


@pytest.mark.parametrize(
    "schema_format, text, expected",
    [
        ("PROTOBUF", PROTO_TEXT, ("differs", "shop.v2.Order", PROTO_FIELDS)),
        ("PROTOBUF", PROTO_TEXT[:150], ("unreadable", None, None)),
        (
            "PROTOBUF",
            'syntax = "proto3"; message Note { string text = 1; }',
            ("matches", "Note", "1:text:string"),
        ),
        ("PROTOBUF", "message Note { string text = 1; }", ("unreadable", None, None)),
        (
            "JSON_SCHEMA",
            json.dumps({"type": "object", "title": "Note", "properties": {}}),
            ("differs", "Note", ""),
        ),
        (
            "JSON_SCHEMA",
            json.dumps({"title": "Note", "properties": {}}),
            ("unreadable", None, None),
        ),
        ("XML", "<note/>", ("unreadable", None, None)),
    ],
    ids=[
        "sibling type",
        "cut short",
        "no package",
        "no syntax",
        "no properties",
        "no type",
        "unknown format",
    ],
)
def test_extracts_fields_from_schema_text(spark, data, schema_format, text, expected):
    base_request = {
        "request_id": 1,
        "record_name": "Note",
        "field_list": field_list(wire.NOTE),
    }
    data.add(
        "schema_requests",
        [{**base_request, "schema_format": schema_format, "schema_text": text}],
    )
    assert registry.extract_schema_fields(spark, data.path).collect() == [
        (1, *expected)
    ]
