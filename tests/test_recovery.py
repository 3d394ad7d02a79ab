"""Verify that streams recover from failures and restarts without data loss or duplicates."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from logloom.functions.schema_texts import parse_declaration
from logloom.jobs.audit import lag, traces
from logloom.jobs.consume import resuming, tables, typed
from logloom.jobs.index import all_jobs
from logloom.jobs.produce import registering, text_records
from logloom.messages import READING
from logloom.paths import SharedPath
from logloom.sinks.tables import BatchTable, SnapshotTable
from logloom.sources.pace import Pace
from logloom.sources.tables import read_table
from logloom.streaming.consumer import OffsetTracker
from logloom.streaming.keyed_state import HeldEvents
from logloom.streaming.sequence_buffer import SequenceBuffer
from tests.support.models import collect_and_verify_rows, records
from tests.support.odd_rows import at


def note(offset):
    return {
        "topic": "notes",
        "partition_no": 0,
        "log_offset": offset,
        "arrival_ts": at(offset % 1000),
    }


@contextmanager
def crashing_after(monkeypatch, table_name, fatal_batch_id):
    """Inject a failure right after `table_name` publishes batch `fatal_batch_id`, and assert that the block raises."""
    original_publish = BatchTable.publish

    def publish_and_crash(table, batch_id, staged_batch):
        original_publish(table, batch_id, staged_batch)
        if batch_id == fatal_batch_id and str(table.folder).endswith(table_name):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        (StreamingQueryException, OSError), match="power cut"
    ):
        patch.setattr(BatchTable, "publish", publish_and_crash)
        yield


@pytest.mark.parametrize(
    "name, last_table_written",
    [
        ("save_records_exactly_once", "records"),
        ("throughput_per_minute_stream", "commits"),
        ("consume_in_sequence_order", "cursors"),
        ("consume_in_event_time_order", "buffered"),
        ("republish_with_event_time", "topic_log.parquet"),
    ],
)
def test_stream_recovers_from_crash_between_writes_in_batch(
    spark, odd_rows, data, output, monkeypatch, name, last_table_written
):
    log = odd_rows["topic_log"]
    data.add("topic_log", log[: len(log) // 2]).add("topic_log", log[len(log) // 2 :])
    job = all_jobs()[name]
    with crashing_after(monkeypatch, last_table_written, 1):
        job(spark, data.path, output, pace=Pace(files_per_batch=1))
    assert collect_and_verify_rows(name, data, job(spark, data.path, output))


def test_streaming_and_batch_producers_cannot_share_log(spark, odd, output):
    producers = [text_records.ingest_request_bodies, text_records.produce_word_records]
    for first, second in (producers, producers[::-1]):
        first(spark, odd.path, f"{output}/{first.__name__}")
        with pytest.raises(FileExistsError):
            second(spark, odd.path, f"{output}/{first.__name__}")


def test_consumer_handles_out_of_order_and_duplicate_offsets(spark, data, output):
    batches = [
        [63, 64, 5_000_000_700],
        [0, 64],
        [],
        [1, 127, 63],
        [5_000_000_700, 0, 0, 62],
    ]
    for offsets in batches:
        data.add("topic_log", [note(offset) for offset in offsets])
    lines_df = tables.consume_and_log_records(
        spark, data.path, output, pace=Pace(files_per_batch=1)
    )
    assert sorted(row.log_offset for row in lines_df.collect()) == [
        0,
        1,
        62,
        63,
        64,
        127,
        5_000_000_700,
    ]
    assert OffsetTracker(SharedPath(spark, output)).committed_offsets().collect() == [
        ("notes", 0, 5_000_000_701)
    ]


def test_polling_consumer_processes_new_files_until_stopped(spark, data, output):
    commits = OffsetTracker(SharedPath(spark, output)).table
    data.add("topic_log", [note(0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            tables.consume_and_log_records,
            spark,
            data.path,
            output,
            pace=Pace(poll_interval="1 second"),
        )
        try:
            wait_until(lambda: commits.has(0))
            data.add("topic_log", [note(1)])
            spark.streams.active[0].processAllAvailable()
            wait_until(lambda: commits.has(1))
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 2


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_strict_mode_fails_on_undecodable_record_without_writing_output(
    spark, odd, output
):
    with pytest.raises(
        StreamingQueryException, match=r"cannot decode people-legacy\[\d+\]@\d+: bad_"
    ):
        typed.consume_person_records(spark, odd.path, output, strict=True)
    assert SharedPath(spark, output).child_names() == ["checkpoint"]
    assert collect_and_verify_rows(
        "consume_person_records",
        odd,
        typed.consume_person_records(spark, odd.path, output),
    )


def test_offsets_are_not_committed_until_handler_succeeds(spark, odd, output):
    calls = []

    def handler(record_name, messages_df, batch_id):
        calls.append(
            (record_name, messages_df.columns[3:], messages_df.count(), batch_id)
        )
        if len(calls) == 1:
            raise ConnectionError("store is down")

    def run_consumer():
        factory = {"plant.v1.reading": READING}.get
        return typed.consume_with_custom_handler(
            spark, odd.path, output, factory=factory, handler=handler
        )

    with pytest.raises(StreamingQueryException, match="store is down"):
        run_consumer()
    assert not OffsetTracker(SharedPath(spark, output)).table.has(0)
    handled_count = run_consumer().where("status = 'ok'").count()
    assert run_consumer().count() == len(records(odd, "mixed-proto"))
    assert (
        handled_count
        and calls
        == [("plant.v1.reading", ["device", "date_time", "reading"], handled_count, 0)]
        * 2
    )


def test_consumer_groups_with_imported_commits_read_only_new_records(
    spark, odd_rows, data, output
):
    for table in ("topic_log", "offset_commits", "assignment_changes"):
        data.add(table, odd_rows[table])
    first_row = resuming.consume_from_last_commit(
        spark, data.path, f"{output}/1"
    ).first()
    data.add(
        "topic_log",
        [
            {
                **note(2**40),
                "topic": first_row.topic,
                "partition_no": first_row.partition_no,
            }
        ],
    )
    resumed_df = resuming.consume_from_last_commit(
        spark, data.path, f"{output}/2", commits_from=f"{output}/1"
    )
    assert {row.log_offset for row in resumed_df.collect()} == {2**40}
    assert resuming.consume_from_last_commit(
        spark, data.path, commits_from=f"{output}/2"
    ).isEmpty()


def test_recovery_updates_only_traced_partitions_and_is_idempotent(spark, odd, output):
    def read_current_commits():
        table = SnapshotTable(SharedPath(spark, output) / "current_commits")
        return {row[:3]: row.committed_offset for row in table.read().collect()}

    initial_commits = {
        (row["consumer_group"], row["topic"], row["partition_no"]): (
            offset if offset >= 0 else None
        )
        for row in sorted(odd["offset_commits"], key=lambda row: row["commit_id"])
        for offset in [row["committed_offset"]]
    }
    offset_updates = resuming.recover_commits_after_crash(
        spark, odd.path, output
    ).collect()
    expected = initial_commits | {row[:3]: row.resume_offset for row in offset_updates}
    assert read_current_commits() == expected != initial_commits
    resuming.recover_commits_after_crash(spark, odd.path, output)
    assert read_current_commits() == expected


def assignment(change_id, partition_no, change_kind, seconds):
    change = {
        "change_id": change_id,
        "change_kind": change_kind,
        "changed_ts": at(seconds),
    }
    return {
        **note(0),
        **change,
        "partition_no": partition_no,
        "consumer_group": "g",
        "member_name": f"m{change_id}",
    }


@pytest.mark.parametrize(
    "name",
    [
        "consume_from_last_commit",
        "consume_from_saved_trace",
        "consume_across_rebalances",
    ],
)
def test_consumer_group_resumes_from_own_trace_after_crash_and_rebalance(
    spark, data, output, monkeypatch, name
):
    def add_batch(offsets):
        data.add(
            "topic_log",
            [
                {**note(offset), "partition_no": partition}
                for offset in offsets
                for partition in range(3)
            ],
        )

    data.add("trace_lines", []).add("offset_commits", [])
    data.add(
        "assignment_changes",
        [assignment(0, 0, "assigned", 0), assignment(1, 2, "assigned", 0)],
    )
    add_batch([0, 1, 2])
    with crashing_after(monkeypatch, "records", 0):
        all_jobs()[name](spark, data.path, output)
    data.add(
        "assignment_changes",
        [assignment(2, 0, "revoked", 3), assignment(3, 1, "assigned", 3)],
    )
    add_batch([2, 3, 4])

    saved = (
        all_jobs()[name](spark, data.path, output)
        .select("partition_no", "log_offset")
        .collect()
    )
    assert sorted(saved) == [
        (partition, offset)
        for partition, count in enumerate([3, 5, 5])
        for offset in range(count)
    ]
    audit_df = traces.processing_guarantee_audit(
        spark, data.path, bookkeeping_dir=output
    )
    assert sorted(audit_df.select("saved_once", "verdict").collect()) == [
        (n, "exactly_once") for n in (3, 5, 5)
    ]
    positions_df = traces.saved_positions(spark, data.path, bookkeeping_dir=output)
    assert dict(positions_df.select("partition_no", "last_saved").collect()) == {
        0: 2,
        1: 4,
        2: 4,
    }
    lag_df = lag.consumer_lag(spark, data.path, bookkeeping_dir=output)
    assert dict(lag_df.select("partition_no", "lag_records").collect()) == {
        0: 2,
        1: 0,
        2: 0,
    }
    assert resuming.consume_from_saved_trace(
        spark, data.path, bookkeeping_dir=output
    ).isEmpty()


def test_backlog_processing_resumes_from_failed_step(spark, odd, output, monkeypatch):
    job_name = "consume_in_sequence_order"
    step_ids = []
    original_step = SequenceBuffer.step
    with crashing_after(monkeypatch, "released", 2):
        all_jobs()[job_name](spark, odd.path, output, pace=Pace(bytes_per_step=2_800))

    def spy_step(buffer, batch, events):
        step_ids.append(batch.id)
        return original_step(buffer, batch, events)

    monkeypatch.setattr(SequenceBuffer, "step", spy_step)
    assert collect_and_verify_rows(
        job_name, odd, all_jobs()[job_name](spark, odd.path, output)
    )
    assert step_ids[0] == 2


def test_buffered_events_are_loaded_only_when_producer_sequence_gap_closes(
    spark, data, output, monkeypatch
):
    for batch_no, seq_numbers in enumerate([[0, 2, 3], [4, 2], [6], [1]]):
        events = [
            {**note(10 * batch_no + seq_no), "producer_id": 1, "seq_no": seq_no}
            for seq_no in seq_numbers
        ]
        data.add("sequenced_events", events)
    loaded_counts, original_load = [], HeldEvents.of

    def spy_load(table, batch, writers):
        buffered_df = original_load(table, batch, writers)
        loaded_counts.append(buffered_df and buffered_df.count())
        return buffered_df

    monkeypatch.setattr(HeldEvents, "of", spy_load)
    standby_df = all_jobs()["sequence_standby_stream"](
        spark, data.path, output, pace=Pace(files_per_batch=1)
    )
    assert loaded_counts == [None, 0, 0, 5] and standby_df.select(
        "seq_no", "awaited_seq"
    ).collect() == [(6, 5)]
    released = (
        spark.read.parquet(f"{output}/released")
        .select("seq_no", "log_offset")
        .collect()
    )
    assert sorted(released) == [(0, 0), (1, 31), (2, 2), (3, 3), (4, 14)]


def test_replay_rejects_different_start_offsets_for_same_output_dir(
    spark, data, output
):
    data.add("topic_log", [note(offset) for offset in range(5)])

    def replay(start_offset):
        start_offsets = [("g", "notes", 0, start_offset)]
        return resuming.consume_from_explicit_offsets(
            spark, data.path, output, start_offsets=start_offsets
        )

    assert replay(3).count() == replay(3).count() == 2
    with pytest.raises(FileExistsError, match="other start offsets"):
        replay(0)


@pytest.mark.parametrize(
    "name, last_table_written",
    [
        ("register_schemas", "created_versions"),
        ("register_compatible_schemas", "created_versions"),
        ("transcode_json_to_avro", "topic_log.parquet"),
        ("upgrade_avro_records", "deliveries"),
    ],
)
def test_batch_job_can_be_rerun_after_crash_between_writes(
    spark, odd, output, monkeypatch, name, last_table_written
):
    with crashing_after(monkeypatch, last_table_written, 0):
        all_jobs()[name](spark, odd.path, output)
    assert collect_and_verify_rows(name, odd, all_jobs()[name](spark, odd.path, output))


def test_producer_populates_empty_catalogue_once_and_records_round_trip(
    spark, odd_rows, data, output
):
    data.add("outbox", odd_rows["outbox"]).add("schema_versions", [])
    documents, sent = [], []
    hooks = {
        "forward": lambda df, batch_id: documents.extend(df.collect()),
        "target": SimpleNamespace(send=lambda df: sent.extend(df.collect())),
    }
    first_run = registering.register_and_produce_records(
        spark, data.path, output, **hooks
    ).collect()
    second_run = registering.register_and_produce_records(
        spark, data.path, output, **hooks
    ).collect()
    assert sorted(first_run) == sorted(second_run) and len(documents) == len(
        sent
    ) == len(first_run)

    versions = read_table(spark, output, "schema_versions").collect()
    assert sorted((version.schema_id, version.version_no) for version in versions) == [
        (n, 1) for n in (1, 2, 3, 4)
    ]
    for version in versions:
        assert parse_declaration(version.schema_format, version.schema_text) == (
            version.record_name,
            version.field_list,
        )
    rerun_df = registering.register_and_produce_records(
        spark, data.path, catalogue_dir=output
    )
    assert rerun_df.select("outcome").distinct().collect() == [("existing",)]
