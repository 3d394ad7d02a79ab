"""Tests for subscriptions, file sources, predicate pushdown and broker options. All hosts and secrets are fake."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from logloom.jobs.consume.forwarding import relay_secured_topic
from logloom.operators.seeking import build_seek_filter
from logloom.paths import SharedPath
from logloom.sources.broker import (
    Broker,
    MutualTls,
    SaslPlain,
    from_kafka_rows,
    to_kafka_rows,
)
from logloom.sources.files import read_trace_files, stream_request_files
from logloom.sources.subscription import is_subscribed, subscribe, subscription_options
from logloom.sources.tables import read_positions, read_records, read_table
from logloom.streaming.producer import produce
from tests.support.models import records

SUBSCRIPTION = ["my.topic", "^audit.*[Tt]opic"]
TOPICS = {
    "my.topic": True,
    "my-topic": False,
    "my.topic.2": False,
    "audit.east.Topic-2": True,
    "audit.TOPIC": False,
    "an.audit.topic": False,
}


def test_subscription_matches_same_topics_for_stored_log_and_broker(spark):
    topics_df = spark.createDataFrame([(topic,) for topic in TOPICS], "topic STRING")
    pattern = subscription_options(SUBSCRIPTION)["subscribePattern"]
    assert (
        dict(topics_df.select("topic", is_subscribed(SUBSCRIPTION)).collect()) == TOPICS
    )
    assert {topic: bool(re.fullmatch(pattern, topic)) for topic in TOPICS} == TOPICS
    assert subscription_options(["a", "b"]) == {"subscribe": "a,b"}
    with pytest.raises(ValueError):
        subscription_options([])


def test_scan_prunes_columns_and_pushes_down_seek_filter(spark, odd, capsys):
    offsets_df = spark.range(64, 70).selectExpr(
        "'notes' AS topic", "int(id % 2) AS partition_no", "id AS start_offset"
    )
    read_positions(spark, odd.path).where(build_seek_filter(offsets_df)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "EqualTo(topic,notes)" in plan and "GreaterThanOrEqual(log_offset,64)" in plan
    )
    assert "ReadSchema: struct<topic:string,partition_no:int,log_offset:bigint>" in plan


@pytest.mark.parametrize("partitions", [128, 129])
def test_seek_filter_keeps_matching_records_regardless_of_partition_count(
    spark, odd, partitions
):
    offsets_df = spark.range(partitions).selectExpr(
        "'notes' AS topic", "int(id) AS partition_no", "0L AS start_offset"
    )
    log_df = read_table(spark, odd.path, "topic_log")
    assert (
        log_df.where(build_seek_filter(offsets_df)).count()
        == log_df.where("topic = 'notes'").count()
    )


def test_request_files_are_ingested_byte_for_byte_exactly_once(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    bodies = []
    for batch in ([b"two\r\nlines\n", b"\xff\x00"], [b"", b"\xff\x00", b""], [], [b""]):
        for body in batch:
            (landing_dir / f"request {len(bodies)}+%").write_bytes(body)
            bodies.append(body)
        requests_df = stream_request_files(
            spark, str(landing_dir), str(tmp_path / "ledger")
        )
        requests_df = requests_df.selectExpr(
            "*", "'requests' AS topic", "0 AS partition_no"
        )
        log = produce(requests_df, ["request_path"], SharedPath(spark, output))
        assert [
            row.record_value
            for row in log.records.read().orderBy("log_offset").collect()
        ] == bodies


def test_trace_files_preserve_line_order_across_input_splits(spark, tmp_path):
    lines = [f"notes[0]@{i * 7 % 500}\r" for i in range(500)]
    partition_dir = tmp_path / "consumer_group=007"
    partition_dir.mkdir()
    (partition_dir / "1.log").write_bytes("\n".join(lines[:100]).encode())
    (partition_dir / "2.log").write_bytes("\n".join(lines[100:]).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        trace_rows = read_trace_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(trace_rows) == [
        (line_id, "007", line) for line_id, line in enumerate(lines)
    ]


def test_sasl_write_options_escape_password_and_require_all_acks():
    broker = Broker("broker.example:9092", SaslPlain("reader", 'made "up\\'))
    options = broker.write_options()
    assert options["kafka.sasl.jaas.config"].endswith(
        r'required username="reader" password="made \"up\\";'
    )
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert (options["kafka.acks"], options["kafka.retries"]) == ("all", "5")
    assert "made" not in repr(broker)


def test_tls_read_options_include_pem_key_and_starting_offsets():
    broker = Broker(
        "broker.example:9093",
        MutualTls("made-up authority", "made-up certificate", "made-up key"),
    )
    options = broker.read_options(["notes"], start={"notes": {0: 17}})
    assert (
        options["kafka.ssl.keystore.key"] == "made-up key"
        and "kafka.ssl.key.password" not in options
    )
    assert options["startingOffsets"] == '{"notes": {"0": 17}}'
    assert "made-up" not in repr(broker)


def test_kafka_row_round_trip_preserves_content_and_event_time(spark, odd):
    sent_df = read_records(spark, odd.path).where(
        "headers IS NULL AND unix_micros(event_ts) > 0"
    )
    kafka_df = to_kafka_rows(sent_df).selectExpr(
        "*", "source_offset AS offset", "current_timestamp() AS timestamp"
    )
    received_df = from_kafka_rows(kafka_df)
    assert received_df.dtypes == sent_df.dtypes
    ignored_cols = ("arrival_ts", "headers")
    assert sorted(received_df.drop(*ignored_cols).collect()) == sorted(
        sent_df.drop(*ignored_cols).collect()
    )


@pytest.mark.parametrize("topics", [2, 5_000])
def test_offset_lower_bound_is_pushed_down_with_ten_thousand_partitions(
    spark, odd, topics
):
    offsets_df = spark.range(10_000).selectExpr(
        f"concat('t', id % {topics}) AS topic",
        "int(id) AS partition_no",
        "id + 700 AS start_offset",
    )
    log_df = read_table(spark, odd.path, "topic_log").where(
        build_seek_filter(offsets_df)
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        log_df._jdf.queryExecution(), "formatted"
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(log_offset,700\)", plan)


class FakeKafkaConnector:
    """Test double for Spark's Kafka reader and writer that captures their options and the written rows."""

    def __init__(self, monkeypatch, input_df):
        self.read_options = {}
        self.write_options = {}
        self.sent = []
        reader = SimpleNamespace(load=lambda: input_df)
        self._replace(
            monkeypatch, DataStreamReader, self.read_options, lambda _: reader
        )
        self._replace(monkeypatch, DataFrameWriter, self.write_options, self._writer)

    def _writer(self, real_writer):
        df = real_writer._df.withColumn("task", F.spark_partition_id())
        return SimpleNamespace(
            mode=lambda _: SimpleNamespace(save=lambda: self.sent.extend(df.collect()))
        )

    @staticmethod
    def _replace(monkeypatch, builder_cls, captured_options, make_stub):
        def patched_format(builder, format_name, original_format=builder_cls.format):
            stub = SimpleNamespace(
                options=lambda **options: captured_options.update(options)
                or make_stub(builder)
            )
            return (
                stub
                if format_name == "kafka"
                else original_format(builder, format_name)
            )

        monkeypatch.setattr(builder_cls, "format", patched_format)


def test_relay_sends_each_record_once_and_preserves_per_key_order(
    spark, odd, output, monkeypatch
):
    kafka_df = to_kafka_rows(subscribe(spark, odd.path, ["site-input"]))
    input_df = kafka_df.selectExpr(
        "*", "source_offset AS offset", "timestamp_micros(source_offset) AS timestamp"
    )
    connector = FakeKafkaConnector(monkeypatch, input_df)
    source = Broker(
        "east.example:9093",
        MutualTls("made-up authority", "made-up certificate", "made-up key"),
    )
    target = Broker("west.example:9092", SaslPlain("writer", "made-up secret"))
    for _ in range(2):
        relayed_df = relay_secured_topic(
            spark, "", output, subscription=["site-input"], source=source, target=target
        )

    assert len(connector.sent) == relayed_df.count() == len(records(odd, "site-input"))
    assert connector.read_options.items() >= source.read_options(["site-input"]).items()
    assert connector.write_options == target.write_options()
    for group_key in {
        (row.partition, row.key) for row in connector.sent if row.key is not None
    }:
        sent = [
            (row.task, row.source_offset)
            for row in connector.sent
            if (row.partition, row.key) == group_key
        ]
        assert sent == sorted(sent) and len(dict(sent)) == 1

    security_options = spark._jvm.PythonUtils.toScalaMap(
        source.security.options() | target.security.options()
    )
    redacted = (
        spark._jsparkSession.sessionState()
        .conf()
        .redactOptions(security_options)
        .toString()
    )
    assert (
        "made-up key" not in redacted
        and "made-up secret" not in redacted
        and "made-up authority" in redacted
    )
