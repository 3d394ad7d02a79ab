"""Consumers that forward records to another log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import frames, headers, protobuf
from logloom.functions.binary import utf8_bytes
from logloom.functions.expressions import first_matching_status
from logloom.messages import KEYED
from logloom.model import EVENT_POSITION_KEY
from logloom.operators import decoding
from logloom.operators.catalogue import find_version
from logloom.operators.routing import route_records
from logloom.plans.workspace import resolve_output_folder
from logloom.sinks.tables import BatchTable
from logloom.sinks.topic_log import (
    SOURCE_ORDER,
    TopicLog,
    prepare_record_copies,
    source_position,
)
from logloom.sources.broker import Broker
from logloom.sources.pace import IN_ARRIVAL_ORDER, IN_OFFSET_ORDER, Pace
from logloom.sources.subscription import Source, subscribe
from logloom.sources.tables import read_table, stream_table
from logloom.streaming.batches import MicroBatch, BatchOutputs
from logloom.streaming.consumer import consume
from logloom.streaming.relay import relay


def repartition_stream_by_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "site-input",
    subject: str = "site-keyed",
    source: Source | None = None,
    pace: Pace = IN_ARRIVAL_ORDER,
) -> DataFrame:
    """Republish each record to the target partition for its key, preserving its event time.

    Routing uses the record key. The output record is rekeyed by the payload's key and reframed with the
    latest schema id of ``subject``, or 0 if there is none. Undecodable and unrouted records go to
    ``quarantine``. The result includes every source record.
    """
    output_path = resolve_output_folder(spark, output_dir)
    target_log = TopicLog(output_path)
    quarantine = BatchTable(output_path / "quarantine")

    def decode_and_route(records: DataFrame) -> DataFrame:
        return route_records(
            decoding.decode_after_fixed_header(records, KEYED),
            read_table(spark, data_dir, "key_routes"),
        )

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        version = find_version(read_table(spark, data_dir, "schema_versions"), subject)
        schema_id = F.lit(version.schema_id if version else 0).cast("bigint")
        output_records = prepare_record_copies(
            decoding.accepted(batch.rows),
            topic=F.col("target_topic"),
            partition_no=F.col("target_partition"),
            record_key=utf8_bytes("message.key"),
            record_value=frames.frame(
                schema_id, protobuf.encode("message", KEYED), frames.LONG_INDEX
            ),
            schema_id=schema_id,
            event_name=F.col("message.text"),
        )
        target_log.append(batch.id, output_records, SOURCE_ORDER)
        return {quarantine: decoding.get_quarantined_records(batch.rows)}

    consume(
        subscribe(spark, data_dir, [topic], pace, source),
        process_batch,
        output_path,
        pace,
        decode=decode_and_route,
    )
    routed_records = target_log.records.read().select(
        *source_position(),
        F.lit("routed").alias("status"),
        F.col("topic").alias("target_topic"),
        F.col("partition_no").alias("target_partition"),
        F.col("log_offset").alias("target_offset"),
        F.col("record_key").cast("string").alias("new_key"),
        "event_name",
        "event_ts",
        "schema_id",
    )
    failure_status = first_matching_status(
        "undecodable", unrouted=F.col("status") == "unrouted"
    )
    failed_records = quarantine.read().select(
        *EVENT_POSITION_KEY, failure_status.alias("status")
    )
    return routed_records.unionByName(failed_records, allowMissingColumns=True)


def republish_with_event_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = IN_ARRIVAL_ORDER,
) -> DataFrame:
    """Copy all topics to a log that assigns its own timestamps, preserving the original event time in a header.

    An existing header time takes precedence over the record timestamp, so it is preserved across any number of hops.
    """
    output_path = resolve_output_folder(spark, output_dir)
    target_log = TopicLog(output_path)

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        output_records = prepare_record_copies(
            batch.rows.withColumn(
                "carried_ts", headers.extract_event_time(F.col("headers"))
            ),
            event_ts=F.current_timestamp(),
            headers=headers.set_event_time_header(
                F.col("headers"), F.coalesce("carried_ts", "event_ts")
            ),
            time_source=first_matching_status(
                "none", header=F.isnotnull("carried_ts"), record=F.isnotnull("event_ts")
            ),
        )
        target_log.append(batch.id, output_records, SOURCE_ORDER)
        return {}

    consume(
        stream_table(spark, data_dir, "topic_log", pace),
        process_batch,
        output_path,
        pace,
    )
    return (
        target_log.records.read()
        .withColumn(
            "header_text",
            headers.last_header_value(F.col("headers"), headers.EVENT_TIME_HEADER).cast(
                "string"
            ),
        )
        .select(
            "topic",
            *source_position(),
            F.col("log_offset").alias("target_offset"),
            F.timestamp_micros(F.col("header_text").cast("bigint")).alias(
                "original_ts"
            ),
            "time_source",
            "header_text",
            headers.header_count("headers").alias("header_count"),
        )
    )


def relay_secured_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subscription: Sequence[str] = ("^.*",),
    source: Broker | None = None,
    target: Broker | None = None,
    ordered_by: str = "key",
    pace: Pace = IN_OFFSET_ORDER,
) -> DataFrame:
    """Relay topics to a broker over SASL or mutual TLS, committing once all replicas have acknowledged the records.

    Without a ``source``, the stored log is read. Without a ``target``, this is a dry run that writes the
    rows it would send to ``outgoing``. Each record is delivered at least once, to the same partition,
    with its event time in a header. ``ordered_by`` sets the scope of the ordering guarantee: 'key',
    'partition', or 'nothing'. Returns the ``relayed`` table, which contains each record's position and size.
    """
    source_stream = subscribe(spark, data_dir, subscription, pace, source)
    return relay(
        source_stream,
        target,
        resolve_output_folder(spark, output_dir),
        pace,
        ordered_by,
    )
