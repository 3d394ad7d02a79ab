"""Producer that auto-registers its schemas before publishing."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import partitioners
from logloom.jobs.produce._outbox import (
    DEFAULT_PARTITIONS,
    SEND_ORDER,
    read_messages,
    value_hex,
)
from logloom.messages import PERSON_RECORD_NAME
from logloom.model import AVRO, PROTOBUF
from logloom.operators import derived_schemas, documents
from logloom.operators.derived_schemas import DerivedSchema
from logloom.paths import SharedPath
from logloom.plans.workspace import resolve_output_folder
from logloom.sinks.catalogue import Catalogue
from logloom.sinks.topic_log import TopicLog
from logloom.sources.broker import Broker
from logloom.sources.pace import DRAIN, IN_OFFSET_ORDER
from logloom.sources.tables import SCHEMAS, read_table, stream_table
from logloom.streaming.document_sink import DocumentSink, DocumentWriter
from logloom.streaming.relay import relay


class PublishTarget(NamedTuple):
    """Maps an outbox struct ``column`` to its destination ``topic``, schema format and record name."""

    column: str
    topic: str
    schema_format: str
    record_name: str


DEFAULT_PUBLISH_TARGETS = (
    PublishTarget("person", "people-proto", PROTOBUF, PERSON_RECORD_NAME),
    PublishTarget("contact", "contacts-avro", AVRO, "book.Contact"),
    PublishTarget("address", "addresses-avro", AVRO, "book.Address"),
    PublishTarget("profile", "profiles-avro", AVRO, "club.Profile"),
)


def register_and_produce_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    publish_targets: Sequence[PublishTarget] = DEFAULT_PUBLISH_TARGETS,
    catalogue_dir: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    target: Broker | None = None,
    forward: DocumentWriter | None = None,
) -> DataFrame:
    """Derive a schema from each outbox struct, register it under ``<topic>-value`` if needed, and publish with it.

    The merged catalogue is written before any records, so readers never see an unknown schema ID. The log is relayed
    to ``target``, if given, then decoded with that catalogue into documents that are written to ``read_back`` and
    passed to ``forward``. Later runs that use this output folder, as output or as ``catalogue_dir``, do not register
    the schemas again. Reruns with the same output folder also skip messages that are already in the log.
    """
    output_path, publish_targets = resolve_output_folder(spark, output_dir), [
        PublishTarget(*spec) for spec in publish_targets
    ]
    messages = read_messages(
        spark, data_dir, *(spec.column for spec in publish_targets)
    )
    schemas = [
        DerivedSchema(
            f"{topic}-value",
            schema_format,
            record_name,
            messages.schema[column].dataType,
        )
        for column, topic, schema_format, record_name in publish_targets
    ]
    catalogue = Catalogue(
        output_path, read_table(spark, catalogue_dir or data_dir, "schema_versions")
    )
    registrations = derived_schemas.register_schemas(catalogue.known, schemas)
    registrations_df = spark.createDataFrame(
        registrations, f"{SCHEMAS['schema_versions']}, outcome STRING"
    )
    catalogue.add(registrations_df.where(F.col("outcome") == "created"))

    record_structs = (
        F.struct(
            F.lit(spec.topic).alias("topic"),
            F.lit(registration.outcome).alias("outcome"),
            F.lit(registration.version_no).alias("version_no"),
            F.lit(registration.schema_id).cast("bigint").alias("schema_id"),
            F.when(
                F.isnotnull(spec.column),
                schema.framed(spec.column, registration.schema_id),
            ).alias("record_value"),
        )
        for spec, schema, registration in zip(publish_targets, schemas, registrations)
    )
    partition_no = partitioners.uniform_partition(partitions, "message_id").alias(
        "partition_no"
    )
    records = messages.select(
        *SEND_ORDER, partition_no, F.inline(F.array(*record_structs))
    ).where(F.isnotnull("record_value"))
    log = TopicLog(output_path)
    if log.records.has(0):
        records = records.join(log.records.read(), ["message_id", "topic"], "left_anti")
    log.publish(records, SEND_ORDER)

    if target is not None:
        relay(
            stream_table(spark, str(output_path), "topic_log", IN_OFFSET_ORDER),
            target,
            output_path / "sent",
            IN_OFFSET_ORDER,
        )
    _read_back(output_path, publish_targets, forward)
    return log.records.read().select(
        "message_id", "topic", "outcome", "version_no", "schema_id", value_hex()
    )


def _read_back(
    output_path: SharedPath,
    publish_targets: Sequence[PublishTarget],
    forward: DocumentWriter | None,
) -> None:
    format_by_topic = F.create_map(
        *(
            F.lit(item)
            for spec in publish_targets
            for item in (spec.topic, spec.schema_format)
        )
    )

    def convert_to_documents(records: DataFrame) -> DataFrame:
        topic = F.col("topic")
        sink_records = records.withColumns(
            {
                "value_format": F.try_element_at(format_by_topic, topic),
                "collection_name": topic,
            }
        )
        return documents.to_documents(
            sink_records,
            read_table(output_path.spark, str(output_path), "schema_versions"),
            (PROTOBUF, AVRO),
        )

    log = stream_table(output_path.spark, str(output_path), "topic_log")
    DocumentSink(output_path / "read_back", forward).run(
        log, convert_to_documents, DRAIN
    )
