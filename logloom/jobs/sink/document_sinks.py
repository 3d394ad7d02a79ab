"""Document sink jobs. Each writes the tables of a ``DocumentSink`` and returns a view of the stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import json_objects
from logloom.functions.binary import utf8_text
from logloom.functions.positions import document_id
from logloom.model import AVRO, OK, PROTOBUF
from logloom.operators import documents
from logloom.plans.lookup import lookup_join, build_pushdown_filter
from logloom.plans.workspace import resolve_output_folder
from logloom.sources.pace import DRAIN, Pace
from logloom.sources.subscription import Source, subscribe
from logloom.sources.tables import read_table, stream_table
from logloom.streaming.document_sink import DocumentSink, DocumentWriter


def sink_json_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Sequence[str] = ("contacts-json",),
    collection: str = "contacts",
    source: Source | None = None,
    forward: DocumentWriter | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Store each JSON object from a schemaless topic as a document, preserving all members and their types."""
    sink = DocumentSink(resolve_output_folder(spark, output_dir), forward)
    sink.run(
        subscribe(spark, data_dir, topics, pace, source),
        documents.text_to_documents,
        pace,
        collection,
    )
    return _select_contact_fields(sink.documents.read())


def sink_unwrapped_envelopes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Sequence[str] = ("contacts-wrapped",),
    member: str = "payload",
    collection: str = "contacts",
    source: Source | None = None,
    forward: DocumentWriter | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Store the object inside each JSON envelope as a document. Envelopes without one produce no document."""

    def convert(records: DataFrame) -> DataFrame:
        return documents.unwrap_documents(documents.text_to_documents(records), member)

    sink = DocumentSink(resolve_output_folder(spark, output_dir), forward)
    sink.run(
        subscribe(spark, data_dir, topics, pace, source), convert, pace, collection
    )
    return _select_contact_fields(sink.documents.read())


def sink_string_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Sequence[str] = ("contacts-text",),
    collection: str = "contacts",
    source: Source | None = None,
    forward: DocumentWriter | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Store each plain-text record that parses as a JSON object as a document, without type coercion.

    A quoted age remains a string and keeps its leading zeros. Returns the status and text of every record.
    """
    sink = DocumentSink(resolve_output_folder(spark, output_dir), forward)
    sink.run(
        subscribe(spark, data_dir, topics, pace, source),
        documents.text_to_documents,
        pace,
        collection,
    )
    stored = _with_members(sink.documents.read()).select(
        "doc_id",
        F.lit("stored").alias("status"),
        F.col("document").alias("value_text"),
        json_objects.string_member(F.col("members"), "name").alias("name"),
        json_objects.string_member(F.col("members"), "age").alias("age_text"),
    )
    quarantined = sink.quarantine.read().select(
        document_id().alias("doc_id"),
        "status",
        utf8_text("record_value").alias("value_text"),
    )
    return stored.unionByName(quarantined, allowMissingColumns=True)


def sink_avro_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Sequence[str] = ("contacts-avro", "mixed-avro"),
    collection: str = "contacts",
    source: Source | None = None,
    forward: DocumentWriter | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Decode framed Avro records by their schema id, store them as documents and return their fields."""
    sink = DocumentSink(resolve_output_folder(spark, output_dir), forward)
    fields = _sink_framed_documents(
        subscribe(spark, data_dir, topics, pace, source),
        data_dir,
        sink,
        AVRO,
        collection,
        pace,
    )
    return fields.select(
        "doc_id",
        "field_pos",
        "record_name",
        F.col("field_path").alias("field_name"),
        "text_value",
        "int_value",
    )


def sink_protobuf_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Sequence[str] = ("people-proto", "mixed-proto"),
    collection: str = "people",
    source: Source | None = None,
    forward: DocumentWriter | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Decode framed Protobuf records by their schema id, store them as documents and return their fields."""
    sink = DocumentSink(resolve_output_folder(spark, output_dir), forward)
    fields = _sink_framed_documents(
        subscribe(spark, data_dir, topics, pace, source),
        data_dir,
        sink,
        PROTOBUF,
        collection,
        pace,
    )
    return fields.select(
        "doc_id", "field_path", "record_name", "text_value", "int_value", "float_value"
    )


def sink_configured_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forward: DocumentWriter | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Run every sink in ``topic_settings`` in a single pass, using each topic's converter and collection.

    ``forward`` receives each batch's documents before they are committed, to upsert them into an external store
    by ``doc_id``. Returns counts of stored records, tombstones and rejected records per configured topic.
    """
    sink_settings = (
        read_table(spark, data_dir, "topic_settings")
        .where(F.isnotnull("collection_name"))
        .select("topic", "value_format", "collection_name")
    )

    def convert(records: DataFrame) -> DataFrame:
        return documents.to_documents(
            lookup_join(records, sink_settings, ["topic"]),
            read_table(spark, data_dir, "schema_versions"),
        )

    sink = DocumentSink(resolve_output_folder(spark, output_dir), forward)
    log = stream_table(spark, data_dir, "topic_log", pace).where(
        build_pushdown_filter(sink_settings, "topic")
    )
    sink.run(log, convert, pace)

    status = F.col("status")
    counts = (
        sink.documents.read()
        .select("topic", F.lit(OK).alias("status"))
        .union(sink.quarantine.read().select("topic", "status"))
        .groupBy("topic")
        .agg(
            F.count("*").alias("records"),
            F.count_if(status == OK).alias("stored"),
            F.count_if(status == "no_value").alias("tombstones"),
            F.count_if(~status.isin(OK, "no_value")).alias("rejected"),
        )
    )
    return sink_settings.drop("value_format").join(counts, "topic", "left").fillna(0)


def _sink_framed_documents(
    log: DataFrame,
    data_dir: str,
    sink: DocumentSink,
    value_format: str,
    collection: str,
    pace: Pace,
) -> DataFrame:
    def convert(records: DataFrame) -> DataFrame:
        catalogue = read_table(log.sparkSession, data_dir, "schema_versions")
        records_with_format = records.withColumn("value_format", F.lit(value_format))
        return documents.to_documents(records_with_format, catalogue, [value_format])

    sink.run(log, convert, pace, collection)
    return documents.explode_document_fields(
        sink.documents.read(), read_table(log.sparkSession, data_dir, "schema_versions")
    )


def _with_members(docs: DataFrame) -> DataFrame:
    return docs.withColumn("members", json_objects.members(F.col("document")))


def _select_contact_fields(docs: DataFrame) -> DataFrame:
    members = F.col("members")
    return _with_members(docs).select(
        "doc_id",
        "document",
        F.size(json_objects.names(members)).alias("member_count"),
        json_objects.string_member(members, "name").alias("name"),
        json_objects.integer_member(members, "age").alias("age"),
    )
