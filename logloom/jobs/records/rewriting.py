"""Jobs that rewrite stored records: format conversion, schema migration and deduplication."""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions import avro, frames, json_objects
from logloom.functions.binary import utf8_text
from logloom.functions.expressions import first_matching_status
from logloom.model import (
    AVRO,
    EVENT_POSITION_KEY,
    FIELD_LIST_TYPE,
    OK,
    PARTITION_KEY,
    POSITION_KEY,
)
from logloom.operators import decoding
from logloom.operators.catalogue import (
    find_version,
    get_subject_schemas,
    with_schema_id,
)
from logloom.paths import SharedPath
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import resolve_output_folder, stage, staging_scope
from logloom.sinks.tables import BatchTable, SnapshotTable
from logloom.sinks.topic_log import TopicLog, prepare_record_copies, source_position
from logloom.sources.tables import read_records, read_table, deduplicate_by_position

_CONTACT_FIELDS = (("name", "string"), ("age", "long"))


def transcode_json_to_avro(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "contacts-json",
    target_topic: str = "contacts-avro",
) -> DataFrame:
    """Convert schemaless JSON contacts to Avro using version 1 of ``<target_topic>-value``, which is (name, age).

    A contact must have a string name and an integer age. Values are not coerced, and other members are dropped.
    Returns the status of every record and the encoded value of each valid one.
    """
    output = _RewriteOutput(resolve_output_folder(spark, output_dir))
    version = find_version(
        read_table(spark, data_dir, "schema_versions"),
        f"{target_topic}-value",
        version_no=1,
    )
    members = F.col("members")
    name = F.col("name")
    age = F.col("age")
    status = first_matching_status(
        no_value=F.isnull("record_value"),
        bad_payload=F.isnull(members),
        wrong_shape=F.isnull(name) | F.isnull(age),
    )
    new_value = frames.frame(
        F.col("schema_id"), avro.encode("struct(name, age)", _CONTACT_FIELDS)
    )
    converted = (
        with_schema_id(output.unhandled(data_dir, topic), version)
        .withColumn("members", json_objects.members(utf8_text("record_value")))
        .withColumn("name", json_objects.string_member(members, "name"))
        .withColumn("age", json_objects.integer_member(members, "age"))
        .withColumns({"status": status, "new_value": new_value})
        .drop("members", "name", "age")
    )
    published, quarantined = output.store(converted, target_topic)
    return published.select(
        *source_position(),
        F.lit(OK).alias("status"),
        F.hex("record_value").alias("value_hex"),
    ).unionByName(
        quarantined.select(*EVENT_POSITION_KEY, "status"), allowMissingColumns=True
    )


def upgrade_avro_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "contacts-avro",
) -> DataFrame:
    """Migrate every record of an Avro topic to the latest schema of ``<topic>-value``.

    Fields are matched by name and type, and missing fields default to '' or 0. Nothing is
    written unless the target schema exists and has only string and long fields.
    """
    subject = f"{topic}-value"
    output = _RewriteOutput(resolve_output_folder(spark, output_dir))
    catalogue = read_table(spark, data_dir, "schema_versions")
    target_version = find_version(catalogue, subject)
    fields = (
        target_version.asDict(recursive=True)["field_list"] if target_version else []
    )
    if not all(field and field["field_type"] in avro.FIELD_TYPES for field in fields):
        target_version, fields = None, []
    versions = get_subject_schemas(
        catalogue, subject, "version_no", "field_list"
    ).select(
        "schema_id",
        F.col("version_no").alias("from_version"),
        F.when(avro.is_decodable(F.col("field_list")), F.col("field_list")).alias(
            "field_list"
        ),
    )
    decoded = (
        lookup_join(
            decoding.with_frame(output.unhandled(data_dir, topic), AVRO),
            versions,
            ["schema_id"],
            "left",
        )
        .withColumn("decoded", avro.decode(F.col("payload"), F.col("field_list")))
        .withColumn(
            "resolved",
            avro.resolve_record(
                F.col("decoded"),
                F.from_json(F.lit(json.dumps(fields)), FIELD_LIST_TYPE),
            ),
        )
    )
    status = decoding.decoding_status(
        unknown_schema=F.isnull("from_version"), bad_payload=F.isnull("decoded")
    )
    payload = avro.encode_resolved(
        "resolved", [field["field_type"] for field in fields]
    )
    converted = (
        with_schema_id(decoded, target_version)
        .withColumns(
            {
                "status": status,
                "filled_fields": F.size(F.filter("resolved", F.isnull)),
                "new_value": frames.frame(F.col("schema_id"), payload),
            }
        )
        .drop("payload", "field_list", "decoded", "resolved")
    )
    published, _ = output.store(converted, topic, "from_version", "filled_fields")
    return published.select(
        *source_position(),
        "from_version",
        "filled_fields",
        F.hex("record_value").alias("value_hex"),
    )


def dedup_producer_retries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate producer retries within each partition, writing the first occurrence to the ``records`` table.

    Duplicates have the same event time and a byte-identical key and value. A record without an event time
    cannot be distinguished from a legitimate repeat, so it is never treated as a duplicate.
    """
    # Shuffle once on a short hash to co-locate retries and redeliveries. Full digests are computed after the shuffle.
    shuffle_keys = (*PARTITION_KEY, "event_ts", "own_offset", "short_hash")
    dedup_window = Window.partitionBy(
        *shuffle_keys, F.sha2("record_key", 256), F.sha2("record_value", 256)
    )
    running_window = dedup_window.orderBy("log_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log = (
        read_table(spark, data_dir, "topic_log")
        .withColumn("own_offset", F.when(F.isnull("event_ts"), F.col("log_offset")))
        .withColumn("short_hash", F.hash("record_key", "record_value"))
    )
    deduplicated = (
        deduplicate_by_position(log.repartition(*shuffle_keys))
        .withColumns(
            {
                "copy_no": F.count("*").over(running_window),
                "last_offset": F.max("log_offset").over(full_window),
                "copies": F.count("*").over(full_window),
            }
        )
        .where(F.col("copy_no") == 1)
        .drop("own_offset", "short_hash", "copy_no")
    )
    stored = SnapshotTable(
        resolve_output_folder(spark, output_dir) / "records"
    ).replace(deduplicated)
    return stored.select(*POSITION_KEY, "last_offset", "copies")


class _RewriteOutput:
    """The output log and ``quarantine`` table of a conversion. Each run appends only records not yet in either."""

    def __init__(self, output: SharedPath):
        self._spark = output.spark
        self._log = TopicLog(output)
        self._quarantine = BatchTable(output / "quarantine")

    def unhandled(self, data_dir: str, topic: str) -> DataFrame:
        records = read_records(self._spark, data_dir, topic)
        if self._log.records.has(0):
            published = self._log.records.read().select(*source_position())
            records = records.join(published, list(EVENT_POSITION_KEY), "left_anti")
        if self._quarantine.has(0):
            records = records.join(
                self._quarantine.read(), list(EVENT_POSITION_KEY), "left_anti"
            )
        return records

    def store(
        self, converted: DataFrame, topic: str, *provenance_columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Publish accepted records with their ``new_value`` in offset order, and quarantine the rest."""
        with staging_scope():
            converted = stage(converted)
            overrides = {"topic": F.lit(topic), "record_value": F.col("new_value")}
            self._log.publish(
                prepare_record_copies(
                    decoding.accepted(converted), *provenance_columns, **overrides
                ),
                ["source_offset"],
            )
            self._quarantine.write(
                self._quarantine.next_batch_id(),
                decoding.get_quarantined_records(converted),
            )
        return self._log.records.read(), self._quarantine.read()
