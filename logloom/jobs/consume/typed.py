"""Consumers that decode Protobuf records into typed rows and route all other records to ``quarantine``."""

import re
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.protobuf import MessageType
from logloom.messages import ADDRESS, ADDRESS_RECORD_NAME, PERSON, PERSON_RECORD_NAME
from logloom.model import EVENT_POSITION_KEY, OK, POSITION_KEY
from logloom.operators import decoding
from logloom.paths import SharedPath
from logloom.plans.workspace import resolve_output_folder
from logloom.sinks.tables import BatchTable
from logloom.sources.pace import DRAIN, Pace
from logloom.sources.subscription import Source, subscribe
from logloom.sources.tables import read_table
from logloom.streaming.batches import MicroBatch, BatchOutputs
from logloom.streaming.consumer import consume

DEFAULT_RECEIVERS = {PERSON_RECORD_NAME: PERSON, ADDRESS_RECORD_NAME: ADDRESS}

# Maps a record name to the message type used to decode its records, or to None to reject them.
MessageFactory = Callable[[str], MessageType | None]

# Called with a record name, a batch of its messages, and the batch ID.
MessageHandler = Callable[[str, DataFrame, int], None]


def consume_person_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "people-legacy",
    strict: bool = False,
    source: Source | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Decode manually framed person records into ``persons``, skipping the seven-byte header without validating it.

    With ``strict``, an undecodable record fails the job before any of its batch is written.
    """
    output = resolve_output_folder(spark, output_dir)
    persons_table = BatchTable(output / "persons")
    quarantine_table = BatchTable(output / "quarantine")

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        if strict:
            decoding.raise_on_undecodable(batch.rows)
        return {
            persons_table: decoding.accepted(batch.rows).select(
                *POSITION_KEY, "message.*"
            ),
            quarantine_table: decoding.get_quarantined_records(batch.rows),
        }

    stream_df = subscribe(spark, data_dir, [topic], pace, source)
    consume(
        stream_df,
        process_batch,
        output,
        pace,
        decode=lambda records: decoding.decode_after_fixed_header(records, PERSON),
    )
    return _build_person_report(persons_table, quarantine_table)


def consume_with_schema_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "people-proto",
    source: Source | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Write person records to ``persons`` if their frame references a schema version of subject ``<topic>-value``."""
    output = resolve_output_folder(spark, output_dir)
    persons_table = BatchTable(output / "persons")
    quarantine_table = BatchTable(output / "quarantine")

    def decode(records: DataFrame) -> DataFrame:
        schema_versions = read_table(spark, data_dir, "schema_versions")
        return decoding.decode_for_subject(
            records, PERSON, schema_versions, f"{topic}-value"
        )

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        return {
            persons_table: decoding.accepted(batch.rows).select(
                *POSITION_KEY, "version_no", "message.*"
            ),
            quarantine_table: decoding.get_quarantined_records(batch.rows),
        }

    consume(
        subscribe(spark, data_dir, [topic], pace, source),
        process_batch,
        output,
        pace,
        decode=decode,
    )
    return _build_person_report(persons_table, quarantine_table, "version_no")


def consume_multi_type_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "mixed-proto",
    receivers: Mapping[str, MessageType] = DEFAULT_RECEIVERS,
    source: Source | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Split a multi-type topic into one table per allowed record name, under ``messages``.

    The result contains each record's status and record name, plus the leading person and address fields.
    """
    output = resolve_output_folder(spark, output_dir)
    tables = {name: _get_message_table(output, name) for name in receivers}
    quarantine_table = BatchTable(output / "quarantine")

    def decode(records: DataFrame) -> DataFrame:
        named_records = decoding.with_record_name(
            records, read_table(spark, data_dir, "schema_versions")
        )
        return decoding.decode_by_record_name(named_records, receivers)

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        messages = {
            table: decoding.select_messages_of_type(batch.rows, name)
            for name, table in tables.items()
        }
        return {
            **messages,
            quarantine_table: decoding.get_quarantined_records(
                batch.rows, "record_name"
            ),
        }

    consume(
        subscribe(spark, data_dir, [topic], pace, source),
        process_batch,
        output,
        pace,
        decode=decode,
    )

    summary_schema = {
        "name": "string",
        "age": "float",
        "street": "string",
        "city": "string",
    }

    def select_summary(df: DataFrame) -> DataFrame:
        missing_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in summary_schema.items()
            if (name, dtype) not in df.dtypes
        }
        return df.withColumns(missing_cols).select(
            *EVENT_POSITION_KEY, "status", "record_name", *summary_schema
        )

    message_dfs = (
        table.read().withColumns({"status": F.lit(OK), "record_name": F.lit(name)})
        for name, table in tables.items()
    )
    return reduce(
        DataFrame.union,
        map(select_summary, message_dfs),
        select_summary(quarantine_table.read()),
    )


def consume_with_custom_handler(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "mixed-proto",
    factory: MessageFactory = DEFAULT_RECEIVERS.get,
    handler: MessageHandler | None = None,
    source: Source | None = None,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Decode a framed topic with caller-supplied types, and commit each batch only after the handler succeeds.

    ``factory`` is called for each distinct record name in a batch. ``handler`` receives that type's messages
    as a DataFrame of positions and fields; by default it appends them to a table per type. If it raises,
    the batch stays uncommitted and the next run retries it with the same batch ID, which lets a handler
    make its side effects idempotent. The result lists the committed records with their status.
    """
    output = resolve_output_folder(spark, output_dir)
    handled_table = BatchTable(output / "handled")
    quarantine_table = BatchTable(output / "quarantine")
    handler = handler or (
        lambda name, messages, batch_id: _get_message_table(output, name).write(
            batch_id, messages
        )
    )

    def resolve_record_names(records: DataFrame) -> DataFrame:
        return decoding.with_record_name(
            records, read_table(spark, data_dir, "schema_versions")
        )

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        # Safe to collect: the number of names is bounded by the schemas in the catalog, regardless of batch size.
        record_names = sorted(
            row.record_name
            for row in batch.rows.select("record_name").dropna().distinct().collect()
        )
        message_types = {
            name: message_type
            for name in record_names
            if (message_type := factory(name)) is not None
        }
        decoded_df = batch.cache(
            decoding.decode_by_record_name(batch.rows, message_types)
        )
        for name in message_types:
            handler(name, decoding.select_messages_of_type(decoded_df, name), batch.id)
        return {
            handled_table: decoding.accepted(decoded_df).select(
                *POSITION_KEY, "status", "record_name"
            ),
            quarantine_table: decoding.get_quarantined_records(
                decoded_df, "record_name"
            ),
        }

    consume(
        subscribe(spark, data_dir, [topic], pace, source),
        process_batch,
        output,
        pace,
        decode=resolve_record_names,
    )
    return handled_table.read().unionByName(
        quarantine_table.read().select(*POSITION_KEY, "status", "record_name")
    )


def _get_message_table(output: SharedPath, record_name: str) -> BatchTable:
    if not re.fullmatch(r"[A-Za-z][\w.]*", record_name):
        raise ValueError(f"record name {record_name!r} cannot name a table")
    return BatchTable(output / "messages" / record_name)


def _build_person_report(
    persons_table: BatchTable, quarantine_table: BatchTable, *extra_cols: str
) -> DataFrame:
    persons_df = persons_table.read().withColumns(
        {"status": F.lit(OK), "mytest_text": F.coalesce("mytest.text", F.lit(""))}
    )
    return persons_df.unionByName(
        quarantine_table.read(), allowMissingColumns=True
    ).select(
        *EVENT_POSITION_KEY,
        "status",
        *extra_cols,
        "name",
        "age",
        "address",
        "code_postal",
        "firstname",
        "mytest_text",
    )
