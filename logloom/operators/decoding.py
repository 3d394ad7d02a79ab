"""Decode record values into typed messages.

Every decoder keeps all input rows and adds a ``status``: 'ok', or the first check that the record
failed. Use ``accepted`` and ``get_quarantined_records`` to split the result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import frames, protobuf
from logloom.functions.expressions import first_matching_status
from logloom.functions.positions import format_position
from logloom.functions.protobuf import MessageType
from logloom.model import OK, POSITION_KEY, PROTOBUF, RECORD_CONTENT_COLUMNS
from logloom.operators.catalogue import get_schemas_by_id, get_subject_schemas
from logloom.plans.lookup import lookup_join


class UndecodableRecordError(ValueError):
    """Raised when a strict consumer cannot decode a record."""


def with_frame(records: DataFrame, value_format: Column | str) -> DataFrame:
    """Add schema_id and payload. Both are null unless the value has a valid frame for its format."""
    value = F.col("record_value")
    header_size = frames.header_bytes(value, has_index=F.lit(value_format) == PROTOBUF)
    return records.withColumns(
        {
            "schema_id": F.when(
                F.isnotnull(header_size), frames.extract_schema_id(value)
            ),
            "payload": frames.extract_payload(value, header_size),
        }
    )


def decoding_status(**extra_checks: Column) -> Column:
    """Build the status for rows with a ``payload`` column: no_value, bad_frame, the extra checks in order, or ok."""
    return first_matching_status(
        no_value=F.isnull("record_value"), bad_frame=F.isnull("payload"), **extra_checks
    )


def with_checks(decoded: DataFrame, **checks: Column) -> DataFrame:
    """Apply additional checks to records that are still ok. Each keyword is the status set when its condition holds."""
    status = F.col("status")
    return decoded.withColumn(
        "status",
        F.when(status != OK, status).otherwise(first_matching_status(**checks)),
    )


def decode_after_fixed_header(
    records: DataFrame, message_type: MessageType
) -> DataFrame:
    """Decode ``message`` after skipping an unvalidated seven-byte header. Use for topics with incorrect schema ids."""
    return (
        records.withColumn(
            "payload",
            frames.extract_payload(
                F.col("record_value"), F.lit(frames.FIXED_HEADER_BYTES)
            ),
        )
        .withColumn("message", protobuf.decode(F.col("payload"), message_type))
        .withColumn("status", decoding_status(bad_payload=F.isnull("message")))
        .drop("payload")
    )


def decode_for_subject(
    records: DataFrame, message_type: MessageType, catalogue: DataFrame, subject: str
) -> DataFrame:
    """Decode ``message`` for records whose schema id matches a version of ``subject``, and add that version_no."""
    versions = get_subject_schemas(catalogue, subject, "version_no")
    return (
        lookup_join(with_frame(records, PROTOBUF), versions, ["schema_id"], "left")
        .withColumn(
            "message",
            protobuf.decode(
                F.when(F.isnotnull("version_no"), F.col("payload")), message_type
            ),
        )
        .withColumn(
            "status",
            decoding_status(
                unknown_schema=F.isnull("version_no"), bad_payload=F.isnull("message")
            ),
        )
        .drop("payload")
    )


def decode_unframed(records: DataFrame, message_type: MessageType) -> DataFrame:
    """Decode unframed values into ``message``. Unexpectedly framed values get the status 'framed'."""
    value = F.col("record_value")
    status = first_matching_status(
        no_value=F.isnull(value),
        framed=F.isnotnull(frames.header_bytes(value, has_index=F.lit(True))),
        bad_payload=F.isnull("message"),
    )
    return records.withColumn(
        "message", protobuf.decode(value, message_type)
    ).withColumn("status", status)


def with_record_name(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Parse Protobuf frames and look up record_name by schema id, as input for ``decode_by_record_name``."""
    record_names = get_schemas_by_id(catalogue, "record_name", "subject")
    return (
        lookup_join(with_frame(records, PROTOBUF), record_names, ["schema_id"], "left")
        .withColumn("status", decoding_status(unknown_schema=F.isnull("subject")))
        .drop("subject")
    )


def decode_by_record_name(
    records: DataFrame, message_types: Mapping[str, MessageType]
) -> DataFrame:
    """Decode each record using the ``message_types`` entry for its record_name, handling all types in one pass.

    Adds a ``messages`` struct with one field per record name, at most one of which is set.
    """
    name_col = F.col("record_name")
    messages = F.struct(
        *(
            protobuf.decode(
                F.when(name_col == record_name, F.col("payload")), message_type
            ).alias(record_name)
            for record_name, message_type in message_types.items()
        )
    )
    is_decoded = F.lit(False)
    for record_name in message_types:
        is_decoded |= F.isnotnull(F.col("messages")[record_name])
    return with_checks(
        records.withColumn("messages", messages).drop("payload"),
        no_receiver=F.isnull(name_col) | ~name_col.isin(list(message_types)),
        bad_payload=~is_decoded,
    )


def select_messages_of_type(decoded: DataFrame, record_name: str) -> DataFrame:
    """Select the position and fields of the messages with the given record name."""
    message = F.col("messages")[record_name]
    return (
        decoded.where(F.isnotnull(message))
        .withColumn("message", message)
        .select(*POSITION_KEY, "message.*")
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == OK)


def get_quarantined_records(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return records that failed a check, with their full content and status so they can be fixed and replayed."""
    return decoded.where(F.col("status") != OK).select(
        *POSITION_KEY, "arrival_ts", *RECORD_CONTENT_COLUMNS, "status", *extra_columns
    )


def raise_on_undecodable(decoded: DataFrame) -> None:
    """Raise for the undecodable record with the lowest position, if any. Tombstones are ignored."""
    undecodable = get_quarantined_records(decoded).where(F.isnotnull("record_value"))
    first = (
        undecodable.orderBy(*POSITION_KEY)
        .select(format_position().alias("position"), "status")
        .first()
    )
    if first is not None:
        raise UndecodableRecordError(f"cannot decode {first.position}: {first.status}")
