"""Derive schemas from Spark structs and register them in the catalogue."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.functions import avro, frames, protobuf
from logloom.functions.protobuf import MessageType
from logloom.model import AVRO, FIELD_LIST_TYPE, PROTOBUF


@dataclass(frozen=True)
class DerivedSchema:
    """A Protobuf or Avro schema derived from a struct, with fields numbered in order from 1."""

    subject: str
    schema_format: str
    record_name: str
    struct: StructType

    def __post_init__(self):
        if self.schema_format not in (PROTOBUF, AVRO):
            raise ValueError(
                f"no schema can be derived in the format {self.schema_format!r}"
            )

    def field_list(self) -> list[dict]:
        if self.schema_format == AVRO:
            fields = avro.derive_fields(self.struct)
        else:
            fields = [
                (name, _format_field_type(field_type))
                for _, name, field_type in protobuf.derive_message_type(self.struct)
            ]
        return [
            dict(field_no=i, field_name=name, field_type=field_type)
            for i, (name, field_type) in enumerate(fields, 1)
        ]

    def text(self) -> str:
        package, _, name = self.record_name.rpartition(".")
        if self.schema_format == AVRO:
            fields = [
                {"name": field_name, "type": field_type}
                for field_name, field_type in avro.derive_fields(self.struct)
            ]
            return json.dumps(
                {"type": "record", "namespace": package, "name": name, "fields": fields}
            )
        header_lines = [
            'syntax = "proto3";',
            *([f"package {package};"] if package else []),
        ]
        return "\n".join(
            [
                *header_lines,
                *_render_message_lines(name, protobuf.derive_message_type(self.struct)),
                "",
            ]
        )

    def framed(self, column: str, schema_id: int) -> Column:
        """Serialize the struct in ``column`` as a framed record value."""
        schema_id_col = F.lit(schema_id).cast("bigint")
        if self.schema_format == AVRO:
            return frames.frame(
                schema_id_col, avro.encode(column, avro.derive_fields(self.struct))
            )
        return frames.frame(
            schema_id_col,
            protobuf.encode(column, protobuf.derive_message_type(self.struct)),
            frames.SHORT_INDEX,
        )


def register_schemas(
    catalogue: DataFrame, schemas: Sequence[DerivedSchema]
) -> list[Row]:
    """Return each schema's catalogue row in order, with ``outcome`` 'existing' if its subject has it, else 'created'.

    Schemas match on format, record name and fields, ignoring schema text. A new version reuses the lowest id of a
    matching schema, or gets the next available id. The catalogue is read in one aggregation and is not modified.
    """
    if len({schema.subject for schema in schemas}) < len(schemas):
        raise ValueError("each schema needs a subject of its own")
    max_id, *matches = catalogue.agg(
        F.max("schema_id"), *map(_catalogue_match_aggregates, schemas)
    ).first()
    registrations, new_ids = [], {}
    for schema, (existing, max_version, shared_id) in zip(schemas, matches):
        if existing is None and shared_id is None:
            shared_id = new_ids.setdefault(
                schema.text(), (max_id or 0) + len(new_ids) + 1
            )
        version_no, schema_id = existing or ((max_version or 0) + 1, shared_id)
        registrations.append(
            Row(
                subject=schema.subject,
                version_no=version_no,
                schema_id=schema_id,
                schema_format=schema.schema_format,
                record_name=schema.record_name,
                schema_text=schema.text(),
                field_list=schema.field_list(),
                outcome="existing" if existing else "created",
            )
        )
    return registrations


def _catalogue_match_aggregates(schema: DerivedSchema) -> Column:
    in_subject = F.col("subject") == schema.subject
    is_match = (
        (F.col("schema_format") == schema.schema_format)
        & (F.col("record_name") == schema.record_name)
        & (
            F.col("field_list")
            == F.from_json(F.lit(json.dumps(schema.field_list())), FIELD_LIST_TYPE)
        )
    )
    return F.struct(
        F.min(F.when(in_subject & is_match, F.struct("version_no", "schema_id"))),
        F.max(F.when(in_subject, F.col("version_no"))),
        F.min(F.when(is_match, F.col("schema_id"))),
    )


def _format_field_type(field_type: str | MessageType) -> str:
    if isinstance(field_type, str):
        return field_type
    return (
        "message<"
        + ",".join(
            f"{number}:{name}:{_format_field_type(inner)}"
            for number, name, inner in field_type
        )
        + ">"
    )


def _render_message_lines(name: str, fields: MessageType) -> Iterator[str]:
    yield f"message {name} {{"
    for number, field_name, field_type in fields:
        if not isinstance(field_type, str):
            nested_fields, field_type = field_type, f"{field_name.title()}Type"
            yield from (
                f"  {line}" for line in _render_message_lines(field_type, nested_fields)
            )
        yield f"  {field_type} {field_name} = {number};"
    yield "}"
