"""Expected results for each job: its reference SQL if it has one, otherwise a row-by-row Python reference model.

A model takes the input dataset and the job's output rows. It returns the expected rows, limited to the
deterministic columns, and asserts invariants on the non-deterministic or implementation-defined columns.
"""

import hashlib
import json
import math
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

from logloom.jobs.index import result_sql
from tests.support import wire
from tests.support.data import assert_same_rows, collect_rows
from tests.support.schema_texts import UPLOADS

MODELS = {}
RESULT_COLUMNS = dict(
    re.findall("(.+): (.+)", Path(__file__).with_name("result_columns.txt").read_text())
)

ARRIVAL_SORT_KEY = itemgetter("arrival_ts", "partition_no", "log_offset")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
LONG_FORM_MESSAGE_INDEX = b"\x02\x00"
PERSON_COLUMNS = ("name", "age", "address", "code_postal", "firstname")
FIELDS_BY_RECORD_NAME = {
    "folk.v1.Person": wire.PERSON,
    "place.v1.Address": wire.ADDRESS,
}
STRUCTS = [("person", "folk.v1.Person"), ("address", "place.v1.Address")]


def collect_and_verify_rows(job_name, data, result_df):
    """Collect and return a job's rows, verifying the schema and comparing them with its reference SQL or model."""
    assert (
        ", ".join(f"{column} {dtype.upper()}" for column, dtype in result_df.dtypes)
        == RESULT_COLUMNS[job_name]
    )
    rows = collect_rows(result_df)
    if job_name in MODELS:
        expected = list(MODELS[job_name](data, rows))
        assert_same_rows(
            [only(row, *expected[0]) for row in rows] if expected else rows, expected
        )
    else:
        assert_same_rows(rows, data.sql(result_sql()[job_name]))
    return rows


def model(function):
    MODELS[function.__name__] = function
    return function


def only(row, *columns):
    return {column: row and row[column] for column in columns}


def to_hex(data):
    return None if data is None else data.hex().upper()


def position(record):
    return only(record, "partition_no", "log_offset")


def doc_id(record):
    return "{topic}-{partition_no}-{log_offset}".format(**record)


def first_failed_check(default="ok", **checks):
    return next((name for name, failed in checks.items() if failed), default)


def next_number(counter, key):
    counter[key] += 1
    return counter[key] - 1


def records(data, *topics):
    deduplicated = {
        doc_id(row): row
        for row in data["topic_log"]
        if not topics or row["topic"] in topics
    }
    return sorted(deduplicated.values(), key=ARRIVAL_SORT_KEY)


def messages(data, required_column="message_id"):
    return sorted(
        (row for row in data["outbox"] if row[required_column] is not None),
        key=itemgetter("created_ts", "message_id"),
    )


def get_version_fields(version):
    return [
        tuple(only(field, "field_no", "field_name", "field_type").values())
        for field in version["field_list"]
    ]


def versions(data, subject):
    return sorted(
        (row for row in data["schema_versions"] if row["subject"] == subject),
        key=itemgetter("version_no"),
    )


def schemas(data):
    ranked = sorted(
        data["schema_versions"],
        key=lambda row: (row["subject"].encode(), row["version_no"]),
        reverse=True,
    )
    return {row["schema_id"]: row for row in ranked}


def with_latest_schema_header(data, subject, payload_column):
    """Yield each message with a non-null payload and the latest schema's five-byte header, if a schema exists."""
    for version in versions(data, subject)[-1:]:
        header = wire.frame(version["schema_id"], b"")
        for message in messages(data, payload_column):
            yield message, header


def assert_dense_offsets(rows, rises_with=None, within=lambda row: None):
    partitions = defaultdict(list)
    for row in sorted(rows, key=itemgetter("log_offset")):
        partitions[row["partition_no"]].append(row)
    assert set(partitions) <= {0, 1, 2, 3}
    for partition in partitions.values():
        assert [row["log_offset"] for row in partition] == list(range(len(partition)))
        groups = defaultdict(list)
        for row in partition if rises_with else []:
            groups[within(row)].append(rises_with(row))
        assert all(group == sorted(group) for group in groups.values())


def assert_one_partition_per_key(rows):
    key_partition_pairs = {
        (row["record_key"], row["partition_no"]) for row in rows if row["record_key"]
    }
    assert len(key_partition_pairs) == len(dict(key_partition_pairs))


@model
def produce_person_records(data, rows):
    send_order = {
        message["message_id"]: index for index, message in enumerate(messages(data))
    }
    assert_dense_offsets(rows, rises_with=lambda row: send_order[row["message_id"]])
    assert_one_partition_per_key(rows)
    for message, header in with_latest_schema_header(data, "people-legacy", "person"):
        value = (
            header
            + LONG_FORM_MESSAGE_INDEX
            + wire.encode_protobuf(message["person"], wire.PERSON)
        )
        yield dict(
            message_id=message["message_id"],
            record_key=message["message_key"],
            value_hex=to_hex(value),
        )


@model
def produce_with_reserved_partition(data, rows):
    offsets = Counter()
    for message, header in with_latest_schema_header(data, "notes-framed", "note"):
        key = message["message_key"]
        partition = (
            0
            if key == "hub"
            else wire.to_signed(wire.fnv1a((key or "").encode()), 32) % 3 or 1
        )
        yield dict(
            message_id=message["message_id"],
            record_key=key,
            partition_no=partition,
            log_offset=next_number(offsets, partition),
            value_hex=to_hex(
                header
                + LONG_FORM_MESSAGE_INDEX
                + wire.encode_protobuf({"text": message["note"]}, wire.NOTE)
            ),
        )


@model
def produce_to_explicit_partition(data, rows):
    offsets = Counter()
    for message, header in with_latest_schema_header(data, "site-input", "note"):
        partition = message["wanted_partition"] or 0
        payload = wire.encode_protobuf(
            {"key": message["message_key"], "text": message["note"]}, wire.KEYED
        )
        yield dict(
            message_id=message["message_id"],
            status="delivered" if 0 <= partition <= 3 else "unknown_partition",
            partition_no=partition,
            log_offset=next_number(offsets, partition) if 0 <= partition <= 3 else None,
            record_key=message["message_key"],
            value_hex=to_hex(header + LONG_FORM_MESSAGE_INDEX + payload),
        )


@model
def produce_sequenced_records(data, rows):
    assert_dense_offsets(
        rows, rises_with=itemgetter("seq_no"), within=itemgetter("producer_id")
    )
    seq_counters = Counter()
    for message, header in with_latest_schema_header(data, "ledger-seq", "note"):
        seq_no = next_number(seq_counters, message["producer_id"])
        payload = wire.encode_protobuf(
            {"name": message["note"], "seq": seq_no}, wire.ENTRY
        )
        yield dict(
            only(message, "message_id", "producer_id"),
            seq_no=seq_no,
            record_key=f"writer-{message['producer_id']}",
            value_hex=to_hex(header + LONG_FORM_MESSAGE_INDEX + payload),
        )


@model
def produce_multi_type_protobuf(data, rows):
    offsets = Counter()
    latest_ids = {
        subject: version["schema_id"]
        for subject in FIELDS_BY_RECORD_NAME
        for version in versions(data, subject)
    }
    for message in messages(data):
        for column, subject in STRUCTS:
            if message[column] is not None and subject in latest_ids:
                payload = wire.encode_protobuf(
                    message[column], FIELDS_BY_RECORD_NAME[subject]
                )
                yield dict(
                    message_id=message["message_id"],
                    subject=subject,
                    schema_id=latest_ids[subject],
                    value_hex=to_hex(wire.frame(latest_ids[subject], payload, b"\x00")),
                    log_offset=next_number(offsets, 0),
                )


@model
def produce_unframed_protobuf(data, rows):
    for column, subject in STRUCTS:
        for message in messages(data, column):
            value = wire.encode_protobuf(
                message[column], FIELDS_BY_RECORD_NAME[subject]
            )
            yield dict(
                message_id=message["message_id"],
                message_type=column.title(),
                value_hex=to_hex(value),
                value_bytes=len(value),
            )


@model
def produce_avro_records(data, rows):
    for column, fields, topic, subject in [
        ("contact", wire.CONTACT, "contacts-avro", "contacts-avro-value"),
        ("contact", wire.CONTACT, "mixed-avro", "book.Contact-value"),
        ("address", wire.ADDRESS, "mixed-avro", "book.Address-value"),
    ]:
        writer_fields = [field[1:] for field in fields]
        matching_ids = [
            v["schema_id"]
            for v in versions(data, subject)
            if [field[1:] for field in get_version_fields(v)] == writer_fields
        ]
        for message in messages(data, column) if matching_ids else []:
            value = wire.frame(
                matching_ids[0], wire.encode_avro(message[column], fields)
            )
            target = dict(subject=subject, topic=topic, schema_id=matching_ids[0])
            yield dict(
                target, message_id=message["message_id"], value_hex=to_hex(value)
            )


@model
def produce_json_schema_records(data, rows):
    defaults = {"name": "", "favorite_number": 0, "favorite_color": ""}
    for row in rows:
        assert list(json.loads(row["payload_text"]).items()) == list(
            only(row, *defaults).items()
        )
    for message, header in with_latest_schema_header(
        data, "profiles-json-value", "profile"
    ):
        profile = {
            name: message["profile"][name] or default
            for name, default in defaults.items()
        }
        yield dict(
            profile,
            message_id=message["message_id"],
            frame_hex=to_hex(header),
            header_count=len(message["headers"] or []),
        )


@model
def produce_json_records(data, rows):
    for row in rows:
        age = row["age"] if row["topic"] == "contacts-json" else str(row["age"])
        assert list(json.loads(row["value_text"]).items()) == [
            ("name", row["name"]),
            ("age", age),
        ]
    seq_counters = Counter()
    for message in messages(data, "contact"):
        key = f"key-{next_number(seq_counters, message['producer_id']) + 1}"
        contact = message["contact"]
        for topic in ("contacts-json", "contacts-text"):
            yield dict(
                message_id=message["message_id"],
                topic=topic,
                record_key=key,
                name=contact["name"] or "",
                age=contact["age"] or 0,
            )


@model
def produce_word_records(data, rows):
    assert_dense_offsets(
        rows, rises_with=itemgetter("word_no"), within=itemgetter("message_id")
    )
    for message in messages(data, "note"):
        for word_no, word in enumerate(
            filter(None, re.split("[ \t\r\n]", message["note"]))
        ):
            yield dict(
                message_id=message["message_id"], word_no=word_no, value_text=word
            )


@model
def ingest_request_bodies(data, rows):
    assert_dense_offsets(rows)
    for page in data["pages"]:
        body = (page["html"] or "").encode()
        yield dict(
            page_id=page["page_id"],
            value_bytes=len(body),
            value_sha256=hashlib.sha256(body).hexdigest(),
        )


def decode_after_fixed_header(record, fields):
    value = record["record_value"]
    return wire.decode_protobuf(value[7:], fields) if len(value or b"") >= 7 else None


def person_columns(person, absent_text=""):
    text = person and (person["mytest"]["text"] if person["mytest"] else absent_text)
    return dict(only(person, *PERSON_COLUMNS), mytest_text=text)


@model
def consume_person_records(data, rows):
    for record in records(data, "people-legacy"):
        value = record["record_value"]
        person = decode_after_fixed_header(record, wire.PERSON)
        status = first_failed_check(
            no_value=value is None,
            bad_frame=len(value or b"") < 7,
            bad_payload=person is None,
        )
        yield dict(position(record), status=status, **person_columns(person))


@model
def consume_with_schema_check(data, rows):
    version_no_by_id = {
        version["schema_id"]: version["version_no"]
        for version in reversed(versions(data, "people-proto-value"))
    }
    for record in records(data, "people-proto"):
        schema_id, payload = wire.unframe(record["record_value"], has_index=True)
        person = (
            wire.decode_protobuf(payload, wire.PERSON)
            if schema_id in version_no_by_id
            else None
        )
        status = first_failed_check(
            no_value=record["record_value"] is None,
            bad_frame=payload is None,
            unknown_schema=schema_id not in version_no_by_id,
            bad_payload=person is None,
        )
        yield dict(
            position(record),
            status=status,
            version_no=person and version_no_by_id[schema_id],
            **person_columns(person),
        )


@model
def consume_multi_type_topic(data, rows):
    schemas_by_id = schemas(data)
    for record in records(data, "mixed-proto"):
        schema_id, payload = wire.unframe(record["record_value"], has_index=True)
        name = schemas_by_id.get(schema_id, {}).get("record_name")
        message = (
            wire.decode_protobuf(payload, FIELDS_BY_RECORD_NAME[name])
            if name in FIELDS_BY_RECORD_NAME
            else None
        )
        status = first_failed_check(
            no_value=record["record_value"] is None,
            bad_frame=payload is None,
            unknown_schema=schema_id not in schemas_by_id,
            no_receiver=name not in FIELDS_BY_RECORD_NAME,
            bad_payload=message is None,
        )
        output_fields = {
            field: (message or {}).get(field)
            for field in ("name", "age", "street", "city")
        }
        yield dict(position(record), status=status, record_name=name, **output_fields)


@model
def consume_with_custom_handler(data, rows):
    for row in consume_multi_type_topic(data, rows):
        yield dict(
            only(row, "partition_no", "log_offset", "status", "record_name"),
            topic="mixed-proto",
        )


@model
def consume_in_sequence_order(data, rows):
    epoch_counts = Counter()
    next_seq = Counter()
    buffer = {}
    for record in records(data, "ledger-seq"):
        key = record["record_key"]
        entry = decode_after_fixed_header(record, wire.ENTRY)
        if key is None or entry is None or entry["seq"] < 0:
            continue
        epoch_counts[key] += entry["seq"] == 0
        key_epoch = key, max(epoch_counts[key], 1)
        buffer.setdefault((key_epoch, entry["seq"]), dict(record, name=entry["name"]))
        while (key_epoch, next_seq[key_epoch]) in buffer:
            released_record = buffer[key_epoch, next_seq[key_epoch]]
            yield dict(
                key_hex=to_hex(key),
                epoch=key_epoch[1],
                seq_no=next_number(next_seq, key_epoch),
                name=released_record["name"],
                released_ts=record["arrival_ts"],
                trace_line="{topic}[{partition_no}]@{log_offset}".format(
                    **released_record
                ),
            )


def simulate_wall_clock_buffer(source_records, get_partition_values):
    events, release_counters = [], Counter()
    for record in source_records:
        message = decode_after_fixed_header(record, wire.KEYED)
        event_ts = record["event_ts"]
        if message and message["key"] and message["text"] and event_ts:
            deadline_ts = event_ts + timedelta(seconds=5)
            event = dict(
                position(record),
                event_key=message["key"],
                event_name=message["text"],
                event_ts=event_ts,
            )
            arrival_ts = record["arrival_ts"]
            event.update(
                get_partition_values(record),
                released_ts=max(deadline_ts, arrival_ts),
                is_late=arrival_ts > deadline_ts,
            )
            events.append((event, tuple(get_partition_values(record).values())))
    for event, partition_key in sorted(
        events, key=lambda pair: (pair[0]["released_ts"], pair[0]["event_ts"])
    ):
        yield dict(event, release_no=next_number(release_counters, partition_key) + 1)


def get_routes_by_key(data):
    return {
        row["route_key"].encode(): only(row, "target_topic", "target_partition")
        for row in data["key_routes"]
    }


@model
def consume_in_event_time_order(data, rows):
    return simulate_wall_clock_buffer(
        records(data, "site-keyed"), lambda record: only(record, "partition_no")
    )


@model
def route_and_reorder_stream(data, rows):
    routes = get_routes_by_key(data)
    routed_records = [
        record
        for record in records(data, "site-input")
        if record["record_key"] in routes
    ]
    return simulate_wall_clock_buffer(
        routed_records, lambda record: routes[record["record_key"]]
    )


@model
def repartition_stream_by_key(data, rows):
    routes = get_routes_by_key(data)
    offsets = Counter()
    schema_id = [
        0,
        *(version["schema_id"] for version in versions(data, "site-keyed")),
    ][-1]
    null_columns = dict.fromkeys(
        "target_topic target_partition target_offset new_key event_name event_ts schema_id".split()
    )
    for record in records(data, "site-input"):
        message = decode_after_fixed_header(record, wire.KEYED)
        target = routes.get(record["record_key"])
        row = dict(
            position(record),
            status=first_failed_check(
                "routed", undecodable=not message, unrouted=not target
            ),
            **null_columns,
        )
        if message and target:
            row.update(
                target,
                target_offset=next_number(offsets, tuple(target.values())),
                schema_id=schema_id,
            )
            row.update(
                new_key=message["key"],
                event_name=message["text"],
                event_ts=record["event_ts"],
            )
        yield row


@model
def relay_secured_topic(data, rows):
    header_counts = {
        doc_id(row): row["header_count"]
        for row in data.sql(result_sql()["republish_with_event_time"])
    }
    for record in records(data):
        key = record["record_key"]
        value = record["record_value"]
        yield dict(
            position(record),
            topic=record["topic"],
            key_bytes=None if key is None else len(key),
            value_bytes=None if value is None else len(value),
            header_count=header_counts[doc_id(record)],
        )


def contact_documents(documents, rows):
    documents = {
        document_id: document
        for document_id, document in documents
        if isinstance(document, dict)
    }
    stored = {
        row["doc_id"]: wire.parse_json_object(row["document"].encode()) for row in rows
    }
    assert json.dumps(stored, sort_keys=True, default=repr) == json.dumps(
        documents, sort_keys=True, default=repr
    )
    for document_id, document in documents.items():
        name = wire.json_string(document.get("name"))
        age = wire.json_integer(document.get("age"))
        yield dict(doc_id=document_id, member_count=len(document), name=name, age=age)


@model
def sink_json_documents(data, rows):
    source_records = records(data, "contacts-json")
    return contact_documents(
        (
            (doc_id(record), wire.parse_json_object(record["record_value"]))
            for record in source_records
        ),
        rows,
    )


@model
def sink_unwrapped_envelopes(data, rows):
    source_records = records(data, "contacts-wrapped")
    envelopes = (
        (record, wire.parse_json_object(record["record_value"]) or {})
        for record in source_records
    )
    return contact_documents(
        ((doc_id(record), envelope.get("payload")) for record, envelope in envelopes),
        rows,
    )


@model
def sink_string_documents(data, rows):
    for record in records(data, "contacts-text"):
        value = record["record_value"]
        text, document = wire.decode_utf8(value), wire.parse_json_object(value)
        status = first_failed_check(
            "stored",
            no_value=value is None,
            bad_text=text is None,
            not_document=document is None,
        )
        name, age = (
            wire.json_string((document or {}).get(member)) for member in ("name", "age")
        )
        yield dict(
            doc_id=doc_id(record),
            status=status,
            value_text=text,
            name=name,
            age_text=age,
        )


def decode_framed_documents(data, value_format, *topics):
    """Yield (record, schema, decoded message) for each record that can be decoded using the schema ID in its header."""
    decoders = {"AVRO": wire.decode_avro, "PROTOBUF": wire.decode_protobuf}
    decode = decoders.get(
        value_format, lambda payload, _: wire.parse_json_object(payload)
    )
    schemas_by_id = schemas(data)
    for record in records(data, *topics):
        schema_id, payload = wire.unframe(
            record["record_value"], has_index=value_format == "PROTOBUF"
        )
        schema = schemas_by_id.get(schema_id)
        if schema and schema["schema_format"] == value_format:
            message = decode(payload, get_version_fields(schema))
            if message is not None:
                yield record, schema, message


@model
def sink_avro_documents(data, rows):
    for record, schema, message in decode_framed_documents(
        data, "AVRO", "contacts-avro", "mixed-avro"
    ):
        for field_pos, (name, value) in enumerate(message.items(), 1):
            yield dict(
                doc_id=doc_id(record),
                field_pos=field_pos,
                record_name=schema["record_name"],
                field_name=name,
                text_value=value if isinstance(value, str) else None,
                int_value=value if isinstance(value, int) else None,
            )


@model
def sink_protobuf_documents(data, rows):
    for record, schema, message in decode_framed_documents(
        data, "PROTOBUF", "people-proto", "mixed-proto"
    ):
        for name, field_value in message.items():
            scalars = {} if field_value is None else {name: field_value}
            if isinstance(field_value, dict):
                scalars = {
                    f"{name}.{nested_name}": value
                    for nested_name, value in field_value.items()
                }
            for path, value in scalars.items():
                yield dict(
                    doc_id=doc_id(record),
                    field_path=path,
                    record_name=schema["record_name"],
                    text_value=value if isinstance(value, str) else None,
                    int_value=int(value) if isinstance(value, int) else None,
                    float_value=value if isinstance(value, float) else None,
                )


@model
def sink_configured_topics(data, rows):
    for topic_config in data["topic_settings"]:
        if topic_config["collection_name"] is None:
            continue
        values, stored = [
            record["record_value"] for record in records(data, topic_config["topic"])
        ], 0
        if topic_config["value_format"] in ("JSON", "STRING"):
            stored = sum(wire.parse_json_object(value) is not None for value in values)
        elif topic_config["value_format"] in ("PROTOBUF", "AVRO", "JSON_SCHEMA"):
            stored = len(
                list(
                    decode_framed_documents(
                        data, topic_config["value_format"], topic_config["topic"]
                    )
                )
            )
        counts = dict(records=len(values), stored=stored, tombstones=values.count(None))
        rejected = len(values) - stored - values.count(None)
        yield dict(
            only(topic_config, "topic", "collection_name"), **counts, rejected=rejected
        )


@model
def register_compatible_schemas(data, rows):
    versions_by_subject = defaultdict(list)
    for version in sorted(data["schema_versions"], key=itemgetter("version_no")):
        versions_by_subject[version["subject"]].append(version)
    for request in sorted(
        data["schema_requests"], key=itemgetter("requested_ts", "request_id")
    ):
        subject_versions, version_no = versions_by_subject[request["subject"]], None
        matching_versions = [
            version["version_no"]
            for version in subject_versions
            if version["schema_text"] == request["schema_text"]
        ]
        if (
            not request["subject"]
            or not request["schema_text"]
            or request["field_list"] is None
        ):
            outcome = "invalid"
        elif matching_versions:
            outcome = "existing"
            version_no = matching_versions[0]
        elif subject_versions and not set(
            get_version_fields(subject_versions[-1])
        ) <= set(get_version_fields(request)):
            outcome = "rejected"
        else:
            outcome = "created"
            version_no = (
                subject_versions[-1]["version_no"] + 1 if subject_versions else 1
            )
            subject_versions.append(dict(request, version_no=version_no))
        yield dict(
            only(request, "request_id", "subject"),
            outcome=outcome,
            version_no=version_no,
        )


@model
def upgrade_avro_records(data, rows):
    subject_versions = versions(data, "contacts-avro-value")
    if not subject_versions or any(
        field_type not in ("string", "long")
        for _, _, field_type in get_version_fields(subject_versions[-1])
    ):
        return
    schemas_by_id = {
        version["schema_id"]: version for version in reversed(subject_versions)
    }
    target_fields = get_version_fields(subject_versions[-1])
    for record in records(data, "contacts-avro"):
        schema_id, payload = wire.unframe(record["record_value"], has_index=False)
        message = (
            wire.decode_avro(payload, get_version_fields(schemas_by_id[schema_id]))
            if schema_id in schemas_by_id
            else None
        )
        if message is not None:
            source_fields = {
                field[1:] for field in get_version_fields(schemas_by_id[schema_id])
            }
            retained_values = {
                name: message[name]
                for _, name, field_type in target_fields
                if (name, field_type) in source_fields
            }
            yield dict(
                position(record),
                from_version=schemas_by_id[schema_id]["version_no"],
                filled_fields=len(target_fields) - len(retained_values),
                value_hex=to_hex(
                    wire.frame(
                        subject_versions[-1]["schema_id"],
                        wire.encode_avro(retained_values, target_fields),
                    )
                ),
            )


@model
def transcode_json_to_avro(data, rows):
    v1_schema_ids = [
        version["schema_id"]
        for version in versions(data, "contacts-avro-value")
        if version["version_no"] == 1
    ]
    for record in records(data, "contacts-json") if v1_schema_ids else []:
        contact = wire.parse_json_object(record["record_value"])
        name = wire.json_string((contact or {}).get("name"))
        age = wire.json_integer((contact or {}).get("age"))
        status = first_failed_check(
            no_value=record["record_value"] is None,
            bad_payload=contact is None,
            wrong_shape=None in (name, age),
        )
        value = (
            wire.frame(v1_schema_ids[0], wire.encode_avro(contact, wire.CONTACT))
            if status == "ok"
            else None
        )
        yield dict(position(record), status=status, value_hex=to_hex(value))


@model
def decode_sensor_readings(data, rows):
    for record in records(data, "sensor-readings"):
        reading = wire.decode_protobuf(
            wire.unframe(record["record_value"], has_index=True)[1], wire.READING
        )
        if reading:
            nanos = reading["date_time"]
            yield dict(
                position(record),
                has_device=reading["device"] is not None,
                **reading["device"] or {"device_id": "", "enabled": False},
                date_time=nanos,
                reading_ts=(
                    EPOCH + timedelta(microseconds=nanos // 1000) if nanos else None
                ),
                reading=reading["reading"],
            )


@model
def decode_unframed_protobuf(data, rows):
    for record in records(data, "people-raw"):
        value = record["record_value"]
        person = wire.decode_protobuf(value, wire.PERSON)
        is_framed = wire.unframe(value, has_index=True)[0] is not None
        status = first_failed_check(
            no_value=value is None, framed=is_framed, bad_payload=person is None
        )
        yield dict(
            position(record), status=status, **person_columns(person, absent_text=None)
        )


@model
def validate_json_schema_records(data, rows):
    fields_by_schema_id = {
        key: get_version_fields(row)
        for key, row in schemas(data).items()
        if row["schema_format"] == "JSON_SCHEMA"
    }
    readers = {"string": wire.json_string, "integer": wire.json_integer}
    for record in records(data, "profiles-json"):
        schema_id, payload = wire.unframe(record["record_value"], has_index=False)
        document, fields = wire.parse_json_object(payload), fields_by_schema_id.get(
            schema_id
        )
        missing_count = type_error_count = extra_count = None
        if document is not None and fields is not None:
            missing_count = sum(name not in document for _, name, _ in fields)
            typed_values = [
                readers[field_type](document[name])
                for _, name, field_type in fields
                if name in document and field_type in readers
            ]
            type_error_count = typed_values.count(None)
            extra_count = len(set(document) - {name for _, name, _ in fields})
        status = first_failed_check(
            no_value=record["record_value"] is None,
            bad_frame=payload is None,
            unknown_schema=fields is None,
            bad_payload=document is None,
            invalid=missing_count or type_error_count,
        )
        yield dict(
            position(record),
            status=status,
            missing_fields=missing_count,
            wrong_types=type_error_count,
            extra_fields=extra_count,
        )


@model
def spread_records_evenly(data, rows):
    target_partitions = {doc_id(row): row["target_partition"] for row in rows}
    counts_by_group = defaultdict(Counter)
    for record in records(data):
        for group in (record["topic"], (record["topic"], record["record_key"])):
            counts_by_group[group][target_partitions[doc_id(record)]] += 1
        yield dict(position(record), topic=record["topic"])
    for counts in counts_by_group.values():
        assert set(counts) <= {0, 1, 2}
        assert all(
            abs(counts[partition] - counts.total() / 3) <= 4 * math.sqrt(counts.total())
            for partition in range(3)
        )


@model
def assign_missing_keys(data, rows):
    assigned_keys = {row["message_id"]: row["record_key"] for row in rows}
    key_counts = Counter(row["record_key"] for row in rows)
    for message in messages(data):
        key = message["message_key"] or assigned_keys[message["message_id"]]
        if not message["message_key"]:
            assert (
                re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", key)
                and key_counts[key] == 1
            )
        yield dict(
            message_id=message["message_id"],
            is_new=not message["message_key"],
            record_key=key,
        )


@model
def hot_keys_approx(data, rows):
    topic_keys = [
        (row["topic"], to_hex(row["record_key"]))
        for row in data["topic_log"]
        if row["record_key"] is not None
    ]
    totals = Counter(topic for topic, _ in topic_keys)
    estimates = {(r["topic"], r["key_hex"]): r["est_rows"] for r in rows}
    for (topic, key), count in Counter(topic_keys).items():
        if count >= 0.02 * totals[topic] or (
            count >= 0.01 * totals[topic] and (topic, key) in estimates
        ):
            assert abs(estimates[topic, key] - count) <= 0.01 * totals[topic]
            yield dict(topic=topic, key_hex=key)


@model
def distinct_keys_approx(data, rows):
    keys_by_group = defaultdict(set)
    estimates = {
        (r["topic"], r["level_name"], r["partition_no"]): r["est_keys"] for r in rows
    }
    for row in data["topic_log"]:
        for level in (("partition", row["partition_no"]), ("topic", -1)):
            keys_by_group[(row["topic"], *level)] |= {row["record_key"]} - {None}
    for group, distinct_keys in keys_by_group.items():
        assert abs(estimates[group] - len(distinct_keys)) <= (
            max(2, 0.05 * len(distinct_keys)) if distinct_keys else 0
        )
        yield dict(zip(("topic", "level_name", "partition_no"), group))


@model
def arrival_delay_quantiles(data, rows):
    delays_by_partition = defaultdict(dict)
    for event in data["stream_events"]:
        if event["event_key"] and event["event_name"] and event["event_ts"]:
            delay = (event["arrival_ts"] - event["event_ts"]) // timedelta(
                microseconds=1
            )
            delays_by_partition[event["partition_no"]][event["log_offset"]] = delay
    for row in rows:
        delays = list(delays_by_partition[row["partition_no"]].values())
        assert row["p50_us"] <= row["p95_us"] <= row["p99_us"]
        for quantile, estimate in [
            (0.5, row["p50_us"]),
            (0.95, row["p95_us"]),
            (0.99, row["p99_us"]),
        ]:
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays)
                <= (quantile + 0.002) * len(delays) + 1
            )
            assert (
                sum(delay <= estimate for delay in delays)
                >= (quantile - 0.002) * len(delays) - 1
            )
    return [
        dict(partition_no=partition, events=len(delays))
        for partition, delays in delays_by_partition.items()
    ]


@model
def assign_keys_from_pool(data, rows):
    key_counts = Counter(row["record_key"] for row in rows)
    for key, weight in {
        "device-1": 0.4,
        "device-2": 0.2,
        "device-3": 0.2,
        "device-4": 0.2,
    }.items():
        assert abs(key_counts.pop(key, 0) - weight * len(rows)) <= 2 * math.sqrt(
            len(rows)
        )
    assert not key_counts
    assert all(
        row["partition_no"] == zlib.crc32(row["record_key"].encode()) % 4
        for row in rows
    )
    return [only(message, "message_id") for message in messages(data)]


def parse_schema_text(schema_format, text):
    """Parse a schema definition into its record name and fields. Assumes one Protobuf declaration per line."""
    if schema_format == "PROTOBUF":
        _, package_line, message_line, *lines, closing_line = [
            line.strip() for line in text.strip().splitlines() if line.strip()
        ]
        if closing_line != "}":
            raise ValueError("cut short")
        nested_types, fields = {}, []
        for line in lines:
            line_fields = [
                (field_no, name, field_type)
                for field_type, name, field_no in re.findall(
                    r"(\w+) (\w+) = (\d+);", line
                )
            ]
            if line.startswith("message"):
                nested_types[line.split()[1]] = (
                    "message<" + ",".join(map(":".join, line_fields)) + ">"
                )
            else:
                fields += [
                    (int(field_no), name, nested_types.get(field_type, field_type))
                    for field_no, name, field_type in line_fields
                ]
        return (
            f"{package_line.split()[1].rstrip(';')}.{message_line.split()[1]}",
            fields,
        )
    schema = json.loads(text)
    if schema_format == "AVRO":
        fields = [
            (field_no, field["name"], field["type"] or "any")
            for field_no, field in enumerate(schema["fields"], 1)
        ]
        return f"{schema['namespace']}.{schema['name']}", fields
    properties = {"JSON_SCHEMA": schema}[schema_format]["properties"]
    return schema["title"], [
        (field_no, name, properties[name]["type"])
        for field_no, name in enumerate(properties, 1)
    ]


@model
def extract_schema_fields(data, rows):
    for request in data["schema_requests"]:
        try:
            name, fields = parse_schema_text(
                request["schema_format"], request["schema_text"] or ""
            )
        except (ValueError, KeyError):
            yield dict(
                request_id=request["request_id"],
                status="unreadable",
                record_name=None,
                fields=None,
            )
            continue
        yield compare_with_declared_schema(request, name, fields)


def compare_with_declared_schema(request, name, fields):
    matches = request["field_list"] is not None and (name, fields) == (
        request["record_name"],
        get_version_fields(request),
    )
    return dict(
        request_id=request["request_id"],
        status="matches" if matches else "differs",
        record_name=name,
        fields=" ".join(":".join(map(str, field)) for field in fields),
    )


@model
def check_uploaded_schemas(data, rows):
    """Use hand-written expected results where available; otherwise only check that Protobuf field names are in the text."""
    expected_by_schema = {
        (schema_format, text): expected for schema_format, text, expected in UPLOADS
    }
    rows_by_request_id = {row["request_id"]: row for row in rows}
    for request in data["schema_uploads"]:
        row, schema = rows_by_request_id[request["request_id"]], (
            request["schema_format"],
            request["schema_text"],
        )
        if schema not in expected_by_schema:
            field_names = (
                re.findall(r"\d+:(\w+):", row["fields"] or "", re.ASCII)
                if schema[0] == "PROTOBUF"
                else []
            )
            assert all(name in schema[1] for name in field_names)
            yield row
        elif expected_by_schema[schema] is None:
            yield dict(
                request_id=request["request_id"],
                status="unreadable",
                record_name=None,
                fields=None,
            )
        else:
            yield compare_with_declared_schema(request, *expected_by_schema[schema])


@model
def infer_json_topic_schemas(data, rows):
    type_labels = {
        type(None): "nulls",
        bool: "booleans",
        Decimal: "other_numbers",
        str: "strings",
        list: "arrays",
    }

    def iter_member_types(document, prefix=""):
        for name, value in document.items():
            path = f"{prefix}/{name.replace('~', '~0').replace('/', '~1')}"
            if isinstance(value, dict):
                yield from [(path, "objects"), *iter_member_types(value, path)]
            else:
                yield path, type_labels.get(
                    type(value),
                    "other_numbers" if wire.json_integer(value) is None else "integers",
                )

    for topic in (
        row["topic"]
        for row in data["topic_settings"]
        if row["value_format"] in ("JSON", "STRING")
    ):
        parsed = (
            wire.parse_json_object(record["record_value"])
            for record in records(data, topic)
        )
        valid_documents, type_counts_by_path = [
            document for document in parsed if document is not None
        ], defaultdict(Counter)
        for path, label in (
            member
            for document in valid_documents
            for member in iter_member_types(document)
        ):
            type_counts_by_path[path][label] += 1
        for path, type_counts in type_counts_by_path.items():
            observed_types = sorted(
                label.removeprefix("other_")[:-1]
                for label in type_counts
                if label != "nulls"
            ) or ["null"]
            yield dict(
                {
                    label: type_counts[label]
                    for label in (*type_labels.values(), "integers", "objects")
                },
                topic=topic,
                member_path=path,
                present=type_counts.total(),
                inferred_type=(
                    observed_types[-1]
                    if len(observed_types) == 1
                    or observed_types == ["integer", "number"]
                    else "mixed"
                ),
                is_required=type_counts.total() - type_counts["nulls"]
                == len(valid_documents),
            )


@model
def register_and_produce_records(data, rows):
    registry = data["schema_versions"]
    max_schema_id = max((version["schema_id"] for version in registry), default=0)
    profile_fields = [
        (1, "name", "string"),
        (2, "favorite_number", "long"),
        (3, "favorite_color", "string"),
    ]
    for column, topic, *schema in [
        ("person", "people-proto", "PROTOBUF", "folk.v1.Person", wire.PERSON),
        ("contact", "contacts-avro", "AVRO", "book.Contact", wire.CONTACT),
        ("address", "addresses-avro", "AVRO", "book.Address", wire.ADDRESS),
        ("profile", "profiles-avro", "AVRO", "club.Profile", profile_fields),
    ]:
        matching_versions = [
            v
            for v in registry
            if [v["schema_format"], v["record_name"], get_version_fields(v)] == schema
        ]
        subject_versions = versions(data, f"{topic}-value")
        registration = next(
            (
                dict(only(v, "version_no", "schema_id"), outcome="existing")
                for v in subject_versions
                if v in matching_versions
            ),
            None,
        )
        if registration is None:
            max_schema_id += not matching_versions
            schema_id = min(
                (version["schema_id"] for version in matching_versions),
                default=max_schema_id,
            )
            registration = dict(
                version_no=(
                    subject_versions[-1]["version_no"] + 1 if subject_versions else 1
                ),
                schema_id=schema_id,
                outcome="created",
            )
        encode, message_index = (
            (wire.encode_avro, b"")
            if schema[0] == "AVRO"
            else (wire.encode_protobuf, b"\x00")
        )
        for message in messages(data, column):
            value = wire.frame(
                registration["schema_id"],
                encode(message[column], schema[2]),
                message_index,
            )
            yield dict(
                registration,
                message_id=message["message_id"],
                topic=topic,
                value_hex=to_hex(value),
            )
