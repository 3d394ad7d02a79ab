"""Small edge-case tables. All names, texts and corrupted values are synthetic test data."""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import wire
from tests.support.schema_texts import UPLOADS

START = datetime(2024, 3, 9, 23, 58, tzinfo=timezone.utc)
OLD_TIMES = [datetime(year, 12, 31, 23, 59, 59, 5, timezone.utc) for year in (1, 1969)]
FAR_FUTURE = datetime(9000, 1, 1, tzinfo=timezone.utc)

TEXTS = [
    *(None, "", " ", "plain", "Two  words\tand\r\nlines"),
    *('quote " slash \\ s', "ünï ☃ 𝄞", "\x00\x1f", "[x]", "y" * 200),
]
KEYS = [
    None,
    "",
    " ",
    "hub",
    "hub",
    "hub",
    "hub",
    "Hub",
    "hub ",
    "depot",
    "relay",
    "ключ",
    "k7",
]
LONGS = [None, 0, 1, -1, 63, 64, 127, 128, 2**31, 2**63 - 1, -(2**63)]
INTS = [None, 0, 1, -1, 300, 2**31 - 1, -(2**31)]
FLOATS = [
    None,
    0.0,
    1.0,
    -2.5,
    0.1,
    1e-45,
    3e38,
    float("inf"),
    float("-inf"),
    float("nan"),
]
PARTITIONS = [0, 0, 0, 1, 2]
FIRST_OFFSETS = {0: 0, 1: 60, 2: 5_000_000_000}

PROFILE = [
    (1, "name", "string"),
    (2, "favorite_number", "integer"),
    (3, "favorite_color", "string"),
]
LOOSE_PROFILE = [*PROFILE, (4, "tags", "array"), (5, None, "string")]
CONTACT_V3 = [(4, "visits", "long"), *wire.CONTACT, (3, "nickname", "string")]

# (subjects, version, schema id, format, record name, fields)
VERSIONS = [
    (
        "people-legacy people-proto-value folk.v1.Person",
        1,
        11,
        "PROTOBUF",
        "folk.v1.Person",
        wire.PERSON[:5],
    ),
    ("people-proto-value", 2, 11, "PROTOBUF", "folk.v1.Person", wire.PERSON[:5]),
    (
        "people-legacy people-proto-value folk.v1.Person",
        4,
        3_000_000_019,
        "PROTOBUF",
        "folk.v1.Person",
        wire.PERSON,
    ),
    ("place.v1.Address", 1, 12, "PROTOBUF", "place.v1.Address", wire.ADDRESS),
    ("sensor-readings-value", 1, 13, "PROTOBUF", "plant.v1.reading", wire.READING),
    ("notes-framed", 1, 2**32 + 14, "PROTOBUF", "note", wire.NOTE),
    ("site-input site-keyed", 1, 15, "PROTOBUF", "flow.", wire.KEYED),
    ("ledger-seq", 1, 16, "PROTOBUF", None, wire.ENTRY),
    (
        "twice-numbered",
        1,
        17,
        "PROTOBUF",
        "",
        [(1, "a", "string"), (1, "b", "string"), (None, "c", None)],
    ),
    (
        "twice-numbered",
        2,
        18,
        "PROTOBUF",
        ".élan",
        [(1, "b", "string"), (2, None, "bytes")],
    ),
    (
        "contacts-avro-value book.Contact-value",
        1,
        21,
        "AVRO",
        "book.Contact",
        wire.CONTACT,
    ),
    (
        "contacts-avro-value",
        2,
        22,
        "AVRO",
        "book.Contact",
        [(1, "name", "string"), (2, "age", "string")],
    ),
    (
        "contacts-avro-value",
        3,
        23,
        "AVRO",
        "book.Contact",
        [(1, "name", "string"), (2, "name", "long")],
    ),
    (
        "contacts-avro-value book.Contact-value",
        5,
        24,
        "AVRO",
        "book.Contact",
        CONTACT_V3,
    ),
    ("book.Address-value", 1, 25, "AVRO", "book.Address", wire.ADDRESS),
    ("no-fields", 1, 26, "AVRO", "book.Nothing", []),
    ("profiles-json-value", 1, 31, "JSON_SCHEMA", "club.Profile", LOOSE_PROFILE),
    ("profiles-json-value", 2, 32, "JSON_SCHEMA", "club.Profile", PROFILE),
]

REQUESTED_SUBJECTS = ["fresh"] * 6 + [
    "Fresh",
    "Fresh",
    "book.Address-value",
    "twice-numbered",
    "",
    None,
]

# topic: (format, subject strategy, collection, schema ids in use)
TOPICS = {
    "site-input": ("PROTOBUF", "topic", None, [15]),
    "site-keyed": ("PROTOBUF", None, None, [15]),
    "ledger-seq": ("PROTOBUF", "record", None, [16]),
    "people-legacy": ("PROTOBUF", "topic", None, [11, 3_000_000_019]),
    "people-proto": (
        "PROTOBUF",
        "topic_value",
        "people",
        [11, 3_000_000_019, 3_000_000_019, 12],
    ),
    "people-raw": ("RAW_PROTOBUF", None, "people", [3_000_000_019]),
    "mixed-proto": ("PROTOBUF", "record", "mixed", [3_000_000_019, 12, 12, 13, 16]),
    "sensor-readings": ("PROTOBUF", "topic_value", "", [13]),
    "contacts-avro": ("AVRO", "topic_value", "contacts", [21, 22, 24, 25]),
    "mixed-avro": ("AVRO", "record_value", "mixed", [21, 24, 25, 26]),
    "profiles-json": ("JSON_SCHEMA", "sideways", "a/b c", [31, 32, 32]),
    "contacts-json": ("JSON", None, "contacts", []),
    "contacts-text": ("STRING", None, "contacts", []),
    "contacts-wrapped": ("JSON", None, None, []),
}
TEXT_TOPICS = [
    "notes",
    "notes.audit.topic",
    "audit.east.Topic-2",
    "audit.TOPIC",
    "007",
    "",
    " ünï %41/=* ",
]

JSON_VALUES = [
    *('"007"', '""', "7", "-0", "7.0", "7e0", "null", "true"),
    *("[1]", '{"a":"s","a":2}', str(2**63), str(-(2**63))),
]
# Valid JSON that common parsers reject or parse with a loss of precision.
EXTREME_JSON = [
    '{"name":"long number","age":7,"n":%s}' % ("1" * 1_001),
    '{"name":"long name","age":8,"%s":null}' % ("n" * 60_000),
    '{"name":"deep arrays","age":9,"a":%s}' % ("[" * 1_001 + "]" * 1_001),
    '{"name":"fractions","a":12345678901234567.89,"b":{"tiny":1e-400,"~/":1e400}}',
]
JSON_WRAPPERS = {
    "contacts-json": b"%s",
    "contacts-text": b"%s",
    "contacts-wrapped": b'{"payload":%s}',
    "profiles-json": wire.frame(32, b"%s"),
}
BROKEN_JSON = [
    *(
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"end":0}]',
        "{'a':1}",
        '{"a":1,}',
        '{"a":01}',
    ),
    *(
        '{"a":NaN}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        "{a:1}",
        '{"a":1',
        '{"a":"',
        "\ufeff{}",
        '{"a":1}//',
    ),
    *(
        EXTREME_JSON[0] + "x",
        EXTREME_JSON[2][:-2] + "}",
        EXTREME_JSON[2].replace("[]", "[NaN]"),
    ),
]


def generate_edge_case_tables(seed=0, size=40):
    """Generate all input tables, keyed by name. Log and event rows are in arrival order, except for redeliveries."""
    generator = _EdgeCaseGenerator(seed)
    log = generator.topic_log(size)
    return {
        "topic_log": log,
        "stream_events": generator.stream_events(5 * size),
        "sequenced_events": generator.sequenced_events(5 * size),
        "outbox": [
            generator.message(message_id)
            for message_id in generator.sample(range(-5, 9 * size), 3 * size)
        ],
        "pages": [
            {"page_id": page_id, "html": generator.choice(TEXTS)}
            for page_id in range(size)
        ],
        "delivery_reports": [
            generator.report(report_id, log) for report_id in range(3 * size)
        ],
        "trace_lines": [
            generator.trace_line(line_id, log)
            for line_id in generator.sample(range(9 * size), 4 * size)
        ],
        "offset_commits": [
            generator.commit(commit_id, log)
            for commit_id in generator.sample(range(9 * size), size)
        ],
        "assignment_changes": [
            generator.assignment(change_id, log)
            for change_id in generator.sample(range(9 * size), size)
        ],
        "schema_versions": schema_versions(),
        "schema_requests": [
            generator.request(request_id) for request_id in range(3 * size)
        ],
        "schema_uploads": [
            make_schema_upload(request_id) for request_id in range(len(UPLOADS))
        ],
        "topic_settings": [
            {
                "topic": topic,
                "value_format": value_format,
                "subject_strategy": strategy,
                "collection_name": collection,
            }
            for topic, (value_format, strategy, collection, _) in {
                **TOPICS,
                "idle": ("JSON", None, "idle", []),
            }.items()
        ],
        "key_routes": [
            {"route_key": key, "target_topic": topic, "target_partition": partition}
            for key, topic, partition in [
                ("hub", "east", 0),
                ("", "east", 0),
                ("ключ", "west", 3),
                ("idle", "west", 1),
            ]
        ],
    }


def field_list(fields):
    return [
        dict(zip(("field_no", "field_name", "field_type"), field)) for field in fields
    ]


def schema_text(fields):
    avro_fields = [{"name": name, "type": field_type} for _, name, field_type in fields]
    return json.dumps(
        {"type": "record", "namespace": "book", "name": "Card", "fields": avro_fields}
    )


def make_schema_upload(request_id):
    schema_format, text, expected_schema = UPLOADS[request_id]
    name, fields = expected_schema or ("Guess", [])
    metadata = {
        "schema_format": schema_format,
        "record_name": name,
        "field_list": field_list(fields[request_id % 2 :]),
    }
    return {
        "request_id": request_id,
        "requested_ts": START,
        "schema_text": text,
        **metadata,
    }


def schema_versions():
    return [
        {
            "subject": subject,
            "version_no": version_no,
            "schema_id": schema_id,
            "schema_format": schema_format,
            "record_name": record_name,
            "schema_text": schema_text(fields),
            "field_list": field_list(fields),
        }
        for subjects, version_no, schema_id, schema_format, record_name, fields in VERSIONS
        for subject in subjects.split()
    ]


def at(seconds):
    return START + timedelta(seconds=seconds)


class _EdgeCaseGenerator(random.Random):
    def often(self, probability):
        return self.random() < probability

    def arrivals(self, count):
        """Generate offsets with gaps and arrival times with ties, using whole seconds so delays hit exact limits."""
        offsets = dict(FIRST_OFFSETS)
        elapsed_s = 0
        rows = []
        for _ in range(count):
            partition = self.choice(PARTITIONS)
            elapsed_s += self.choice([0, 0, 0, 1, 1, 2, 5, 30]) + (
                400 if self.often(0.02) else 0
            )
            arrival_ts = at(elapsed_s - self.choice([0, 0, 0, 0, 3]))
            rows.append(
                {
                    "partition_no": partition,
                    "log_offset": offsets[partition],
                    "arrival_ts": arrival_ts,
                }
            )
            offsets[partition] += self.choice([1] * 12 + [2, 70])
        return rows

    def redelivered(self, rows):
        """Sort rows by arrival and simulate redelivery by inserting duplicates at random later positions."""
        rows = sorted(
            rows,
            key=lambda row: (row["arrival_ts"], row["partition_no"], row["log_offset"]),
        )
        for _ in range(len(rows) // 8):
            index = self.randrange(len(rows))
            rows.insert(self.randint(index + 1, len(rows)), rows[index])
        return rows

    def event_time(self, arrival_ts):
        if self.often(0.08):
            return self.choice([None, None, *OLD_TIMES])
        return arrival_ts - timedelta(
            seconds=self.choice([0, 0, 1, 2, 4, 5, 5, 5.000001, 6, 11, 3600, -3])
        )

    def headers(self):
        keys = [None, "", "trace", "Trace", "event_ts_us", "event_ts_us"]
        values = [
            None,
            b"",
            b"\xff\x00",
            b"1710028800000001",
            b"007",
            b"12\n",
            b"-5",
            b"1" * 18,
            "٣".encode(),
        ]
        entries = [
            (
                {"header_key": self.choice(keys), "header_value": self.choice(values)}
                if self.often(0.9)
                else None
            )
            for _ in range(self.randrange(5))
        ]
        return entries if self.often(0.5) else None

    def values(self, fields):
        choices = {
            "string": TEXTS,
            "int32": INTS,
            "float": FLOATS,
            "double": FLOATS,
            "bool": [None, True, False],
        }
        values = {}
        for _, name, field_type in fields:
            nested_fields = wire.parse_nested_fields(field_type)
            values[name] = self.choice(
                [None, self.values(nested_fields)]
                if nested_fields
                else choices.get(field_type, LONGS)
            )
        return values

    def json_text(self, names=("name", "age")):
        if self.often(0.25):
            return self.choice(BROKEN_JSON)
        members = [
            (
                name,
                json.dumps(
                    self.choice(TEXTS if index % 2 == 0 else LONGS),
                    ensure_ascii=self.often(0.5),
                ),
            )
            for index, name in enumerate(names)
            if self.often(0.9)
        ]
        for _ in range(self.randrange(3)):
            members.append(
                (self.choice([*names, "Name", "", "end"]), self.choice(JSON_VALUES))
            )
        return (
            " {"
            + self.choice([",", " ,\n"]).join(
                f'"{name}": {value}' for name, value in members
            )
            + "}\r\n"
        )

    def sound_value(self, topic, seq_no):
        value_format, _, _, schema_ids = TOPICS.get(topic, ("TEXT", None, None, []))
        if value_format == "TEXT":
            return (self.choice(TEXTS) or "").encode()
        if topic == "contacts-wrapped":
            payloads = [
                self.json_text(),
                self.json_text(),
                json.dumps(self.json_text()),
                self.choice(JSON_VALUES),
            ]
            members = (
                f'"payload":{text}'
                for text in self.sample(payloads, self.randint(1, 2))
            )
            return ("{" + ",".join(members) + "}").encode()
        if not schema_ids:
            return self.json_text().encode()
        schema_id = self.choice(schema_ids)
        fields = next(version[5] for version in VERSIONS if version[2] == schema_id)
        if value_format == "JSON_SCHEMA":
            return wire.frame(
                schema_id, self.json_text([name for _, name, _ in PROFILE]).encode()
            )
        if value_format == "AVRO":
            return wire.frame(schema_id, wire.encode_avro(self.values(fields), fields))
        payload = wire.encode_protobuf({**self.values(fields), "seq": seq_no}, fields)
        if topic != "ledger-seq" and self.often(0.2):
            # Append duplicate fields, an unknown field, or a known field number with a mismatched wire type.
            payload += self.choice(
                [
                    wire.encode_protobuf(self.values(fields), fields),
                    b"\xf8\x07\x01",
                    b"\x08\x05",
                ]
            )
        if value_format == "RAW_PROTOBUF" and self.often(0.85):
            return payload
        allow_short_index = topic in ("people-proto", "mixed-proto", "sensor-readings")
        return wire.frame(
            schema_id,
            payload,
            b"\x00" if allow_short_index and self.often(0.5) else b"\x02\x00",
        )

    def record_value(self, topic, seq_no):
        value = self.sound_value(topic, seq_no)
        wrong_id_value = (
            value[:1]
            + bytes([0, 0, 0, self.choice([17, 18, 21, 23, 31, 99])])
            + value[5:]
        )
        corrupted = [
            None,
            b"",
            value[:4],
            value[:5],
            value[:6],
            value[:-1],
            b"\x01" + value[1:],
            value + b"\x00",
        ]
        corrupted += [
            value + b"\x0f",
            value[:-1] + b"\xff",
            value[:5] + b"\x04" + value[6:],
            wrong_id_value,
            wrong_id_value,
        ]
        return (
            self.choice(corrupted)
            if self.often(0.08 if topic == "ledger-seq" else 0.25)
            else value
        )

    def numbers(self):
        """Yield a producer's sequence numbers with reordering, duplicates, gaps, resets and large jumps."""
        while True:
            seq_nos = sorted(
                range(self.choice([3, 8, 30])),
                key=lambda seq_no: seq_no + self.uniform(0, 4),
            )
            for seq_no in seq_nos:
                anomalies = [
                    [],
                    [seq_no, seq_no],
                    [-1, seq_no],
                    [seq_no, 9 * 10**12 + seq_no],
                ]
                yield from self.choice([[seq_no]] * 30 + anomalies)

    def topic_log(self, size):
        rows = []
        for topic in [*TOPICS, *TEXT_TOPICS]:
            sequences = {key: self.numbers() for key in (b"hub", b"", b"\xff", None)}
            last_by_partition = {}
            for arrival in self.arrivals(
                size // 4
                if topic in TEXT_TOPICS
                else 2 * size if topic[0] in "sl" else size
            ):
                key = self.choice(
                    [key if key is None else key.encode() for key in KEYS]
                    + [b"\xff\xfe"]
                )
                if topic == "ledger-seq":
                    key = self.choice([b"hub"] * 6 + [b"", b"", b"\xff", b"\xff", None])
                content = {
                    "event_ts": self.event_time(arrival["arrival_ts"]),
                    "record_key": key,
                    "record_value": self.record_value(
                        topic, next(sequences[key]) if topic == "ledger-seq" else None
                    ),
                }
                content = (
                    last_by_partition.get(arrival["partition_no"], content)
                    if self.often(0.1)
                    else content
                )
                last_by_partition[arrival["partition_no"]] = content
                rows.append(
                    {"topic": topic, **arrival, **content, "headers": self.headers()}
                )
            for row, text in zip(
                rows[::-1], EXTREME_JSON if topic in JSON_WRAPPERS else []
            ):
                row["record_value"] = JSON_WRAPPERS[topic] % text.encode()
        return self.redelivered(rows)

    def stream_events(self, count):
        names = [*TEXTS, *["name"] * 10]
        events = [
            {
                **arrival,
                "event_key": self.choice(KEYS),
                "event_name": self.choice(names),
                "event_ts": self.event_time(arrival["arrival_ts"]),
            }
            for arrival in self.arrivals(count)
        ]
        # Place the far-future event near the end because it makes all subsequent events late.
        events[-15].update(event_key="hub", event_name="name", event_ts=FAR_FUTURE)
        return self.redelivered(events)

    def sequenced_events(self, count):
        sequences = {producer: self.numbers() for producer in (None, 7, -1, 0, 10**10)}
        sequences[3] = iter(lambda: self.choice([None, 1, 2, 5, 6, 2**63 - 1]), 0)
        producers = self.choices([*sequences, 7, 7, 7], k=count)
        return self.redelivered(
            {
                **arrival,
                "producer_id": producer,
                "seq_no": next(sequences[producer]),
                "event_name": self.choice(TEXTS),
            }
            for arrival, producer in zip(self.arrivals(count), producers)
        )

    def message(self, message_id):
        structs = {
            "person": wire.PERSON,
            "address": wire.ADDRESS,
            "contact": wire.CONTACT,
            "profile": PROFILE,
        }
        return {
            "message_id": message_id,
            "producer_id": self.choice([7, 7, 7, -1, 10**10]),
            "created_ts": at(self.randrange(20)),
            "message_key": self.choice(KEYS),
            "wanted_partition": self.choice([None, -1, 0, 1, 3, 3, 4]),
            "headers": self.headers(),
            "note": self.choice([*TEXTS, "z" * 20_000, "no\u00a0break\x0bhere"]),
            **{
                name: self.values(fields)
                for name, fields in structs.items()
                if self.often(0.5)
            },
        }

    def position(self, log, topics=("notes", "site-input", "007")):
        row = self.choice([row for row in log if row["topic"] in topics])
        unmatched_positions = [
            {"log_offset": row["log_offset"] + 1000},
            {"partition_no": 9},
            {"topic": "gone"},
        ]
        overrides = self.choice([{}] * 12 + unmatched_positions)
        return {
            **row,
            "consumer_group": self.choice(["billing", "billing", "Billing", ""]),
            **overrides,
        }

    def report(self, report_id, log):
        edge_cases = [{"topic": None}, {"partition_no": None}, {"partition_no": -1}]
        edge_cases += [{"log_offset": -1001}, {"record_key": None}]
        return {
            **self.position(log, ("site-input", "people-legacy")),
            "report_id": report_id,
            "producer_id": 7,
            "report_ts": at(report_id),
            "report_kind": self.choice(["message"] * 8 + ["error", "stats", "Message"]),
            "attempts": self.choice(INTS),
            "error_text": self.choice(
                [None] * 10 + ["", "queue full", "queue full", "Queue full "]
            ),
            **self.choice([{}] * 20 + edge_cases),
        }

    def trace_line(self, line_id, log):
        row = self.position(log)
        formats = ["{}[{}]@{}"] * 12 + [
            "{}[0{}]@00{}",
            "{}[{}]@{}\r",
            "{}[{}]@{}\r\r",
            "{}[{}]@{}\n",
            " {}[{}]@{}",
            "",
        ]
        formats += [
            "{}[{}]@-{}",
            "{}[-{}]@{}",
            "{}[{}]",
            "[{1}]@{2}",
            "{}[{}]@٣",
            "{}[{:010}]@{}",
            "{}[{}]@{:019}",
        ]
        text = self.choice(formats).format(
            row["topic"], row["partition_no"], row["log_offset"]
        )
        return {
            "line_id": line_id,
            "consumer_group": row["consumer_group"],
            "line_text": text,
        }

    def commit(self, commit_id, log):
        row = self.position(log)
        offset = self.choice([row["log_offset"]] * 6 + [0, -1, -1001])
        seconds = self.randrange(4) / 3 + 200 * (commit_id % 3 == 0)
        return {
            **row,
            "commit_id": commit_id,
            "committed_offset": offset,
            "commit_ts": at(seconds),
        }

    def assignment(self, change_id, log):
        row = self.position(log)
        return {
            **row,
            "change_id": change_id,
            "member_name": self.choice(["one", "two"]),
            "change_kind": self.choice(["assigned"] * 4 + ["revoked"]),
            "start_offset": self.choice(
                [row["log_offset"]] * 3 + [None, 0, -1, -2, -7]
            ),
            "changed_ts": at(self.choice([0, 0, 3, 8, 20, 60, 300])),
        }

    def request(self, request_id):
        extra_fields = [
            (number, f"f{number}", self.choice(["long"] * 8 + [None]))
            for number in range(3, self.randint(3, 9))
        ]
        fields = [field for field in wire.CONTACT + extra_fields if self.often(0.93)]
        request_fields = self.choice(
            [fields] * 8
            + [
                fields[::-1],
                fields * 2,
                wire.ADDRESS + extra_fields,
                [(None, None, None)],
            ]
        )
        text = schema_text(fields) + " " * self.randrange(4)
        return {
            "request_id": request_id,
            "requested_ts": at(len(fields) + self.randrange(6)),
            "subject": self.choice(REQUESTED_SUBJECTS),
            "schema_format": "AVRO",
            "record_name": "book.Card",
            "schema_text": self.choice(
                [text] * 9 + [schema_text(wire.ADDRESS), text[:30], "", None]
            ),
            "field_list": field_list(request_fields) if self.often(0.95) else None,
        }
