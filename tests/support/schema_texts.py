"""Synthetic schema definitions with hand-written expected parse results. Some are intentionally malformed."""

import json

SYNTAX = 'syntax = "proto3"; '

FULL_PROTO = """// message Decoy { string hidden = 1; }
syntax = 'proto3';
import public "other.proto";
package shop.v1;
option (web.link).target = { url: "x://y" nested { a: 1 } };
enum Colour { option allow_alias = true; RED = 0; DARK = -1 [deprecated = true]; reserved 2 to max; }
message Order { option note = "x://y; }"; /* } */
  reserved 9, 11 to 12; reserved "old";
  message Line { message Price { int64 cents = 1; } Price price = 1; repeated Colour colours = 2; }
  repeated Line lines = 1;
  map<string, .shop.v1.Order.Line.Price> prices = 0x10;
  oneof payer { string name = 3 [json_name = "/* \\"name"]; v1.Colour colour = 010; }
  optional google.protobuf.Timestamp message = 5;;
}
service Till { rpc Pay (stream Order) returns (Order); rpc Void (Order) returns (Order) { option idempotent = true; } }
message Sibling { bool unseen = 1; }
"""
FULL_FIELDS = [
    (1, "lines", "repeated<message<1:price:message,2:colours:repeated<enum>>>"),
    (16, "prices", "map<string,message<1:cents:int64>>"),
    (3, "name", "string"),
    (8, "colour", "enum"),
    (5, "message", "google.protobuf.Timestamp"),
]


def avro(fields=(), **overrides):
    return json.dumps(
        {
            "type": "record",
            "name": "M",
            "fields": [dict(name=n, type=t) for n, t in fields],
            **overrides,
        }
    )


# (format, schema text, expected (record name, fields) or None if the schema cannot be parsed)
UPLOADS = [
    ("PROTOBUF", FULL_PROTO, ("shop.v1.Order", FULL_FIELDS)),
    (
        "PROTOBUF",
        SYNTAX + "message M {" * 3_000 + "}" * 2_999 + "M inner = 1; }",
        ("M", [(1, "inner", "message<>")]),
    ),
    (
        "PROTOBUF",
        SYNTAX + "message M { M me = 1; } package late;",
        ("late.M", [(1, "me", "message<1:me:message>")]),
    ),
    ("PROTOBUF", SYNTAX + "message M {}", ("M", [])),
    *(
        ("PROTOBUF", text, None)
        for text in (
            None,
            "",
            "message M { string a = 1; }",
            'syntax = "proto2"; message M {}',
            SYNTAX + "enum E { A = 0; }",
            SYNTAX + "message M { this is junk }",
            SYNTAX + "message M { string a = 1 }",
            SYNTAX + "message M { required string a = 1; }",
            SYNTAX + "message M { map<float, string> a = 1; }",
            SYNTAX + "message M { oneof o { repeated string a = 1; } }",
            SYNTAX + "message M {} }",
            SYNTAX + "message M {} junk",
            SYNTAX + "message M {} /* open",
            SYNTAX + 'message M { option a = "open; }',
            FULL_PROTO[:-3],
        )
    ),
    ("AVRO", avro(name="b.M", namespace="a"), ("b.M", [])),
    ("AVRO", avro(namespace="a"), ("a.M", [])),
    (
        "AVRO",
        avro([("u", ["null", {"type": "map"}, [], 7])]),
        ("M", [(1, "u", "union<null,map,union<>,any>")]),
    ),
    (
        "AVRO",
        avro([("d", 0)]).replace("0", '{"type":' * 30_000 + '"long"' + "}" * 30_000),
        ("M", [(1, "d", "long")]),
    ),
    *(
        ("AVRO", text, None)
        for text in (
            avro() + " junk",
            avro(name=7),
            avro(type="enum"),
            avro([(None, "long")]),
        )
    ),
    (
        "JSON_SCHEMA",
        '{"type":"object","title":7,"properties":{"a":{"type":"string"},"b":true,"a":{"type":["integer","null"]}}}',
        (None, [(1, "a", "union<integer,null>"), (2, "b", "any")]),
    ),
    ("JSON_SCHEMA", '{"type":"object","properties":[]}', None),
    ("JSON_SCHEMA", avro(), None),
    (None, avro(), None),
]
