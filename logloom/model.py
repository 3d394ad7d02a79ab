"""Column names, types and constants shared across the library."""

# A position uniquely identifies a record. A redelivery is an exact duplicate of the row.
PARTITION_KEY = ("topic", "partition_no")
POSITION_KEY = (*PARTITION_KEY, "log_offset")

# Typed event tables hold a single topic, so their position key omits it.
EVENT_POSITION_KEY = ("partition_no", "log_offset")

# The order in which a consumer reading all partitions of a topic receives its records.
ARRIVAL_ORDER = ("arrival_ts", *EVENT_POSITION_KEY)

# Columns preserved when a record is copied to another log.
RECORD_CONTENT_COLUMNS = ("event_ts", "record_key", "record_value", "headers")

# The key by which consumer group state is tracked.
GROUP_PARTITION_KEY = ("consumer_group", *PARTITION_KEY)

HEADERS_TYPE = "ARRAY<STRUCT<header_key STRING, header_value BINARY>>"
FIELD_LIST_TYPE = "ARRAY<STRUCT<field_no INT, field_name STRING, field_type STRING>>"

# Value formats whose records start with a frame header containing the schema id.
PROTOBUF, AVRO, JSON_SCHEMA = FRAMED_FORMATS = ("PROTOBUF", "AVRO", "JSON_SCHEMA")

# Value formats whose records are plain UTF-8.
JSON, STRING = TEXT_FORMATS = ("JSON", "STRING")

# The status of a record that passed every decoder or converter check.
OK = "ok"

# Default time, in seconds, that a delay buffer waits for out-of-order events.
DEFAULT_DELAY_S = 5
