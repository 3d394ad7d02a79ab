"""Protobuf message types read and written by the built-in jobs."""

from logloom.functions.protobuf import Field

PERSON = (
    Field(1, "name", "string"),
    Field(2, "age", "float"),
    Field(3, "address", "string"),
    Field(4, "code_postal", "int32"),
    Field(5, "firstname", "string"),
    Field(6, "mytest", (Field(1, "text", "string"),)),
)
ADDRESS = (Field(1, "street", "string"), Field(2, "city", "string"))
NOTE = (Field(1, "text", "string"),)
KEYED = (Field(1, "key", "string"), Field(2, "text", "string"))
ENTRY = (Field(1, "name", "string"), Field(2, "seq", "int64"))
READING = (
    Field(1, "device", (Field(1, "device_id", "string"), Field(2, "enabled", "bool"))),
    Field(2, "date_time", "int64"),
    Field(3, "reading", "double"),
)

# Record names of the person and address schemas in the catalogue.
PERSON_RECORD_NAME = "folk.v1.Person"
ADDRESS_RECORD_NAME = "place.v1.Address"
