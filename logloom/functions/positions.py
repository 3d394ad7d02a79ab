"""String representations of log positions: ``topic[partition]@offset`` trace lines and document ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.expressions import first_matching_status

# The digit limits keep a partition within INT and an offset within BIGINT. A line may end in a carriage return.
_TRACE_LINE_PATTERN = r"\A[A-Za-z0-9._-]+\[[0-9]{1,9}\]@%s[0-9]{1,18}\r?\z"


def format_position() -> Column:
    """Format a row's topic, partition_no and log_offset as a trace line."""
    return F.expr("concat(topic, '[', string(partition_no), ']@', string(log_offset))")


def document_id() -> Column:
    """Build a document id that is stable across redeliveries of a record."""
    return F.expr("concat_ws('-', topic, string(partition_no), string(log_offset))")


def is_position(line: Column) -> Column:
    return line.rlike(_TRACE_LINE_PATTERN % "")


def line_status(line: Column) -> Column:
    """Return a trace line's validation status: ok, negative_offset or malformed."""
    return first_matching_status(
        "malformed",
        ok=is_position(line),
        negative_offset=line.rlike(_TRACE_LINE_PATTERN % "-"),
    )


def parse_position(line: Column) -> dict[str, Column]:
    """Parse topic, partition_no and log_offset from a line that satisfies ``is_position``."""
    return {
        "topic": F.substring_index(line, "[", 1),
        "partition_no": F.substring_index(
            F.substring_index(line, "]", 1), "[", -1
        ).try_cast("int"),
        "log_offset": F.rtrim(F.substring_index(line, "@", -1), F.lit("\r")).try_cast(
            "bigint"
        ),
    }
