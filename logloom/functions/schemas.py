"""Column expressions for catalogue entries: subject names, record names and field list comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.expressions import first_matching_status


def subject_name(strategy: Column, topic: Column, record_name: Column) -> Column:
    """Return the value schema's subject for a naming strategy, or null if the strategy is unknown."""
    return (
        F.when(strategy == "topic", topic)
        .when(strategy == "topic_value", F.concat(topic, F.lit("-value")))
        .when(strategy == "record", record_name)
        .when(strategy == "record_value", F.concat(record_name, F.lit("-value")))
    )


def package_name(record_name: Column) -> Column:
    """Return the part of the record name before the last dot, or '' if it has no dot."""
    return F.regexp_extract(record_name, r"(?s)\A(.*)\.", 1)


def message_name(record_name: Column) -> Column:
    return capitalize(F.substring_index(record_name, ".", -1))


def capitalize(text: Column) -> Column:
    """Uppercase the first character if it is a-z. Unlike ``initcap``, leave the rest unchanged."""
    first_char_code = F.ascii(text)
    capitalized = F.concat(
        F.char(first_char_code - ord("a") + ord("A")), F.substr(text, F.lit(2))
    )
    return F.when(first_char_code.between(ord("a"), ord("z")), capitalized).otherwise(
        text
    )


def field_text(field: Column) -> Column:
    """Format a field as number:name:type, the representation used inside a ``message<...>`` type."""
    return F.concat_ws(
        ":", field["field_no"].cast("string"), field["field_name"], field["field_type"]
    )


def flatten_fields(field_list: Column) -> Column:
    """Flatten a field list's nested messages into ARRAY<STRUCT<field_pos, outer_name, inner_name, scalar_type>>.

    field_pos is the 1-based position of the top-level field. inner_name is null for non-nested fields.
    """

    def flatten_field(field: Column, index: Column) -> Column:
        def build_scalar(inner_name: Column, scalar_type: Column) -> Column:
            outer_columns = (
                (index + 1).alias("field_pos"),
                field["field_name"].alias("outer_name"),
            )
            return F.struct(
                *outer_columns,
                inner_name.alias("inner_name"),
                scalar_type.alias("scalar_type")
            )

        field_type = field["field_type"]
        entries = F.array_remove(
            F.split(F.regexp_extract(field_type, "^message<(.*)>$", 1), ","), ""
        )
        nested = F.transform(
            entries,
            lambda entry: build_scalar(
                *(F.get(F.split(entry, ":"), i) for i in (1, 2))
            ),
        )
        return F.when(field_type.startswith("message<"), nested).otherwise(
            F.array(build_scalar(F.lit(None).cast("string"), field_type))
        )

    return F.flatten(F.transform(field_list, flatten_field))


def keeps_all_fields(old_fields: Column, new_fields: Column) -> Column:
    """Check add-only compatibility: every (number, name, type) entry in the old list must be in the new one."""
    return F.array_size(F.array_except(old_fields, new_fields)) == 0


def field_changes(old_fields: Column, new_fields: Column) -> Column:
    """Return the diff of two field lists as ARRAY<STRUCT<field_no, change_kind, old, new>>.

    Fields are matched by number and classified as added, removed, or changed (name or type). Fields without
    a number are ignored. For duplicate numbers, the first occurrence is used.
    """

    def find_field(fields: Column, field_no: Column) -> Column:
        return F.get(
            fields, F.array_position(fields["field_no"], field_no).cast("int") - 1
        )

    def compare_field(field_no: Column) -> Column:
        old = find_field(old_fields, field_no)
        new = find_field(new_fields, field_no)
        change_kind = first_matching_status(
            None, added=F.isnull(old), removed=F.isnull(new), changed=old != new
        )
        return F.struct(
            field_no.alias("field_no"),
            change_kind.alias("change_kind"),
            old.alias("old"),
            new.alias("new"),
        )

    field_numbers = F.array_compact(
        F.array_union(old_fields["field_no"], new_fields["field_no"])
    )
    return F.filter(
        F.transform(field_numbers, compare_field),
        lambda change: F.isnotnull(change["change_kind"]),
    )


def is_add_only(changes: Column) -> Column:
    return F.forall(changes, lambda change: change["change_kind"] == "added")
