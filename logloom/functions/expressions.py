"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.model import OK


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def first_matching_status(
    otherwise: str | Column | None = OK, **conditions: Column
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    (name, condition), *remaining = conditions.items()
    status = F.when(condition, name)
    for name, condition in remaining:
        status = status.when(condition, name)
    return status.otherwise(otherwise)


def is_missing(value: Column | str) -> Column:
    """Check whether a string or binary value is null or empty. Whitespace is not considered empty."""
    return F.coalesce(F.octet_length(value), F.lit(0)) == 0


def explode_one_or_two(first: Column, second: Column, has_second: Column) -> Column:
    """Emit one row for ``first`` and, where ``has_second`` is true, another for ``second``."""
    return F.explode(
        F.when(has_second, F.array(first, second)).otherwise(F.array(first))
    )


def struct_field_sql(struct: str, name: str) -> str:
    """Return the SQL expression for a struct field, quoting its name to allow special characters."""
    return f"({struct}).`{name.replace('`', '``')}`"
