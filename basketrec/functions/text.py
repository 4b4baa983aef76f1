"""Strict parsers for numeric and timestamp strings. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written to the run logs when a value is not applicable.
NULL_PLACEHOLDER = "-"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-2`` or ``0.45``, rejecting exponents, whitespace, units and ``nan``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without a time zone."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_decimal(value: Column) -> Column:
    """Format a number as a string that ``parse_decimal`` accepts, or as ``NULL_PLACEHOLDER`` if it is missing."""
    text = value.cast("string")
    fixed_point = F.format_string("%.20f", value.cast("double"))
    return (
        F.when(text.rlike(_DECIMAL_PATTERN), text)
        .when(text.contains("E"), F.regexp_replace(fixed_point, r"\.?0+\z", ""))
        .otherwise(NULL_PLACEHOLDER)
    )


def placeholder_to_null(column: str) -> Column:
    return F.when(F.col(column) != NULL_PLACEHOLDER, F.col(column))
