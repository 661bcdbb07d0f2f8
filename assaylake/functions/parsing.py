"""Parse strings into typed values. Unparseable input becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import instr, length, octet_length, translate, when

MONEY_TYPE = "decimal(10,2)"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?)?"

# Maps contract types to Spark types where the names differ. Timestamps are stored in UTC without a time zone.
_SPARK_TYPES = {"timestamp": "timestamp_ntz", "long": "bigint", "integer": "int"}


def to_spark_type(declared_type: str) -> str:
    """Return the Spark type for a type declared in a contract."""
    type_name = declared_type.lower().replace(" ", "")
    return _SPARK_TYPES.get(type_name, type_name)


def parse_as(text: Column, declared_type: str) -> Column:
    """Cast `text` to the declared type, ignoring surrounding whitespace. Invalid or out-of-range values become null.

    Spark's casts are too lenient on their own: "2024" parses as 2024-01-01, and decimals accept non-ASCII digits.
    """
    spark_type = to_spark_type(declared_type)
    parsed = text.try_cast(spark_type)
    if spark_type == "timestamp_ntz":
        return when(
            _has_standard_timestamp_format(text)
            | _matches_pattern(text, _TIMESTAMP_PATTERN),
            parsed,
        )
    if spark_type == "date":
        return when(_matches_pattern(text, _DATE_PATTERN), parsed)
    if spark_type.startswith("decimal"):
        return when(length(text) == octet_length(text), parsed)
    return parsed


def normalize_decimal_separator(text: Column) -> Column:
    """Convert numbers like "1.299,00" to "1299.00". Applies only to values with one comma and no period after it."""
    return when(text.rlike(r"\A[^,]*,[^,.]*\z"), translate(text, ",.", ".")).otherwise(
        text
    )


def _has_standard_timestamp_format(text: Column) -> Column:
    """Check for the most common format, e.g. 2024-01-31 10:00:00. Several times faster than the regex."""
    return (
        (octet_length(text) == 19)
        & (text >= "1")
        & (instr(text, "-") == 5)
        & (instr(text, ":") == 14)
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+{pattern}\s*+\z")
