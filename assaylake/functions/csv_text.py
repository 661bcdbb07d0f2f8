"""Parse records and fields from CSV text stored in a column.

Archives store small files as table rows, which Spark's CSV source cannot read. Actual CSV files never use this parser.

A field counts as quoted only if its closing quote ends the field. An unmatched quote is therefore literal text: it
corrupts only its own record and does not consume the following records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from assaylake.functions.columns import built_once

# Possessive quantifiers avoid backtracking and deep recursion on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?>{_QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_VALID_FIELD_PATTERN = rf'(?>{_QUOTED_FIELD_PATTERN}|[^,"]*+)'


def split_records(text: str) -> Column:
    """Split CSV text into records, including the header and dropping line endings and blank lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 1)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields. Use `cell_value` to unquote each one."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def cell_value(cell: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unquoted = substring(cell, 2, length(cell) - 2)
    return (
        when(cell.isin("", '""'), None)
        .when(
            cell.startswith('"') & cell.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"),
            replace(unquoted, lit('""'), lit('"')),
        )
        .otherwise(cell)
    )


@built_once
def header(text: str) -> Column:
    """Return the column names from the first record, or null if there are no records."""
    first_record = nullif(regexp_extract(text, rf"\A{_RECORD_PATTERN}", 1), lit(""))
    return transform(split_fields(first_record), cell_value)


def has_valid_quoting(record: Column) -> Column:
    """Check that every quote in the record opens a field, closes one, or is escaped by doubling inside one."""
    return record.rlike(rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z")
