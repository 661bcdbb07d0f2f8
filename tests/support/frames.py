"""Helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def parse_timestamp(value: str) -> dt.datetime:
    return dt.datetime.fromisoformat(value)


def create_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    """Create an Arrow table from tuples or dicts and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(rows: Iterable[Sequence | dict], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(
        create_arrow_table(rows, schema), schema
    )


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting the given SQL expressions."""
    return sort_rows(
        tuple(row) for row in (rows.selectExpr(*columns) if columns else rows).collect()
    )


def values(rows: DataFrame, column: str) -> list:
    return [value for (value,) in tuples(rows, column)]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, so rounding errors do not reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = tuple(
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        )
        return exact_key, tuple(
            round(value, 6) if isinstance(value, float) else -math.inf for value in row
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        tuples(rows) if isinstance(rows, DataFrame) else sort_rows(rows)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
