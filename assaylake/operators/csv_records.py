"""Parse CSV text stored as one file per row, resolving columns against each file's own header."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    isnotnull,
    posexplode,
    size,
    transform,
)

from assaylake.functions import csv_text


def parse_headers(csv_files: DataFrame) -> DataFrame:
    """Return one row per file and named header column, with the column's zero-based `position`."""
    header_columns = posexplode(csv_text.header("csv_text")).alias(
        "position", "column_name"
    )
    return csv_files.select("file_path", "landed_at", header_columns).filter(
        isnotnull("column_name")
    )


def parse_records(csv_files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row per data record, with `file_path`, `landed_at` and a string column per header name in `columns`.

    Fields that are empty, or missing from the record or header, are null. Extra fields are dropped.
    `_record` holds the raw record, and `_ragged` flags a field count that differs from the header's.
    """
    positions = array(*(array_position("_header", name) - 1 for name in columns)).cast(
        "array<int>"
    )
    records = (
        csv_files.withColumn("_header", csv_text.header("csv_text"))
        .withColumns({"_positions": positions, "_width": size("_header")})
        .select(
            "*",
            posexplode(csv_text.split_records("csv_text")).alias("_number", "_record"),
        )
        .filter(col("_number") > 0)
        .withColumn("_cells", csv_text.split_fields(col("_record")))
        .withColumn(
            "_values",
            transform(
                "_positions", lambda pos: csv_text.cell_value(get("_cells", pos))
            ),
        )
    )
    return records.select(
        "file_path",
        "landed_at",
        *(
            get("_values", index).alias(column)
            for index, column in enumerate(columns.values())
        ),
        "_record",
        (size("_cells") != col("_width")).alias("_ragged"),
    )
