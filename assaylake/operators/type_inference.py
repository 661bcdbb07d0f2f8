"""Infer the types of a feed's string columns per file and detect files with type violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from assaylake.functions.columns import as_column
from assaylake.functions.parsing import MONEY_TYPE, parse_as

# Candidate types for inference, narrowest first, mapped to the data type used to parse values.
_INFERRED_TYPES = {"int": "int", "decimal": MONEY_TYPE, "timestamp": "timestamp"}


def profile_column_types(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row per file and populated column, with its `found_type` and the parse failures for each type.

    `columns` maps each `column_name` to its column in `df`.
    """
    values_by_name = create_map(
        *(
            part
            for name, column in columns.items()
            for part in (lit(name), as_column(column))
        )
    )
    unpivoted_df = df.select(
        "file_path", "landed_at", explode(values_by_name.cast("map<string, string>"))
    )
    failure_aggs = []
    for type_name, data_type in _INFERRED_TYPES.items():
        invalid_value = when(isnull(parse_as(col("value"), data_type)), col("value"))
        failure_aggs.append(
            struct(
                count(invalid_value).alias("bad_cells"),
                F.min(invalid_value).alias("example"),
            ).alias(type_name)
        )
    grouped = unpivoted_df.filter(isnotnull("value")).groupBy(
        "file_path", "landed_at", col("key").alias("column_name")
    )
    narrowest_type = coalesce(
        *(
            when(col(type_name)["bad_cells"] == 0, type_name)
            for type_name in _INFERRED_TYPES
        ),
        lit("string"),
    )
    return grouped.agg(*failure_aggs).withColumn("found_type", narrowest_type)


def infer_initial_types(profile_df: DataFrame) -> DataFrame:
    """Return each column's `found_type` from the first file that populates it, ordered by landing time and path."""
    return profile_df.groupBy("column_name").agg(
        min_by("found_type", struct("landed_at", "file_path"))
    )


def find_type_violations(
    profile_df: DataFrame, known_types: Mapping[str, str | None]
) -> DataFrame:
    """Return one row per file and column containing values that cannot be parsed as the column's known type."""
    columns_by_type = {
        type_name: [name for name in known_types if known_types[name] == type_name]
        for type_name in _INFERRED_TYPES
    }
    known_type = coalesce(
        *(
            when(col("column_name").isin(names), type_name)
            for type_name, names in columns_by_type.items()
        )
    )
    parse_failures = coalesce(
        *(
            when(known_type == type_name, col(type_name))
            for type_name in _INFERRED_TYPES
        )
    )
    violations_df = profile_df.withColumns(
        {"known_type": known_type, "misfit": parse_failures}
    ).filter("misfit.bad_cells > 0")
    return violations_df.select(
        "file_path", "column_name", "known_type", "found_type", "misfit.*"
    )
