"""Approximate a column's most frequent values (top-k) in a single pass with a fixed-size sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 256


def approx_top_values(
    df: DataFrame, column: str, places: int, counters: int
) -> DataFrame:
    """Return up to `places` top non-null values, with estimated counts in `rows` and the exact total in `all_rows`.

    The estimation error is at most 3.5 / `counters` times the non-null row count.
    """
    sketch = call_function("approx_top_k_accumulate", column, lit(counters))
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(counters))
    top_values = call_function("approx_top_k_estimate", "sketch", lit(places))
    return (
        df.filter(isnotnull(column))
        .select(column, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("all_rows"))
        # Group by a constant: a global aggregate would fail on empty input, with no sketches to combine.
        .groupBy(lit(column).alias("column_name"))
        .agg(merged_sketch.alias("sketch"), F.sum("all_rows").alias("all_rows"))
        .select("column_name", inline(top_values).alias("value", "rows"), "all_rows")
    )
