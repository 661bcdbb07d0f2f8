"""Exact order statistics computed without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, when

from assaylake.operators.running import (
    magnitude_block,
    running_sum,
    with_running_aggregates,
)


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct `value`, with its frequency in `copies`."""
    return df.groupBy(*keys, "value").agg(count("*").alias("copies"))


def with_ranks(counts_df: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Add `below` (the number of smaller values in the group) and `n` (the group size) to counts of non-null values.

    Group the result by `key` and aggregate with `value_at` or `percentile`. `totals` defines additional per-group sums.
    """
    aggregates = {"below": running_sum("copies")}
    return with_running_aggregates(
        counts_df,
        [key],
        ["value"],
        magnitude_block("value"),
        aggregates,
        totals={"n": "copies", **totals},
    )


def value_at(position: Column) -> Column:
    """Return an aggregate for the value at a zero-based `position` (rounded down) in the sorted group."""
    return F.max(when(col("below") <= position, col("value")))


def percentile(share: float) -> Column:
    """Return an aggregate for the value at position `share` * (n - 1), using linear interpolation."""
    position = (col("n") - 1) * Decimal(str(share))
    lower = value_at(position).cast("double")
    upper = value_at(ceil(position)).cast("double")
    return lower + F.max(position % 1).cast("double") * (upper - lower)
