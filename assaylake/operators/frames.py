"""DataFrame union and join helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per join key.

    No join strategy is forced: Spark broadcasts `lookup_df` if it is under the size threshold, and otherwise adaptive
    query execution (AQE) splits the skewed partitions of `df`. AQE can only do so when both sides come directly from a
    shuffle, which a freshly aggregated `lookup_df` does not, and when no downstream operator relies on the join's
    partitioning. Adding a hash of the keys as an extra join key satisfies both conditions.
    """
    key_hash = xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
