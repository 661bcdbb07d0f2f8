"""The latest row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from assaylake.functions.columns import quoted
from assaylake.operators.sieve import split_duplicate_candidates


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
    sifted: bool = False,
) -> DataFrame:
    """Keep each key's last row by `order`, whole. Null equals null in keys and sorts first in `order`.

    The remaining columns break ties, left to right, so the result never depends on how the input is split.
    As an aggregate, this reduces a key's rows inside each task before the shuffle.
    `count_as` names an extra column for the number of rows that the key had.

    If `sifted`, rows that are alone with their key stay where they lie, and only the others are shuffled. The result is
    the same, but `rows` are read three times, so they should be stored or cached.
    """
    if sifted:
        alone, others = split_duplicate_candidates(rows, keys)
        alone = alone.withColumn(count_as, lit(1)) if count_as else alone
        return alone.unionByName(latest_per_key(others, keys, order, count_as))
    ranking = [
        quoted(name)
        for name in dict.fromkeys([*order, *rows.columns])
        if name not in keys
    ]
    groups = rows.groupBy(*map(quoted, keys)).agg(
        F.max(struct(*ranking)).alias("_last"), count("*").alias("_rows")
    )
    columns = [
        quoted(name) if name in keys else f"_last.{quoted(name)}"
        for name in rows.columns
    ]
    counted = [col("_rows").alias(count_as)] if count_as else []
    return groups.select(*columns, *counted)
