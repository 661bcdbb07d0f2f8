"""Upserts into Parquet tables.

Tables are partitioned by insert period, and a key never changes partition. Most changes affect recent keys, so a
batch rewrites only a few recent partitions regardless of the length of the table's history. With hash partitioning
by key, any batch of more than a few rows would touch every partition.

A merge scans only the key columns of the full table and pre-filters them without a shuffle. It reads full rows only
from partitions that contain batch keys, and rewrites only those with an insert or update. Rows excluded by the
pre-filter are carried over without a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from assaylake.functions.columns import quoted
from assaylake.operators.sieve import split_by_batch
from assaylake.session import cached
from assaylake.sources.table import Table

PERIOD_COLUMN = "insert_period"

_DEFAULT_PERIOD = dt.date(1970, 1, 1)


class DuplicateKeyError(ValueError):
    """Raised when a batch has multiple rows for one key, which would make the merge nondeterministic."""


def stored(name: str) -> Column:
    """Reference a target table column in an upsert condition or update expression."""
    return col(f"stored.{quoted(name)}")


def incoming(name: str) -> Column:
    """Reference a source batch column in an upsert condition or update expression."""
    return col(f"incoming.{quoted(name)}")


def is_later(order_by: Sequence[str]) -> Column:
    """Return a condition that is true when the incoming row sorts after the stored row by `order_by`, nulls first."""
    return struct(*map(incoming, order_by)) > struct(*map(stored, order_by))


def upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    period: Column,
    *,
    update_if: Column | bool = True,
    updates: Mapping[str, Column] | None = None,
    keys_are_unique: bool = False,
    keys_from: DataFrame | None = None,
    before_write: Callable[[DataFrame], None] | None = None,
) -> None:
    """Insert new keys and update existing ones. The first non-empty batch creates the table; an empty one is a no-op.

    `period` is the partition date for inserted rows. Where `update_if` is true, a matched row gets the `updates` and
    the batch's values for all other columns. Both expressions are built from `stored` and `incoming`, and may reference
    batch columns that are not in the table's schema. Those columns are not written.
    Null keys never match. Duplicate batch keys raise `DuplicateKeyError`; `keys_are_unique` skips that check.
    `keys_from` is a cheaper DataFrame containing every batch key. If given, the batch is read once and is not cached.
    `before_write` is called with the changes as the structs `stored` (null for an insert) and `merged`.
    """
    keys = list(keys)
    if not keys_are_unique:
        _validate_unique_keys(batch, keys)
    batch = batch.withColumn(PERIOD_COLUMN, coalesce(period, lit(_DEFAULT_PERIOD)))
    table.finish_interrupted_write()
    is_initial_load = not table.exists()
    columns = batch.columns if is_initial_load and not table.schema else table.columns
    extra_columns = [name for name in batch.columns if name not in columns]
    batch = batch.select(*map(quoted, columns + extra_columns))
    if is_initial_load:
        inserts = batch.select(*map(quoted, columns))
        if before_write:
            null_struct = lit(None).cast(inserts.schema)
            before_write(
                inserts.select(null_struct.alias("stored"), struct("*").alias("merged"))
            )
        # Rebalancing the initial load would shuffle the full history, so leave that to later merges.
        table.replace_partitions(inserts, PERIOD_COLUMN)
        return

    target_df = table.read()
    with cached(batch) if keys_from is None else nullcontext(keys_from) as batch_keys:
        unmatched_df, candidates_df = split_by_batch(target_df, batch_keys, keys)
        candidates_df = candidates_df.filter(
            col(PERIOD_COLUMN).isin(_collect_periods(candidates_df))
        )
        joined_df = _pack_as_struct(batch, keys, "incoming").join(
            _pack_as_struct(candidates_df, keys, "stored"), keys, "full"
        )
        is_change = isnotnull("incoming") & (isnull("stored") | lit(update_if))
        merged = when(is_change, _merged_row(updates or {}, extra_columns)).alias(
            "merged"
        )
        with cached(joined_df.select("stored", merged)) as merge_results:
            changes = merge_results.filter(isnotnull("merged"))
            if not (periods := _collect_periods(changes.select("merged.*"))):
                return
            if before_write:
                before_write(changes)
            upserted_df = merge_results.select(
                coalesce("merged", "stored").alias("row")
            ).select("row.*")
            _write_rebalanced(
                table,
                upserted_df.unionByName(unmatched_df).filter(
                    col(PERIOD_COLUMN).isin(periods)
                ),
            )


def overwrite_table(table: Table, df: DataFrame, period: Column) -> None:
    """Overwrite the whole table, using the partition layout that later upserts expect."""
    output_df = df.withColumn(
        PERIOD_COLUMN, coalesce(period, lit(_DEFAULT_PERIOD))
    ).select(*map(quoted, table.columns))
    table.replace_partitions(
        output_df.hint("rebalance", PERIOD_COLUMN),
        PERIOD_COLUMN,
        clear=table.partition_values(PERIOD_COLUMN),
    )


def _validate_unique_keys(batch: DataFrame, keys: list[str]) -> None:
    duplicate = (
        batch.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .filter(col("count") > 1)
        .first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"a merge needs one row per key, but got {duplicate.asDict()}"
        )


def _collect_periods(df: DataFrame) -> list[dt.date]:
    """Collect the distinct partition dates to the driver. The result is small, as it is bounded by the date range."""
    return [period for (period,) in df.select(PERIOD_COLUMN).distinct().collect()]


def _pack_as_struct(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.select(*keys, struct("*").alias(name))


def _merged_row(updates: Mapping[str, Column], extra_columns: Sequence[str]) -> Column:
    """Build the row to write from the `incoming` and `stored` structs. `stored` is null for inserts."""
    inserted = (
        col("incoming").dropFields(*map(quoted, extra_columns))
        if extra_columns
        else col("incoming")
    )
    updated = inserted
    for name, value in {**updates, PERIOD_COLUMN: stored(PERIOD_COLUMN)}.items():
        updated = updated.withField(quoted(name), value)
    return when(isnull("stored"), inserted).otherwise(updated)


def _write_rebalanced(table: Table, df: DataFrame) -> None:
    """Overwrite partitions, rebalancing to even out file sizes and split large partitions across tasks."""
    table.replace_partitions(df.hint("rebalance", PERIOD_COLUMN), PERIOD_COLUMN)
