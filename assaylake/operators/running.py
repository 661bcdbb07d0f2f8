"""Running aggregates over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    hour,
    least,
    log1p,
    signum,
    to_date,
    unix_date,
    zeroifnull,
)

from assaylake.functions.columns import ColumnOrName


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over `value`, with a function to combine two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum, which is 0 when there are no preceding rows."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum, which is null when there are no preceding values."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum, which is null when there are no preceding values."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    aggregates: Mapping[str, RunningAggregate],
    *,
    totals: Mapping[str, ColumnOrName] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add `aggregates` computed over the preceding rows in each row's group, sorted by `order_by`.

    A plain window would sort an entire group in one task. Instead, the `block` expression, which must be
    non-decreasing in `order_by`, splits each group into blocks. Blocks are scanned in parallel, and only their one-row
    summaries are shuffled to a single task. Keys and blocks must not be null.

    `totals` maps additional output columns to values that are summed over the entire group.
    """
    totals = totals or {}
    block_keys = [*keys, "_block"]
    with_block_df = df.withColumn("_block", block)
    offsets_df = _compute_block_offsets(
        with_block_df, keys, aggregates, totals, descending
    )
    preceding_rows = _preceding_rows_window(block_keys, order_by, descending)
    running_columns = {
        name: agg.combine(col(name), agg.aggregate(agg.value).over(preceding_rows))
        for name, agg in aggregates.items()
    }
    return (
        with_block_df.join(offsets_df, block_keys, "left")
        .withColumns(running_columns)
        .drop("_block")
    )


def magnitude_block(column: str) -> Column:
    """Return a log-scale `block` for numbers of unknown range. Each is about 3% wide, and 3,000 cover 64 bits."""
    return (signum(column) * 32 * log1p(F.abs(col(column).cast("double")))).cast("int")


def hour_block(column: str) -> Column:
    """Return an hourly `block` for timestamps, as the number of hours since the Unix epoch."""
    return unix_date(to_date(column)) * 24 + hour(column)


def _compute_block_offsets(
    with_block_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    totals: Mapping[str, ColumnOrName],
    descending: bool,
) -> DataFrame:
    """Return one row per group and block, with aggregates over the preceding blocks and totals over the group."""
    summaries_df = with_block_df.groupBy(*keys, "_block").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()),
        *(F.sum(value).alias(name) for name, value in totals.items()),
    )
    preceding_blocks = _preceding_rows_window(keys, ["_block"], descending)
    return summaries_df.select(
        *keys,
        "_block",
        *(
            agg.aggregate(name).over(preceding_blocks).alias(name)
            for name, agg in aggregates.items()
        ),
        *(F.sum(name).over(Window.partitionBy(*keys)).alias(name) for name in totals),
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(
        *(map(desc, order_by) if descending else order_by)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)
