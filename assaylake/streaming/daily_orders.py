"""Update the daily orders mart incrementally from the stream instead of rebuilding it nightly.

A state table tracks each order's current group. Each batch records its state changes in a ledger as count deltas per
group. The ledger and mart are partitioned by purchase month, so a batch reads and rewrites only the affected months.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.columns import to_ddl, explode_rows
from assaylake.functions.times import period_start
from assaylake.lakehouse import Lakehouse
from assaylake.operators.merge import PERIOD_COLUMN, is_later, upsert
from assaylake.sources import files
from assaylake.sources.feeds import ORDERS
from assaylake.sources.table import BATCH_ID, Table
from assaylake.streaming.runner import run_stream

MONTH_COLUMN = "order_month"

_TABLE_NAME = "daily_orders_live"
_ORDER_STATE_COLUMNS = ("order_date", "order_status", "ingestion_ts")


def live_daily_orders_table(lake: Lakehouse) -> Table:
    schema = f"order_date date, order_status string, order_count bigint, last_ingestion_ts timestamp_ntz, {MONTH_COLUMN} date"
    return lake.table("gold", _TABLE_NAME, schema)


def maintain_daily_orders(
    lake: Lakehouse, interval: str | None = None
) -> StreamingQuery:
    """Stream bronze orders and update the mart's counts by date and status as orders change."""
    orders_df = lake.bronze_table(ORDERS).read_stream()
    return run_stream(
        orders_df,
        partial(update_daily_orders, lake),
        lake.checkpoint("gold", _TABLE_NAME),
        interval,
    )


def update_daily_orders(lake: Lakehouse, raw: DataFrame, batch_id: int) -> None:
    """Recompute the counts for the dates affected by a batch, dropping groups that have no orders left."""
    schema = f"order_date date, order_status string, ingestion_ts timestamp_ntz, orders bigint, {MONTH_COLUMN} date"
    ledger = Table(
        lake.spark,
        lake.state_path(f"{_TABLE_NAME}_ledger"),
        f"{schema}, {BATCH_ID} bigint",
    )
    ledger_partition = Table(
        lake.spark, ledger.partition(BATCH_ID, batch_id).path, schema
    )
    _update_order_groups(lake, raw, ledger_partition)
    # Safe to collect: there is at most one row per calendar date.
    dates = [
        date
        for (date,) in ledger_partition.read().select("order_date").distinct().collect()
    ]
    if not dates:
        return
    months = {date.replace(day=1) for date in dates}
    month_filter = col(MONTH_COLUMN).isin(months)
    date_filter = col("order_date").isin(dates)
    net_counts_df = (
        ledger.read()
        .filter(month_filter & date_filter)
        .groupBy(MONTH_COLUMN, *_ORDER_STATE_COLUMNS)
        .agg(F.sum("orders").alias("orders"))
    )
    recomputed_df = (
        net_counts_df.filter("orders > 0")
        .groupBy(MONTH_COLUMN, "order_date", "order_status")
        .agg(
            F.sum("orders").alias("order_count"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
        )
    )
    mart = live_daily_orders_table(lake)
    mart.finish_interrupted_write()
    output_df = (
        mart.read().filter(month_filter & ~date_filter).unionByName(recomputed_df)
    )
    mart.replace_partitions(
        output_df.hint("rebalance", MONTH_COLUMN), MONTH_COLUMN, clear=months
    )


def _update_order_groups(
    lake: Lakehouse, raw: DataFrame, ledger_partition: Table
) -> None:
    """Write the batch's count deltas to `ledger_partition`, then upsert each order's group into the state table.

    A retry may find some orders already updated, so it does not overwrite deltas committed by an earlier attempt.
    """

    def write_deltas(changes_df: DataFrame) -> None:
        if files.exists(lake.spark, f"{ledger_partition.path}/_SUCCESS"):
            return
        sign_by_column = {"stored": -1, "merged": 1}
        delta_rows = explode_rows(
            {"row": col(column), "orders": lit(sign)}
            for column, sign in sign_by_column.items()
        )
        deltas = (
            changes_df.select(delta_rows)
            .filter(isnotnull("row"))
            .select("row.*", "orders")
            .groupBy(*_ORDER_STATE_COLUMNS)
        )
        deltas = deltas.agg(F.sum("orders").alias("orders")).withColumn(
            MONTH_COLUMN, period_start("order_date", "month")
        )
        deltas.hint("rebalance", MONTH_COLUMN).write.mode("overwrite").parquet(
            ledger_partition.path, partitionBy=MONTH_COLUMN
        )

    batch = lake.conformed(ORDERS, raw)
    ordering = batch.arrival_order("order_status", "order_purchase_timestamp")
    updates_df = batch.current(
        "order_id", "order_status", "order_purchase_timestamp", *ordering
    )
    updates_df = updates_df.withColumn(
        "order_date", to_date("order_purchase_timestamp")
    ).drop("order_purchase_timestamp")
    state_table = Table(
        lake.spark,
        lake.state_path(_TABLE_NAME),
        to_ddl(dict(updates_df.dtypes) | {PERIOD_COLUMN: "date"}),
    )
    period = lake.period_of("ingestion_ts")
    upsert(
        state_table,
        updates_df,
        ["order_id"],
        period,
        update_if=is_later(ordering),
        keys_are_unique=True,
        before_write=write_deltas,
    )
