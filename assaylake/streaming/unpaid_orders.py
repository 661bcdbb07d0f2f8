"""Alerts for orders that are not paid by their deadline."""

from __future__ import annotations

import datetime as dt
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, least, when
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.columns import literal, is_true
from assaylake.functions.times import hours_interval
from assaylake.lakehouse import Lakehouse
from assaylake.operators.frames import union_all
from assaylake.session import cached
from assaylake.sources.feeds import ORDERS, PAYMENTS
from assaylake.sources.table import BATCH_ID, Table
from assaylake.streaming.runner import run_stream

PAYMENT_TIMEOUT_HOURS = 72

_TABLE_NAME = "unpaid_orders"
_ALERT_SCHEMA = f"order_id string, first_seen timestamp_ntz, deadline timestamp_ntz, {BATCH_ID} bigint"
_PROGRESS_SCHEMA = (
    f"orders_until timestamp_ntz, payments_until timestamp_ntz, {BATCH_ID} bigint"
)


class _WatermarkState(NamedTuple):
    """The minimum watermark of the two streams at the start (`before`) and end (`now`) of a batch.

    All deadlines in batches before `first_open_batch` have been evaluated, so those batches need not be read again.
    """

    before: dt.datetime | None
    now: dt.datetime | None
    first_open_batch: int


def get_unpaid_orders_table(lake: Lakehouse) -> Table:
    return lake.table("dq", _TABLE_NAME, _ALERT_SCHEMA)


def watch_unpaid_orders(lake: Lakehouse, interval: str | None = None) -> StreamingQuery:
    """Stream bronze orders and payments, each in ingestion order, and alert once both pass an unpaid order's deadline.

    The state holds the first and last ingestion time of each order and of its payments. It is never evicted: a
    payment may arrive long before its order, and later rows for an order must not restart the timeout.
    """
    orders = lake.conformed_stream(ORDERS).valid.select(
        "order_id", col("ingestion_ts").alias("seen")
    )
    payments = lake.conformed_stream(PAYMENTS).valid.select(
        "order_id", col("ingestion_ts").alias("paid")
    )
    state_df = (
        union_all([orders, payments])
        .groupBy("order_id")
        .agg(
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
            F.min("paid").alias("first_paid"),
            F.max("paid").alias("last_paid"),
        )
    )
    return run_stream(
        state_df,
        partial(_emit_alerts, lake),
        lake.checkpoint("dq", _TABLE_NAME),
        interval,
        mode="update",
    )


def _emit_alerts(lake: Lakehouse, updated: DataFrame, batch_id: int) -> None:
    """Alert on unpaid orders whose deadline the watermark passed in this batch, so each is evaluated exactly once."""
    deadlines_table = Table(
        lake.spark,
        lake.state_path(f"{_TABLE_NAME}/watched"),
        f"paid boolean, {_ALERT_SCHEMA}",
    )
    progress_table = Table(
        lake.spark, lake.state_path(f"{_TABLE_NAME}/progress"), _PROGRESS_SCHEMA
    )
    with cached(updated):
        progress_df = updated.agg(
            F.max("last_seen").alias("orders_until"),
            F.max("last_paid").alias("payments_until"),
        )
        progress_table.append_batch(progress_df, batch_id)
        deadlines_table.append_batch(_get_payment_deadlines(updated), batch_id)

    watermark = _get_watermark_state(progress_table, batch_id)
    if watermark.now is None or watermark.now == watermark.before:
        return
    expired_df = deadlines_table.read().filter(
        (col(BATCH_ID) >= watermark.first_open_batch)
        & (col("deadline") < literal(watermark.now))
    )
    if watermark.before is not None:
        expired_df = expired_df.filter(col("deadline") >= literal(watermark.before))
    payment_status_df = expired_df.groupBy("order_id", "first_seen", "deadline").agg(
        bool_or("paid").alias("paid")
    )
    get_unpaid_orders_table(lake).append_batch(
        payment_status_df.filter(~col("paid")).drop("paid"), batch_id
    )


def _get_payment_deadlines(state_df: DataFrame) -> DataFrame:
    """Return each order seen so far, with its `deadline` and whether it is known to be `paid` on time."""
    deadline = col("first_seen") + hours_interval(PAYMENT_TIMEOUT_HOURS)
    paid_on_time = is_true(col("first_paid") <= deadline)
    orders = state_df.filter(isnotnull("first_seen"))
    return orders.select(
        "order_id", "first_seen", deadline.alias("deadline"), paid_on_time.alias("paid")
    )


def _get_watermark_state(progress_table: Table, batch_id: int) -> _WatermarkState:
    def get_min_watermark(max_batch_id: int) -> Column:
        in_range = col(BATCH_ID) <= max_batch_id
        orders_ts, payments_ts = (
            F.max(when(in_range, col(name)))
            for name in ("orders_until", "payments_until")
        )
        return when(
            orders_ts.isNotNull() & payments_ts.isNotNull(),
            least(orders_ts, payments_ts),
        )

    progress_df = progress_table.read()
    previous, current = progress_df.agg(
        get_min_watermark(batch_id - 1), get_min_watermark(batch_id)
    ).first()
    if previous is None:
        return _WatermarkState(None, current, first_open_batch=0)
    open_batches = progress_df.filter(
        col("orders_until") + hours_interval(PAYMENT_TIMEOUT_HOURS) >= literal(previous)
    )
    return _WatermarkState(
        previous, current, first_open_batch=open_batches.agg(F.min(BATCH_ID)).first()[0]
    )
