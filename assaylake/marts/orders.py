"""Order marts: daily counts, open order backlog and a denormalized order table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from assaylake.functions.columns import to_money, explode_rows
from assaylake.functions.times import period_start
from assaylake.operators.frames import lookup_join
from assaylake.sources.feeds import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from assaylake.tables import Tables

# Orders with these statuses will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")


def purchase_period(grain: str) -> Column:
    """Return the start date of the day, week or month in which an order was placed."""
    return period_start("order_purchase_timestamp", grain)


def daily_orders(tables: Tables) -> DataFrame:
    """Count orders per purchase day and current status."""
    return (
        tables.silver(ORDERS, "order_status", "order_purchase_timestamp")
        .groupBy(purchase_period("day").alias("order_date"), "order_status")
        .agg(count("*").alias("order_count"))
    )


def order_backlog(tables: Tables) -> DataFrame:
    """Count open and overdue orders at the end of each day, from the first purchase date to the last.

    To avoid exploding orders into one row per open day, each order emits +1 when it opens or becomes overdue and -1
    when it is delivered. The backlog is the running sum of these deltas, aggregated to one row per day.
    """
    day_window = Window.orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_purchase_date = F.max(when(col("placed") > 0, col("day"))).over(
        unbounded_window
    )
    valid_to = least(date_sub(lead("day").over(day_window), 1), last_purchase_date)
    running_totals = _compute_backlog_deltas(tables).select(
        "day",
        "placed",
        F.sum("opened").over(day_window).alias("open_orders"),
        F.sum("overdue").over(day_window).alias("overdue_orders"),
        valid_to.alias("holds_until"),
    )
    return (
        running_totals.filter(col("day") <= col("holds_until"))
        .withColumn(
            "days_later", explode(sequence(lit(0), datediff("holds_until", "day")))
        )
        .select(
            date_add("day", "days_later").alias("backlog_date"),
            when(col("days_later") == 0, col("placed"))
            .otherwise(0)
            .alias("placed_orders"),
            "open_orders",
            "overdue_orders",
        )
    )


def order_wide(tables: Tables) -> DataFrame:
    """Build one row per order with its customer, items, payments and review, aggregating child tables before joining."""
    orders = (
        tables.silver(ORDERS)
        .join(_aggregate_items_per_order(tables), "order_id", "left")
        .join(_aggregate_payments_per_order(tables), "order_id", "left")
        .join(_get_latest_review_per_order(tables), "order_id", "left")
    )
    customers = tables.silver(
        CUSTOMERS, "customer_id", "customer_unique_id", "customer_state"
    )
    return lookup_join(orders, customers, "customer_id").select(
        "order_id",
        purchase_period("day").alias("order_date"),
        "order_status",
        "days_to_delivery",
        "customer_unique_id",
        "customer_state",
        zeroifnull("item_count").alias("item_count"),
        zeroifnull("seller_count").alias("seller_count"),
        to_money("item_total").alias("item_total"),
        to_money("freight_total").alias("freight_total"),
        zeroifnull("payment_count").alias("payment_count"),
        to_money("paid_total").alias("paid_total"),
        "main_payment_type",
        "review_score",
    )


def _compute_backlog_deltas(tables: Tables) -> DataFrame:
    """Return the `placed` order count and the net `opened` and `overdue` deltas for each `day` with an event."""
    open_date = purchase_period("day")
    delivery_date = to_date("order_delivered_customer_date")
    day_after_estimate = date_add(to_date("order_estimated_delivery_date"), 1)
    overdue_date = when(
        day_after_estimate.isNotNull(), greatest(open_date, day_after_estimate)
    )

    def get_end_date(start_date: Column) -> Column:
        return when(
            start_date.isNotNull() & delivery_date.isNotNull(),
            greatest(start_date, delivery_date),
        )

    def build_delta(
        day: Column, placed: int = 0, opened: int = 0, overdue: int = 0
    ) -> dict[str, Column]:
        return {
            "day": day,
            "placed": lit(placed),
            "opened": lit(opened),
            "overdue": lit(overdue),
        }

    deltas = [
        build_delta(open_date, placed=1, opened=1),
        build_delta(get_end_date(open_date), opened=-1),
        build_delta(overdue_date, overdue=1),
        build_delta(get_end_date(overdue_date), overdue=-1),
    ]
    return (
        tables.silver(ORDERS)
        .filter(~col("order_status").isin(*ABANDONED_STATUSES))
        .select(explode_rows(deltas))
        .filter(isnotnull("day"))
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("placed", "opened", "overdue")))
    )


def _aggregate_items_per_order(tables: Tables) -> DataFrame:
    items = tables.silver(ITEMS)
    return items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        count_distinct("seller_id").alias("seller_count"),
        F.sum("price").alias("item_total"),
        F.sum("freight_value").alias("freight_total"),
    )


def _aggregate_payments_per_order(tables: Tables) -> DataFrame:
    payments = tables.silver(PAYMENTS)
    payment_priority = struct(
        "payment_value", -col("payment_sequential").cast("bigint")
    )
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        F.sum("payment_value").alias("paid_total"),
        max_by("payment_type", payment_priority).alias("main_payment_type"),
    )


def _get_latest_review_per_order(tables: Tables) -> DataFrame:
    reviews = tables.silver(
        REVIEWS, "review_id", "order_id", "review_score", "review_creation_date"
    )
    sort_key = struct("review_creation_date", "review_id")
    return reviews.groupBy("order_id").agg(
        max_by("review_score", sort_key).alias("review_score")
    )
