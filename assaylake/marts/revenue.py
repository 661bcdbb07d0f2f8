"""Revenue and payment marts. Amounts are exact and include outliers, which the quality gates are meant to detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, grouping, row_number, when

from assaylake.functions.columns import to_money, safe_divide, total
from assaylake.functions.times import month_label
from assaylake.marts.orders import purchase_period
from assaylake.marts.products import with_category
from assaylake.sources.feeds import ITEMS, ORDERS, PAYMENTS
from assaylake.tables import Tables


def daily_revenue(tables: Tables) -> DataFrame:
    """Compute revenue and freight per purchase day and order status. Order counts include orders without items."""
    order_totals = (
        tables.silver(ITEMS, "order_id", "price", "freight_value")
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight_value"),
        )
    )
    return (
        tables.silver(ORDERS, "order_id", "order_status", "order_purchase_timestamp")
        .join(order_totals, "order_id", "left")
        .groupBy(purchase_period("day").alias("order_date"), "order_status")
        .agg(
            count("*").alias("order_count"),
            total("items").alias("item_count"),
            to_money(F.sum("price")).alias("revenue"),
            to_money(F.sum("freight_value")).alias("freight"),
        )
        .withColumn("avg_order_revenue", safe_divide("revenue", "order_count"))
    )


def category_revenue(tables: Tables) -> DataFrame:
    """Compute revenue by month and category, with all subtotals.

    Each order belongs to one month and has one row per category. Counting rows (only each order's first row when
    rolling up categories) gives exact distinct order counts without a count distinct at each of the four grains.
    """
    order_category_totals = (
        with_category(tables.silver(ITEMS, "order_id", "product_id", "price"), tables)
        .groupBy("order_id", "category")
        .agg(count("*").alias("items"), F.sum("price").alias("price"))
        .join(_order_months(tables), "order_id")
        .withColumn(
            "first_of_order",
            row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1,
        )
    )
    month_category_totals = order_category_totals.groupBy(
        month_label("order_month").alias("period"), "category"
    ).agg(
        F.sum("items").alias("items"),
        F.sum("price").alias("price"),
        count("*").alias("baskets"),
        count_if("first_of_order").alias("first_baskets"),
    )
    is_all_months = grouping("period") == 1
    is_all_categories = grouping("category") == 1
    grain = (
        when(is_all_months & is_all_categories, "total")
        .when(is_all_months, "category")
        .when(is_all_categories, "month")
        .otherwise("month_category")
    )
    return (
        month_category_totals.cube("period", "category")
        .agg(
            grain.alias("grain"),
            F.sum("items").alias("item_count"),
            when(is_all_categories, F.sum("first_baskets"))
            .otherwise(F.sum("baskets"))
            .alias("order_count"),
            to_money(F.sum("price")).alias("revenue"),
        )
        .fillna("all", ["period", "category"])
        .select("grain", "period", "category", "item_count", "order_count", "revenue")
    )


def payment_methods(tables: Tables) -> DataFrame:
    """Compute payment volume, installments and share of monthly value, per purchase month and payment type."""
    payment_totals = (
        tables.silver(
            PAYMENTS,
            "order_id",
            "payment_type",
            "payment_installments",
            "payment_value",
        )
        .fillna("unknown", ["payment_type"])
        .groupBy("order_id", "payment_type")
        .agg(
            count("*").alias("payments"),
            F.sum("payment_value").alias("paid"),
            F.sum("payment_installments").alias("installments"),
            count("payment_installments").alias("with_installments"),
        )
    )
    return (
        payment_totals.join(_order_months(tables), "order_id")
        .groupBy("order_month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("order_count"),
            to_money(F.sum("paid")).alias("total_value"),
            safe_divide(F.sum("installments"), F.sum("with_installments")).alias(
                "avg_installments"
            ),
        )
        .withColumn(
            "value_share",
            safe_divide(
                "total_value",
                F.sum("total_value").over(Window.partitionBy("order_month")),
            ),
        )
    )


def _order_months(tables: Tables) -> DataFrame:
    orders = tables.silver(ORDERS, "order_id", "order_purchase_timestamp")
    return orders.select("order_id", purchase_period("month").alias("order_month"))
