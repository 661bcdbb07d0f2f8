"""Seller and customer marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, months_between

from assaylake.functions.columns import to_money, safe_divide, total
from assaylake.marts.orders import purchase_period
from assaylake.marts.products import is_valid_score
from assaylake.operators.frames import lookup_join
from assaylake.operators.quantiles import value_counts, with_ranks
from assaylake.session import materialize
from assaylake.sources.feeds import CUSTOMERS, ITEMS, ORDERS, REVIEWS, SELLERS
from assaylake.tables import Tables


def seller_scorecard(tables: Tables) -> DataFrame:
    """Compute sales, late carrier handovers and ratings per seller, ranked by revenue within each state.

    Sellers are heavily skewed toward one state, so ranks are derived from revenue value counts, not a single window.
    """
    seller_metrics = _aggregate_seller_metrics(tables)
    seller_states = tables.silver(SELLERS, "seller_id", "seller_state")
    sellers = materialize(
        seller_states.join(seller_metrics, "seller_id", "right").fillna(
            "unknown", ["seller_state"]
        )
    )

    revenue_counts = value_counts(
        sellers.withColumnRenamed("revenue", "value"), ["seller_state"]
    )
    higher_revenue_count = col("n") - col("below") - col("copies")
    ranks = with_ranks(revenue_counts, "seller_state").select(
        "seller_state",
        col("value").alias("revenue"),
        (higher_revenue_count + 1).cast("int").alias("state_rank"),
    )
    return lookup_join(sellers, ranks, "seller_state", "revenue").select(
        *sellers.columns, "state_rank"
    )


def customer_cohorts(tables: Tables) -> DataFrame:
    """Compute monthly retention of unique customers by first-purchase month. A customer may have multiple accounts.

    Orders are pre-aggregated by month, so the window processes at most one row per customer and month.
    """
    customers = tables.silver(CUSTOMERS, "customer_id", "customer_unique_id").dropna()
    orders = tables.silver(ORDERS, "customer_id", "order_purchase_timestamp")
    activity = (
        lookup_join(orders, customers, "customer_id", how="inner")
        .groupBy("customer_unique_id", purchase_period("month").alias("month"))
        .agg(count("*").alias("orders"))
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    return (
        activity.groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_persons"), F.sum("orders").alias("order_count"))
        .withColumn(
            "cohort_size",
            F.max("active_persons").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_persons") / col("cohort_size"))
    )


def _aggregate_seller_metrics(tables: Tables) -> DataFrame:
    """Compute seller metrics, pre-aggregating items by seller and order so that each review counts once per seller."""
    ratings = (
        tables.silver(REVIEWS, "order_id", "review_score")
        .filter(is_valid_score("review_score"))
        .groupBy("order_id")
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("scores"))
    )
    orders = tables.silver(ORDERS, "order_id", "order_delivered_carrier_date").join(
        ratings, "order_id", "full"
    )
    items = tables.silver(
        ITEMS, "order_id", "seller_id", "shipping_limit_date", "price"
    )
    is_late = col("order_delivered_carrier_date") > col("shipping_limit_date")
    order_totals = (
        lookup_join(items.filter(isnotnull("seller_id")), orders, "order_id")
        .groupBy("seller_id", "order_id", "reviews", "scores")
        .agg(
            count("*").alias("items"),
            F.sum("price").alias("price"),
            count_if(is_late).alias("late_items"),
        )
    )
    return order_totals.groupBy("seller_id").agg(
        F.sum("items").alias("item_count"),
        count("*").alias("order_count"),
        to_money(F.sum("price")).alias("revenue"),
        F.sum("late_items").alias("late_handover_items"),
        total("reviews").alias("review_count"),
        safe_divide(F.sum("scores"), F.sum("reviews")).alias("avg_score"),
    )
