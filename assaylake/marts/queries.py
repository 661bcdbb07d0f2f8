"""Queries that build each mart from an archive, write it to a scratch lakehouse's gold layer and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.lakehouse import Lakehouse
from assaylake.marts.catalog import refresh_mart
from assaylake.tables import Archive


def gold_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per purchase day and current status."""
    return refresh_mart(
        Lakehouse.scratch(spark), "daily_orders", Archive(spark, data_dir)
    )


def gold_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and 95th percentile of days to delivery per purchase week."""
    return refresh_mart(
        Lakehouse.scratch(spark), "delivery_performance", Archive(spark, data_dir)
    )


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and freight per purchase day and order status."""
    return refresh_mart(
        Lakehouse.scratch(spark), "daily_revenue", Archive(spark, data_dir)
    )


def gold_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month and category, with all subtotals."""
    return refresh_mart(
        Lakehouse.scratch(spark), "category_revenue", Archive(spark, data_dir)
    )


def gold_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment volume, installments and value share per month and payment type."""
    return refresh_mart(
        Lakehouse.scratch(spark), "payment_methods", Archive(spark, data_dir)
    )


def gold_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders delivered by their estimated date, per week and customer state."""
    return refresh_mart(
        Lakehouse.scratch(spark), "on_time_rate", Archive(spark, data_dir)
    )


def gold_review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume and mean rating per month and category."""
    return refresh_mart(
        Lakehouse.scratch(spark), "review_ratings", Archive(spark, data_dir)
    )


def gold_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, late carrier handovers and ratings per seller, ranked by revenue within each state."""
    return refresh_mart(
        Lakehouse.scratch(spark), "seller_scorecard", Archive(spark, data_dir)
    )


def gold_order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per order, for BI tools."""
    return refresh_mart(
        Lakehouse.scratch(spark), "order_wide", Archive(spark, data_dir)
    )


def gold_shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average distance, freight and delivery time by seller state and customer state."""
    return refresh_mart(
        Lakehouse.scratch(spark), "shipping_lanes", Archive(spark, data_dir)
    )


def gold_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and overdue order counts at the end of each day."""
    return refresh_mart(
        Lakehouse.scratch(spark), "order_backlog", Archive(spark, data_dir)
    )


def gold_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention by first-purchase month."""
    return refresh_mart(
        Lakehouse.scratch(spark), "customer_cohorts", Archive(spark, data_dir)
    )


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return refresh_mart(
        Lakehouse.scratch(spark), "top_products", Archive(spark, data_dir)
    )
