"""Product and category marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, row_number

from assaylake.functions.columns import to_money, safe_divide
from assaylake.functions.times import period_start
from assaylake.operators.frames import lookup_join
from assaylake.session import materialize
from assaylake.sources.feeds import CATEGORIES, ITEMS, PRODUCTS, REVIEWS
from assaylake.tables import Tables


def is_valid_score(score_column: str) -> Column:
    return col(score_column).between(1, 5)


def is_low(score_column: str) -> Column:
    return col(score_column) <= 2


def get_product_categories(tables: Tables) -> DataFrame:
    """Return every product with its English `category` name, or null if it has none."""
    products = tables.silver(PRODUCTS, "product_id", "product_category_name")
    translated_df = lookup_join(
        products, tables.silver(CATEGORIES), "product_category_name"
    )
    return translated_df.select(
        "product_id", col("product_category_name_english").alias("category")
    )


def with_category(df: DataFrame, tables: Tables) -> DataFrame:
    """Add each row's product `category`, defaulting to 'unknown' if the product, category or translation is missing."""
    return lookup_join(df, get_product_categories(tables), "product_id").fillna(
        "unknown", ["category"]
    )


def top_products(tables: Tables, per_category: int = 10) -> DataFrame:
    """Return the top products by revenue in each category, with their share of total category revenue.

    Spark also applies the rank limit before the shuffle, so only each task's top rows reach the category window.
    """
    items = tables.silver(ITEMS, "product_id", "price")
    sales = items.groupBy("product_id").agg(
        count("*").alias("item_count"), to_money(F.sum("price")).alias("revenue")
    )
    sales = materialize(with_category(sales, tables))
    category_totals = sales.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    rank_window = Window.partitionBy("category").orderBy(desc("revenue"), "product_id")
    return (
        sales.withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= per_category)
        .join(category_totals, "category")
        .withColumn("revenue_share", safe_divide("revenue", "category_revenue"))
        .select(
            "category",
            "product_rank",
            "product_id",
            "item_count",
            "revenue",
            "revenue_share",
        )
    )


def review_ratings(tables: Tables) -> DataFrame:
    """Compute review volume and ratings per month and category. A review counts once for each category in its order.

    Both sides are reduced before the join, so fan-out is bounded by an order's distinct review months and categories.
    """
    review_totals = (
        tables.silver(
            REVIEWS,
            "order_id",
            "review_score",
            "review_comment_message",
            "review_creation_date",
        )
        .filter(is_valid_score("review_score") & isnotnull("review_creation_date"))
        .groupBy(
            "order_id",
            period_start("review_creation_date", "month").alias("review_month"),
        )
        .agg(
            count("*").alias("reviews"),
            F.sum("review_score").alias("scores"),
            count_if(is_low("review_score")).alias("low_reviews"),
            count("review_comment_message").alias("commented"),
        )
    )
    categories = (
        with_category(tables.silver(ITEMS, "order_id", "product_id"), tables)
        .drop("product_id")
        .distinct()
    )
    return (
        review_totals.join(categories, "order_id", "left")
        .fillna("unknown", ["category"])
        .groupBy("review_month", "category")
        .agg(
            F.sum("reviews").alias("review_count"),
            (F.sum("scores") / F.sum("reviews")).alias("avg_score"),
            (F.sum("low_reviews") / F.sum("reviews")).alias("low_share"),
            F.sum("commented").alias("commented"),
        )
    )
