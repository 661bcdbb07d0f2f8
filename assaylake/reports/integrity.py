"""Cross-row integrity reports: orphaned foreign keys, payment reconciliation and price outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from assaylake.functions.columns import to_money, explode_rows, total
from assaylake.operators.frames import lookup_join, union_all
from assaylake.operators.quantiles import value_at, value_counts, with_ranks
from assaylake.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    SOURCES,
    Source,
)
from assaylake.sources.literals import create_literal_df
from assaylake.tables import Tables

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    (ORDERS, "customer_id", CUSTOMERS),
    (ITEMS, "order_id", ORDERS),
    (PAYMENTS, "order_id", ORDERS),
    (REVIEWS, "order_id", ORDERS),
    (ITEMS, "product_id", PRODUCTS),
    (ITEMS, "seller_id", SELLERS),
    (PRODUCTS, "product_category_name", CATEGORIES),
    (CUSTOMERS, "customer_zip_code_prefix", GEOLOCATION),
    (SELLERS, "seller_zip_code_prefix", GEOLOCATION),
)


def orphan_counts(tables: Tables) -> DataFrame:
    """Count the rows an inner join would drop for each foreign key in the silver star schema.

    The silver tables are not joined. Each is scanned once for its primary and foreign keys, which are counted by value.
    """
    is_orphan = isnotnull("key") & ~col("known")
    relation_counts = (
        union_all(_extract_relation_keys(tables, source) for source in SOURCES)
        .groupBy("key", "relation")
        .agg(
            count_if(~col("by_parent")).alias("rows"),
            bool_or("by_parent").alias("known"),
        )
        .groupBy("relation")
        .agg(
            total("rows").alias("child_rows"),
            total("rows", where=isnull("key")).alias("null_rows"),
            total("rows", where=is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    relation_rows = (
        {"relation": relation_id, "child": child.name, "parent": parent.name}
        for relation_id, (child, _, parent) in enumerate(FOREIGN_KEYS)
    )
    relations = create_literal_df(
        tables.spark, relation_rows, "relation int, child string, parent string"
    )
    return (
        relations.join(relation_counts, "relation", "left").fillna(0).drop("relation")
    )


def unbalanced_orders(tables: Tables) -> DataFrame:
    """Return orders whose payments do not match item prices plus freight, or that lack either items or payments."""
    charge = col("price") + zeroifnull("freight_value")
    billed_totals = (
        tables.silver(ITEMS)
        .groupBy("order_id")
        .agg(to_money(F.sum(charge), 22).alias("billed"))
    )
    paid_totals = (
        tables.silver(PAYMENTS)
        .groupBy("order_id")
        .agg(to_money(F.sum("payment_value"), 22).alias("paid"))
    )
    difference = to_money(zeroifnull("paid") - zeroifnull("billed"), 22)
    finding = (
        when(isnull("billed"), "no_items")
        .when(isnull("paid"), "no_payments")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        billed_totals.join(paid_totals, "order_id", "full")
        .filter(~equal_null("billed", "paid"))
        .join(tables.silver(ORDERS, "order_id", "order_status"), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "billed",
            "paid",
            difference.alias("difference"),
            finding.alias("finding"),
        )
    )


def outlying_prices(tables: Tables, factor: int = 5, min_items: int = 5) -> DataFrame:
    """Return items priced above `median * factor` or below `median / factor`, using each product's exact median."""
    items = tables.silver(ITEMS, "order_id", "order_item_id", "product_id", "price")
    middle_values_sum = value_at((col("n") - 1) / 2) + value_at(col("n") / 2)
    price_counts = value_counts(
        items.withColumnRenamed("price", "value"), ["product_id"]
    )
    stats = (
        with_ranks(price_counts, "product_id")
        .groupBy("product_id")
        .agg(
            (middle_values_sum / 2).cast("decimal(11,3)").alias("median_price"),
            F.max("n").alias("product_items"),
            F.min("value").alias("cheapest"),
            F.max("value").alias("dearest"),
        )
    )
    median = col("median_price")

    def is_outlier(low_column: str, high_column: str) -> Column:
        return (col(high_column) > median * factor) | (
            col(low_column) * factor < median
        )

    candidates = stats.filter(
        (col("product_items") >= min_items)
        & (median > 0)
        & is_outlier("cheapest", "dearest")
    )
    direction = when(col("price") > median, "high").otherwise("low")
    return (
        lookup_join(items, candidates, "product_id", how="inner")
        .filter(is_outlier("price", "price"))
        .select(
            *items.columns,
            "median_price",
            "product_items",
            direction.alias("direction"),
        )
    )


def _extract_relation_keys(tables: Tables, source: Source) -> DataFrame:
    """Unpivot a table's primary and foreign keys into `key` rows tagged by `relation`, an index into `FOREIGN_KEYS`."""
    primary_key = tables.contract(source).key[0]
    join_keys = [
        (relation_id, primary_key if source == parent else column, source == parent)
        for relation_id, (child, column, parent) in enumerate(FOREIGN_KEYS)
        if source in (child, parent)
    ]
    key_rows = explode_rows(
        {"relation": lit(relation_id), "key": col(column), "by_parent": lit(is_parent)}
        for relation_id, column, is_parent in join_keys
    )
    return tables.silver(
        source, *dict.fromkeys(column for _, column, _ in join_keys)
    ).select(key_rows)
