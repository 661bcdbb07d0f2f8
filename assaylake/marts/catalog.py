"""Registry of marts, keyed by table name."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from assaylake.lakehouse import Lakehouse
from assaylake.marts import delivery, orders, parties, products, revenue
from assaylake.marts.inputs import SurrogateKeySilver, surrogate_keys_are_unique
from assaylake.session import run_concurrently
from assaylake.tables import Tables

MARTS: dict[str, Callable[[Tables], DataFrame]] = {
    "daily_orders": orders.daily_orders,
    "order_backlog": orders.order_backlog,
    "order_wide": orders.order_wide,
    "delivery_performance": delivery.delivery_performance,
    "on_time_rate": delivery.on_time_rate,
    "shipping_lanes": delivery.shipping_lanes,
    "daily_revenue": revenue.daily_revenue,
    "category_revenue": revenue.category_revenue,
    "payment_methods": revenue.payment_methods,
    "top_products": products.top_products,
    "review_ratings": products.review_ratings,
    "seller_scorecard": parties.seller_scorecard,
    "customer_cohorts": parties.customer_cohorts,
}

# Marts that the gold job builds by default.
CORE_MARTS = ("daily_orders", "delivery_performance")

# ID columns that a mart only compares for equality. It must not output them or sort by them.
_INTERNAL_ID_COLUMNS = {
    "order_wide": ("customer_id", "seller_id"),
    "on_time_rate": ("customer_id",),
    "shipping_lanes": ("order_id", "customer_id", "seller_id"),
    "daily_revenue": ("order_id",),
    "category_revenue": ("order_id", "product_id"),
    "payment_methods": ("order_id",),
    "review_ratings": ("order_id", "product_id"),
    "seller_scorecard": ("order_id",),
    "customer_cohorts": ("customer_id",),
}


def prepare_mart_inputs(tables: Tables, marts: Sequence[str]) -> dict[str, Tables]:
    """Return the input tables for each mart, with surrogate keys for internal ID columns shared by multiple marts.

    Each such ID is shuffled as a string once, to check for hash collisions, instead of in every join. Columns with a
    collision remain strings.
    """
    ids_by_mart = {name: set(_INTERNAL_ID_COLUMNS.get(name, ())) for name in marts}
    usage_counts = Counter(column for ids in ids_by_mart.values() for column in ids)
    shared_ids = [column for column, count in usage_counts.items() if count > 1]
    unique_flags = run_concurrently(
        tables.spark,
        lambda column: surrogate_keys_are_unique(tables, column),
        shared_ids,
    )
    ids_to_hash = {
        column
        for column, is_unique in zip(shared_ids, unique_flags, strict=True)
        if is_unique
    }
    return {
        name: (
            SurrogateKeySilver(tables, ids & ids_to_hash)
            if ids & ids_to_hash
            else tables
        )
        for name, ids in ids_by_mart.items()
    }


def build_mart(name: str, tables: Tables) -> DataFrame:
    if name not in MARTS:
        raise ValueError(f"unknown mart {name!r}; choose from {list(MARTS)}")
    return MARTS[name](tables)


def refresh_mart(lake: Lakehouse, name: str, tables: Tables | None = None) -> DataFrame:
    """Overwrite a gold table's data and schema from `tables` or the lakehouse's silver layer; return the stored table.

    If the build fails, the existing table is left unchanged.
    """
    return lake.table("gold", name).swap(build_mart(name, tables or lake))
