"""Delivery marts: delivery time, on-time rate and shipping distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    percentile,
    when,
)

from assaylake.functions.columns import safe_divide
from assaylake.functions.geo import great_circle_km, is_in_country_bounds
from assaylake.marts.orders import purchase_period
from assaylake.operators.frames import lookup_join
from assaylake.sources.feeds import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    SELLERS,
    Source,
)
from assaylake.tables import Tables


def delivery_performance(tables: Tables) -> DataFrame:
    """Compute the mean and exact 95th percentile of days to delivery per purchase week.

    `percentile` keeps one counter per distinct value. Values are whole days, so state does not grow with order volume.
    """
    return (
        tables.silver(ORDERS, "order_purchase_timestamp", "days_to_delivery")
        .filter(isnotnull("days_to_delivery"))
        .groupBy(purchase_period("week").cast("timestamp_ntz").alias("week_start"))
        .agg(
            avg("days_to_delivery").alias("avg_days_to_delivery"),
            percentile("days_to_delivery", 0.95).alias("p95_days_to_delivery"),
            count("days_to_delivery").alias("delivered_orders"),
        )
    )


def on_time_rate(tables: Tables) -> DataFrame:
    """Compute the share of orders delivered by their estimated date, per purchase week and customer state."""
    orders = tables.silver(ORDERS).withColumns(
        {"week_start": purchase_period("week"), "days_late": days_late()}
    )
    customer_states = tables.silver(CUSTOMERS, "customer_id", "customer_state")
    is_on_time = col("days_late") <= 0
    return (
        lookup_join(
            orders.filter(isnotnull("days_late")), customer_states, "customer_id"
        )
        .fillna("unknown", ["customer_state"])
        .groupBy("week_start", "customer_state")
        .agg(
            count("*").alias("delivered_orders"),
            count_if(is_on_time).alias("on_time_orders"),
            (count_if(is_on_time) / count("*")).alias("on_time_rate"),
            avg(when(~is_on_time, col("days_late"))).alias("avg_days_late"),
        )
    )


def shipping_lanes(tables: Tables) -> DataFrame:
    """Compute average distance, freight and delivery time per item, by seller state and customer state."""
    locations = tables.silver(
        GEOLOCATION, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    )
    locations = locations.filter(
        is_in_country_bounds("geolocation_lat", "geolocation_lng")
    )
    orders = tables.silver(ORDERS, "order_id", "customer_id", "days_to_delivery")
    orders = lookup_join(
        orders,
        with_coordinates(tables, CUSTOMERS, locations),
        "customer_id",
        how="inner",
    )
    items = tables.silver(ITEMS, "order_id", "seller_id", "freight_value")
    items = lookup_join(
        items, with_coordinates(tables, SELLERS, locations), "seller_id", how="inner"
    )
    return (
        lookup_join(items, orders, "order_id", how="inner")
        .withColumn("km", shipping_km())
        .fillna("unknown", ["seller_state", "customer_state"])
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("item_count"),
            count("km").alias("located_items"),
            avg("km").alias("avg_km"),
            safe_divide(F.sum("freight_value"), count("freight_value")).alias(
                "avg_freight"
            ),
            avg("days_to_delivery").alias("avg_days_to_delivery"),
        )
    )


def with_coordinates(tables: Tables, source: Source, locations: DataFrame) -> DataFrame:
    """Return customers or sellers with their state and the coordinates for their zip prefix from `locations`."""
    key, zip_prefix, state, lat, lng = (
        f"{source.name}_{suffix}"
        for suffix in ("id", "zip_code_prefix", "state", "lat", "lng")
    )
    locations = locations.select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    )
    geocoded_df = lookup_join(
        tables.silver(source), locations.toDF(zip_prefix, lat, lng), zip_prefix
    )
    return geocoded_df.select(key, state, lat, lng)


def days_late() -> Column:
    """Return the number of calendar days from an order's estimated delivery date to its actual delivery date."""
    return datediff("order_delivered_customer_date", "order_estimated_delivery_date")


def shipping_km() -> Column:
    """Return the great-circle distance from seller to customer, using the columns added by `with_coordinates`."""
    return great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
