"""Source definitions for the marketplace exports: four event feeds and five dimensions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from assaylake.functions.columns import to_ddl

# Ingestion metadata on every raw row: when it was first ingested and from which file.
ARRIVAL_TYPES = {"ingestion_ts": "timestamp_ntz", "source_file": "string"}
ARRIVAL_COLUMNS = tuple(ARRIVAL_TYPES)


@dataclass(frozen=True)
class Source:
    """A marketplace export. Columns not in `numbers` are strings, to preserve leading zeros and malformed values."""

    name: str
    raw_table: str
    silver_table: str
    columns: tuple[str, ...]
    numbers: tuple[str, ...] = ()

    @property
    def asset(self) -> str:
        return f"silver.{self.silver_table}"

    @property
    def types(self) -> dict[str, str]:
        return {
            name: "double" if name in self.numbers else "string"
            for name in self.columns
        }

    @property
    def raw_types(self) -> dict[str, str]:
        return self.types | ARRIVAL_TYPES

    @property
    def raw_schema(self) -> str:
        return to_ddl(self.raw_types)


ORDERS = Source(
    name="orders",
    raw_table="raw_orders",
    silver_table="fact_orders",
    columns=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
)
ITEMS = Source(
    name="order_items",
    raw_table="raw_order_items",
    silver_table="fact_order_items",
    columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
)
PAYMENTS = Source(
    name="order_payments",
    raw_table="raw_order_payments",
    silver_table="fact_order_payments",
    columns=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
)
REVIEWS = Source(
    name="order_reviews",
    raw_table="raw_order_reviews",
    silver_table="fact_order_reviews",
    columns=(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
)
CUSTOMERS = Source(
    name="customer",
    raw_table="raw_customers",
    silver_table="dim_customer",
    columns=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
)
PRODUCTS = Source(
    name="product",
    raw_table="raw_products",
    silver_table="dim_product",
    columns=(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
)
SELLERS = Source(
    name="seller",
    raw_table="raw_sellers",
    silver_table="dim_seller",
    columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
)
GEOLOCATION = Source(
    name="geolocation",
    raw_table="raw_geolocation",
    silver_table="dim_geolocation",
    columns=(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    numbers=("geolocation_lat", "geolocation_lng"),
)
CATEGORIES = Source(
    name="category",
    raw_table="raw_categories",
    silver_table="dim_category",
    columns=("product_category_name", "product_category_name_english"),
)

EVENT_FEEDS = (ORDERS, ITEMS, PAYMENTS, REVIEWS)
DIMENSIONS = (CUSTOMERS, PRODUCTS, SELLERS, GEOLOCATION, CATEGORIES)
SOURCES = EVENT_FEEDS + DIMENSIONS


def select_sources(
    names: Iterable[str] | None, sources: tuple[Source, ...]
) -> tuple[Source, ...]:
    """Return the named sources, or all of them if `names` is None. Raise ValueError for unknown names."""
    sources_by_name = {source.name: source for source in sources}
    requested_names = list(dict.fromkeys(sources_by_name if names is None else names))
    if unknown_names := [
        name for name in requested_names if name not in sources_by_name
    ]:
        raise ValueError(
            f"unknown sources {unknown_names}; choose from {list(sources_by_name)}"
        )
    return tuple(sources_by_name[name] for name in requested_names)
