"""Enrich streaming order items with their product category and seller state."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from assaylake.lakehouse import Lakehouse
from assaylake.marts.products import get_product_categories
from assaylake.operators.frames import lookup_join
from assaylake.session import run_concurrently, stage
from assaylake.sources.feeds import ITEMS, SELLERS
from assaylake.sources.table import Table
from assaylake.streaming.runner import run_stream
from assaylake.tables import Tables

_TABLE_NAME = "order_items_enriched"


class Dimensions(NamedTuple):
    products: DataFrame
    sellers: DataFrame


def materialize_dimensions(tables: Tables) -> Dimensions:
    """Snapshot the lookup dimensions, since a running stream cannot read a table whose files are replaced by a merge."""
    dimension_dfs = [
        get_product_categories(tables),
        tables.silver(SELLERS, "seller_id", "seller_state"),
    ]
    return Dimensions(*run_concurrently(tables.spark, stage, dimension_dfs))


def enriched_items_table(lake: Lakehouse) -> Table:
    schema = """order_id string, order_item_id int, product_id string, seller_id string, price decimal(10,2),
                ingestion_ts timestamp_ntz, category string, seller_state string,
                product_known boolean, seller_known boolean"""
    return lake.table("silver", _TABLE_NAME, schema)


def enrich_items(
    lake: Lakehouse, interval: str | None = None, dimensions: Dimensions | None = None
) -> StreamingQuery:
    """Append every valid bronze item with its `category` and `seller_state`.

    Both are looked up in `dimensions`, which defaults to a snapshot of the lakehouse's current dimensions.
    Items with no matching product or seller are flagged rather than dropped.
    """
    products_df, sellers_df = dimensions or materialize_dimensions(lake)
    items_df = lake.conformed_stream(ITEMS).valid
    items_df = lookup_join(
        items_df,
        products_df.select("product_id", "category", lit(True).alias("product_known")),
        "product_id",
    )
    items_df = lookup_join(
        items_df,
        sellers_df.select("seller_id", "seller_state", lit(True).alias("seller_known")),
        "seller_id",
    )
    output_table = enriched_items_table(lake)
    enriched_df = items_df.fillna(False, ["product_known", "seller_known"]).select(
        *output_table.columns
    )
    return run_stream(
        enriched_df, output_table, lake.checkpoint("silver", _TABLE_NAME), interval
    )
