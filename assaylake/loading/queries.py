"""Queries that run each batch load against an archive in a scratch lakehouse and read back the resulting tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaylake.contracts import load_contract
from assaylake.lakehouse import Lakehouse
from assaylake.loading.bronze import refresh_dimension, list_snapshot_folders
from assaylake.loading.exports import restore_export
from assaylake.loading.history import get_history_table, load_history
from assaylake.loading.inspection import (
    audit_silver,
    summarise_bronze,
    union_silver_and_quarantine,
    read_silver_business_columns,
)
from assaylake.loading.legacy import LEGACY_REVIEWS, load_legacy_reviews
from assaylake.loading.progress import (
    METADATA_COLUMNS,
    merge_progress,
    get_progress_table,
)
from assaylake.loading.rebuild import rebuild_silver
from assaylake.loading.release import release_quarantine
from assaylake.loading.replay import count_landed_rows, replay
from assaylake.loading.silver import SilverLoader
from assaylake.operators.conform import business_columns
from assaylake.operators.dedupe import latest_per_key
from assaylake.operators.merge import PERIOD_COLUMN
from assaylake.operators.quarantine import REASON_COLUMN
from assaylake.session import run_concurrently
from assaylake.sources.deliveries import split_into_deliveries, split_first_snapshot
from assaylake.sources.feeds import (
    ARRIVAL_COLUMNS,
    CATEGORIES,
    CUSTOMERS,
    DIMENSIONS,
    EVENT_FEEDS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Source,
)
from assaylake.tables import Archive


def replay_events_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the four event exports in 7-day windows, and count the rows in each landing folder."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    run_concurrently(
        spark, lambda feed: restore_export(archive, lake, feed), EVENT_FEEDS
    )
    return count_landed_rows(lake, replay(lake))


def bronze_load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each bronze dimension from its CSV snapshots in order, and summarise the columns of the final tables."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)

    def load_dimension(dimension: Source) -> None:
        restore_export(archive, lake, dimension)
        for snapshot_path in list_snapshot_folders(lake, dimension).values():
            refresh_dimension(lake, dimension.name, snapshot_path)

    run_concurrently(spark, load_dimension, DIMENSIONS)
    return summarise_bronze(lake, DIMENSIONS, "dimension")


def silver_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current values of every customer account that appears in any snapshot."""
    return _load_silver_dimension(Archive(spark, data_dir), CUSTOMERS)


def silver_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current category and typed measurements of every product."""
    return _load_silver_dimension(Archive(spark, data_dir), PRODUCTS)


def silver_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current address of every seller."""
    return _load_silver_dimension(Archive(spark, data_dir), SELLERS)


def silver_dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean location of each zip prefix in the latest snapshot that has it."""
    return _load_silver_dimension(Archive(spark, data_dir), GEOLOCATION)


def silver_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current English name of every category."""
    return _load_silver_dimension(Archive(spark, data_dir), CATEGORIES)


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer SCD Type 2 history and return every version with its validity period."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    for snapshots_df in split_first_snapshot(archive.raw(CUSTOMERS)):
        load_history(lake, CUSTOMERS, snapshots_df)
    return get_history_table(lake, CUSTOMERS).read().drop(PERIOD_COLUMN)


def dedupe_latest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row and the row count for each item key, comparing keys as strings."""
    archive = Archive(spark, data_dir)
    return latest_per_key(
        archive.raw(ITEMS),
        archive.contract(ITEMS).key,
        ARRIVAL_COLUMNS,
        count_as="versions",
    )


def quarantine_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine order rows that violate a hard rule, and return each with the first rule it failed."""
    loader = SilverLoader(Lakehouse.scratch(spark), ORDERS)
    loader.quarantine(loader.conform(Archive(spark, data_dir).raw(ORDERS)), batch_id=0)
    return loader.rejects.read().select(
        *business_columns(ORDERS.columns, loader.contract),
        REASON_COLUMN,
        *ARRIVAL_COLUMNS,
    )


def quarantine_misquoted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy review files, and return each row with its source file and destination table."""
    lake = Lakehouse.scratch(spark)
    load_legacy_reviews(
        lake, Archive(spark, data_dir).landing_files(LEGACY_REVIEWS), batch_id=0
    )
    return union_silver_and_quarantine(lake, REVIEWS, "source_file").withColumnRenamed(
        "source_file", "file_path"
    )


def merge_orders_forward_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order at the highest stage it has reached, with the number of stale rows rejected."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    for batch_id, batch_df in enumerate(split_into_deliveries(archive.raw(ORDERS), 2)):
        merge_progress(lake, batch_df, batch_id)
    return get_progress_table(lake).read().drop(*METADATA_COLUMNS)


def silver_rebuild_with_new_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver with rules that reject timestamps before the purchase, and return the orders that change."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    lake.bronze_table(ORDERS).append(archive.raw(ORDERS))
    SilverLoader(lake, ORDERS)(lake.raw(ORDERS), batch_id=0)
    changes_df = rebuild_silver(
        lake, ORDERS, load_contract("amendments", "orders_in_time_order")
    )
    return changes_df.select(
        "order_id",
        "reason",
        "outcome",
        col("old.order_status").alias("old_status"),
        col("new.order_status").alias("new_status"),
        col("new.ingestion_ts").alias("new_ingestion_ts"),
    )


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that are missing, duplicated, stale or surplus in the archived `stored_silver_orders` table."""
    archive = Archive(spark, data_dir)
    return audit_silver(archive, ORDERS, archive.read("stored_silver_orders"))


def quarantine_release_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined payments with decimal commas allowed in amounts, and return the outcome for each."""
    lake = Lakehouse.scratch(spark)
    SilverLoader(lake, PAYMENTS)(Archive(spark, data_dir).raw(PAYMENTS), batch_id=0)
    strict_contract = lake.contract(PAYMENTS)
    columns = tuple(
        replace(column, decimal_comma=column.name == "payment_value")
        for column in strict_contract.columns
    )
    outcomes_df = release_quarantine(
        lake, PAYMENTS, replace(strict_contract, columns=columns)
    )
    silver_value = col("silver.payment_value").alias("silver_value")
    return outcomes_df.select(
        *strict_contract.key, "payment_value", "ingestion_ts", "outcome", silver_value
    )


def _load_silver_dimension(archive: Archive, dimension: Source) -> DataFrame:
    lake = Lakehouse.scratch(archive.spark)
    loader = SilverLoader(lake, dimension)
    for snapshots_df in split_first_snapshot(archive.raw(dimension)):
        loader.load_snapshots(snapshots_df)
    return read_silver_business_columns(lake, dimension)
