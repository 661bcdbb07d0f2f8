"""Entry points for running the operational reports against an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.lakehouse import Lakehouse
from assaylake.reports import (
    arrivals,
    changes,
    dimensions,
    integrity,
    landing,
    rejects,
    sketches,
)
from assaylake.sources.feeds import ITEMS
from assaylake.tables import Archive


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each hard rule across all nine raw tables."""
    return rejects.rule_counts(Archive(spark, data_dir))


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether rejected rows were later corrected upstream or left the silver record stale or missing."""
    return rejects.recovery(Archive(spark, data_dir))


def quarantine_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 rejected rows per feed and reason."""
    return rejects.audit_sample(Archive(spark, data_dir))


def conform_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the strings cast to null in each column and report the most frequent unparseable value."""
    return rejects.cast_losses(Archive(spark, data_dir))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys in silver."""
    return integrity.orphan_counts(Archive(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not match item prices plus freight."""
    return integrity.unbalanced_orders(Archive(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers for each product, such as prices with a misplaced decimal point."""
    return integrity.outlying_prices(Archive(spark, data_dir))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes, empty files and resent files in each landing folder."""
    return landing.inventory(Archive(spark, data_dir).landing_files())


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files whose headers have added, missing or moved columns."""
    return landing.header_drift(Archive(spark, data_dir).landing_files())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order events by counting the rows each watermark delay would drop."""
    return arrivals.lateness(Archive(spark, data_dir))


def arrival_lag_behind_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long before or after their order items, payments and reviews arrive."""
    return arrivals.lag_behind_order(Archive(spark, data_dir))


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's daily volume, flagging empty days, drops and spikes."""
    return arrivals.volume_anomalies(Archive(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages longer than a day, with the row count of each catch-up load."""
    return arrivals.outages(Archive(spark, data_dir))


def feed_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distributions of order status, payment type and review score."""
    return changes.distribution_drift(Archive(spark, data_dir))


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by outcome for each daily upsert into silver items."""
    return changes.change_counts(Archive(spark, data_dir))


def dim_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, changed and removed keys per dimension snapshot, including deletes that silver never applies."""
    return dimensions.snapshot_changes(Archive(spark, data_dir))


def orders_with_customer_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's location as of the purchase time."""
    return dimensions.customer_at_purchase(Archive(spark, data_dir))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city's spelling variants to one preferred spelling per state."""
    return dimensions.city_spellings(Archive(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into one identity when they are linked by a shared person ID in any snapshot."""
    return dimensions.identity_groups(Archive(spark, data_dir))


def geolocation_robust_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a centre for each zip prefix that is robust to outlier coordinates."""
    return dimensions.robust_centres(Archive(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and overall percentiles of delivery time in hours, using bounded memory."""
    return sketches.delivery_percentiles(Archive(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which sellers, products, customers and zip prefixes account for at least 1% of their table."""
    return sketches.hot_keys(Archive(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct orders, products and sellers in raw items from stored daily sketches."""
    target = sketches.key_sketches_table(Lakehouse.scratch(spark), ITEMS)
    sketches.store_key_sketches(
        target,
        Archive(spark, data_dir).raw(ITEMS),
        ["order_id", "product_id", "seller_id"],
    )
    return sketches.estimate_distinct_counts(target.read())


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late and corrected orders changed the published daily counts between nightly runs."""
    return changes.restatements(Archive(spark, data_dir))
