"""Backfill queries that run each streaming job against an archive in a new lakehouse.

The archive is delivered in a few consecutive batches. After each delivery, the job resumes from its checkpoint,
processes the available data and stops, as in a scheduled run. The result is read back from the job's output tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaylake.functions.columns import typed_null
from assaylake.lakehouse import Lakehouse
from assaylake.loading.bronze import LOAD_FILE
from assaylake.loading.evolving import EvolvingBronzeLoader
from assaylake.loading.inspection import (
    summarise_bronze,
    union_silver_and_quarantine,
    read_silver_business_columns,
)
from assaylake.operators.merge import PERIOD_COLUMN
from assaylake.session import run_concurrently
from assaylake.sources.csv_files import CSV_FILE_SCHEMA, gzip_csv_writer
from assaylake.sources.deliveries import deliver_in_batches
from assaylake.sources.feeds import (
    EVENT_FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Source,
)
from assaylake.sources.table import BATCH_ID, Table
from assaylake.streaming.daily_orders import (
    MONTH_COLUMN,
    live_daily_orders_table,
    maintain_daily_orders,
)
from assaylake.streaming.drill import BEFORE_COMMIT, BEFORE_MERGE, RecoveryDrill
from assaylake.streaming.enriched_items import (
    enrich_items,
    enriched_items_table,
    materialize_dimensions,
)
from assaylake.streaming.ingest import stream_to_bronze, stream_to_silver
from assaylake.streaming.redeliveries import distinct_records_table, drop_redeliveries
from assaylake.streaming.reject_rates import reject_rates_table, watch_reject_rates
from assaylake.streaming.reviewed_deliveries import (
    pair_reviews_with_deliveries,
    reviewed_deliveries_table,
)
from assaylake.streaming.runner import run_stream
from assaylake.streaming.transitions import log_transitions, order_transitions_table
from assaylake.streaming.unpaid_orders import (
    get_unpaid_orders_table,
    watch_unpaid_orders,
)
from assaylake.tables import Archive


def bronze_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four feeds from landing CSV files into bronze, and summarise each loaded column."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    raw_by_folder = {
        lake.landing_folder(feed): archive.raw(feed) for feed in EVENT_FEEDS
    }
    for _ in deliver_in_batches(raw_by_folder, 2, writer=gzip_csv_writer):
        run_concurrently(spark, lambda feed: stream_to_bronze(lake, feed), EVENT_FEEDS)
    return summarise_bronze(lake, EVENT_FEEDS, "feed")


def bronze_ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review files and return all records, preserving embedded commas, quotes and line breaks."""
    loader = EvolvingBronzeLoader(
        Lakehouse.scratch(spark), REVIEWS.name, expected=REVIEWS.columns
    )
    _backfill_files(Archive(spark, data_dir), loader)
    return _read_bronze_records(loader, REVIEWS.columns)


def bronze_evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the payment files and return all records, evolving the bronze schema from the file headers alone."""
    loader = EvolvingBronzeLoader(Lakehouse.scratch(spark), PAYMENTS.name)
    _backfill_files(Archive(spark, data_dir), loader)
    return _read_bronze_records(
        loader, [*PAYMENTS.columns, "currency_code", "terminal_code"]
    )


def bronze_type_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment and review files rejected from bronze for violating a column's inferred type."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    loaders = [
        EvolvingBronzeLoader(lake, feed.name, guard_types=True)
        for feed in (PAYMENTS, REVIEWS)
    ]
    run_concurrently(spark, lambda loader: _backfill_files(archive, loader), loaders)
    payment_violations, review_violations = (loader.breaks.read() for loader in loaders)
    return payment_violations.union(review_violations).drop(BATCH_ID)


def silver_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each order."""
    return _stream_fact_table(Archive(spark, data_dir), ORDERS)


def silver_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each order item."""
    return _stream_fact_table(Archive(spark, data_dir), ITEMS)


def silver_fact_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each payment."""
    return _stream_fact_table(Archive(spark, data_dir), PAYMENTS)


def silver_fact_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review, including late-arriving edits."""
    return _stream_fact_table(Archive(spark, data_dir), REVIEWS)


def silver_restart_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver and quarantined payments after recovering from two mid-batch failures."""
    drill = RecoveryDrill(PAYMENTS, {0: BEFORE_MERGE, 1: BEFORE_COMMIT})
    return union_silver_and_quarantine(
        _backfill(Archive(spark, data_dir), [PAYMENTS], drill.catch_up, parts=3),
        PAYMENTS,
    )


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily orders mart after the stream finishes."""
    lake = _backfill(Archive(spark, data_dir), [ORDERS], maintain_daily_orders, parts=3)
    return live_daily_orders_table(lake).read().drop(MONTH_COLUMN)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated item records with their first ingestion time."""
    lake = _backfill(Archive(spark, data_dir), [ITEMS], drop_redeliveries, parts=3)
    return distinct_records_table(lake, ITEMS).read().drop(BATCH_ID)


def stream_items_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid item rows, enriched with category, seller state and dimension match flags."""
    archive = Archive(spark, data_dir)
    job = partial(enrich_items, dimensions=materialize_dimensions(archive))
    return enriched_items_table(_backfill(archive, [ITEMS], job)).read()


def stream_reviews_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews joined to their order's deliveries within the ingestion-time join window."""
    lake = _backfill(
        Archive(spark, data_dir), [ORDERS, REVIEWS], pair_reviews_with_deliveries
    )
    return reviewed_deliveries_table(lake).read()


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no payment within 72 hours."""
    lake = _backfill(Archive(spark, data_dir), [ORDERS, PAYMENTS], watch_unpaid_orders)
    return get_unpaid_orders_table(lake).read().drop(BATCH_ID)


def stream_order_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order status transition with the hours spent in the previous status."""
    lake = _backfill(Archive(spark, data_dir), [ORDERS], log_transitions, parts=3)
    return order_transitions_table(lake).read().drop(BATCH_ID)


def stream_quarantine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reject rate and alert flag for each feed and 24-hour sliding window."""
    return (
        reject_rates_table(
            _backfill(Archive(spark, data_dir), EVENT_FEEDS, watch_reject_rates)
        )
        .read()
        .drop(PERIOD_COLUMN)
    )


def _backfill(
    archive: Archive,
    feeds: Sequence[Source],
    job: Callable[[Lakehouse], object],
    parts: int = 2,
) -> Lakehouse:
    """Append the archived feeds to bronze in batches with shared time boundaries, running `job` after each batch."""
    lake = Lakehouse.scratch(archive.spark)
    for _ in deliver_in_batches(
        {lake.bronze_table(feed).path: archive.raw(feed) for feed in feeds}, parts
    ):
        job(lake)
    return lake


def _stream_fact_table(archive: Archive, feed: Source) -> DataFrame:
    return read_silver_business_columns(
        _backfill(archive, [feed], lambda lake: stream_to_silver(lake, feed)), feed
    )


def _backfill_files(archive: Archive, loader: EvolvingBronzeLoader) -> None:
    """Stream a feed's archived files in landing order. They stay packed in Parquet to avoid many small files."""
    inbox = Table(
        archive.spark, f"{loader.lake.root}/inbox/{loader.feed}", CSV_FILE_SCHEMA
    )
    for _ in deliver_in_batches(
        {inbox.path: archive.landing_files(loader.feed)}, 2, time="landed_at"
    ):
        run_stream(
            inbox.read_stream(),
            loader.load_texts,
            loader.lake.checkpoint("bronze", loader.feed),
        )


def _read_bronze_records(
    loader: EvolvingBronzeLoader, headers: Sequence[str]
) -> DataFrame:
    columns_by_header = {
        column.header: col(column.column) for column in loader.columns()
    }
    columns = (
        columns_by_header.get(header, typed_null("string")).alias(header)
        for header in headers
    )
    return loader.table().read().select(col(LOAD_FILE).alias("file_path"), *columns)
