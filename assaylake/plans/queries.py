"""Queries that run each scheduled job against an archive in a new lakehouse and return its report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date

from assaylake.functions.columns import total
from assaylake.lakehouse import Lakehouse
from assaylake.loading.exports import landing_file_writer, restore_export
from assaylake.loading.inspection import count_catalog_rows, summarise_source_files
from assaylake.loading.replay import replay
from assaylake.loading.silver import SilverLoader
from assaylake.marts.catalog import MARTS
from assaylake.operators.frames import union_all
from assaylake.plans.dimensions import run_dimensions
from assaylake.plans.end_to_end import run_end_to_end
from assaylake.plans.events import run_events
from assaylake.plans.gold import run_gold
from assaylake.plans.report import RunReport
from assaylake.session import (
    LOAD_SETTINGS,
    run_concurrently,
    unique_folder_path,
    session_defaults,
    stage,
)
from assaylake.sources.csv_files import gzip_csv_writer
from assaylake.sources.deliveries import deliver_in_batches
from assaylake.sources.feeds import (
    DIMENSIONS,
    EVENT_FEEDS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SOURCES,
    Source,
)
from assaylake.tables import Archive

_GATE_RESULT_COLUMNS = ("n_critical_failed", "n_warning_failed", "status")


def run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV exports to gold and return the row count and gate result of all eleven tables."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    run_concurrently(
        spark, lambda source: restore_export(archive, lake, source), SOURCES
    )
    report = run_end_to_end(lake)
    report.raise_errors()
    return report.to_frame(spark)


def run_streaming_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event job on two successive batches and return each feed's layer row counts and latest gate result."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    landing_data = {
        lake.landing_folder(feed): archive.raw(feed) for feed in EVENT_FEEDS
    }
    reports = [
        run_events(lake)
        for _ in deliver_in_batches(landing_data, 2, writer=gzip_csv_writer)
    ]
    for report in reports:
        report.raise_errors()
    return _count_rows_per_layer(lake, EVENT_FEEDS, reports[-1])


def run_events_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event job on three batches of files with schema drift and return a load summary per file."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    sum_columns = {PAYMENTS: "payment_value", REVIEWS: "review_score"}
    landing_data = {
        lake.landing_folder(feed): archive.landing_files(feed.name)
        for feed in sum_columns
    }
    for _ in deliver_in_batches(
        landing_data, 3, time="landed_at", writer=landing_file_writer
    ):
        run_events(lake, [feed.name for feed in sum_columns]).raise_errors()
    return union_all(
        summarise_source_files(lake, feed, column)
        for feed, column in sum_columns.items()
    )


def run_jobs_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each job separately and return the tables registered in the catalog after each one.

    The export and landing folders are located outside the lakehouse root.
    """
    archive = Archive(spark, data_dir)
    export_names = {source.name: f"{source.raw_table}.csv" for source in SOURCES}
    lake = Lakehouse.scratch(
        spark,
        exports=unique_folder_path(spark),
        landing=unique_folder_path(spark),
        export_names=export_names,
    )
    run_concurrently(
        spark,
        lambda source: restore_export(archive, lake, source, all_snapshots=False),
        SOURCES,
    )
    replay(lake)
    catalog_snapshots, count_cache = [], {}
    for name, job in {
        "events": run_events,
        "dimensions": run_dimensions,
        "gold": run_gold,
    }.items():
        job(lake).raise_errors()
        catalog_snapshots.append(
            stage(
                count_catalog_rows(lake, count_cache).select(
                    lit(name).alias("after_job"), "*"
                )
            )
        )
    return union_all(catalog_snapshots)


def run_batch_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension job on all snapshots and return each dimension's layer row counts and latest gate result."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    run_concurrently(
        spark, lambda dimension: restore_export(archive, lake, dimension), DIMENSIONS
    )
    report = run_dimensions(lake)
    report.raise_errors()
    return _count_rows_per_layer(lake, DIMENSIONS, report)


def run_gold_aggregations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on stored silver orders and return each mart's counts, date range and gate result."""
    lake = _create_lake_with_silver(Archive(spark, data_dir), [ORDERS])
    report = run_gold(lake)
    report.raise_errors()

    def summarise_coverage(
        mart: str, date_column: str, order_count_column: str
    ) -> DataFrame:
        mart_df = lake.table("gold", mart).read()
        return mart_df.agg(
            lit(f"gold.{mart}").alias("asset"),
            total(order_count_column).alias("orders_counted"),
            to_date(F.min(date_column)).alias("first_date"),
            to_date(F.max(date_column)).alias("last_date"),
        )

    daily_df = summarise_coverage("daily_orders", "order_date", "order_count")
    weekly_df = summarise_coverage(
        "delivery_performance", "week_start", "delivered_orders"
    )
    coverage_df = daily_df.union(weekly_df).join(report.to_frame(spark), "asset")
    return coverage_df.select(
        "asset",
        "row_count",
        "orders_counted",
        "first_date",
        "last_date",
        *_GATE_RESULT_COLUMNS,
    )


def run_guarded_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all marts, publish those that pass their gates, and return row counts, gate results and publish status."""
    lake = _create_lake_with_silver(Archive(spark, data_dir), SOURCES)
    report = run_gold(lake, MARTS, guarded=True)
    report.raise_errors()
    published_assets = [
        f"gold.{name}" for name in MARTS if lake.table("gold", name).exists()
    ]
    return report.to_frame(spark).withColumn(
        "published", col("asset").isin(published_assets)
    )


def _create_lake_with_silver(archive: Archive, sources: Sequence[Source]) -> Lakehouse:
    """Create a lakehouse and load the archived rows of `sources` into its silver tables."""
    lake = Lakehouse.scratch(archive.spark)

    def load_source(source: Source) -> None:
        loader = SilverLoader(lake, source)
        loader.merge(loader.conform(archive.raw(source)))

    with session_defaults(archive.spark, LOAD_SETTINGS):
        run_concurrently(archive.spark, load_source, sources)
    return lake


def _count_rows_per_layer(
    lake: Lakehouse, sources: Sequence[Source], report: RunReport
) -> DataFrame:
    layer_rows_df = union_all(
        table.read().select(lit(source.asset).alias("asset"), lit(layer).alias("layer"))
        for source in sources
        for layer, table in (
            ("bronze", lake.bronze_table(source)),
            ("quarantine", lake.quarantine_table(source)),
        )
    )
    counts_df = layer_rows_df.groupBy("asset").agg(
        count_if(col("layer") == "bronze").alias("bronze_rows"),
        count_if(col("layer") == "quarantine").alias("quarantined_rows"),
    )
    return (
        report.to_frame(lake.spark)
        .join(counts_df, "asset", "left")
        .fillna(0, ["bronze_rows", "quarantined_rows"])
        .select(
            "asset",
            "bronze_rows",
            "quarantined_rows",
            col("row_count").alias("silver_rows"),
            *_GATE_RESULT_COLUMNS,
        )
    )
