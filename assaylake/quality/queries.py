"""Queries that run the quality gates and data quality reports against an archive.

Gate queries return one row per check, whether it passed or failed, read back from the results log the gate wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from assaylake.contracts import BUNDLED_CONTRACTS, load_contract, read_contract
from assaylake.lakehouse import Lakehouse
from assaylake.marts.catalog import CORE_MARTS, MARTS, prepare_mart_inputs, refresh_mart
from assaylake.marts.inputs import StagedSilver
from assaylake.operators.conform import business_columns
from assaylake.operators.frames import union_all
from assaylake.operators.merge import PERIOD_COLUMN
from assaylake.quality import findings, measures, publishing, trends
from assaylake.quality.evaluate import find_failing_rows
from assaylake.quality.gate import run_gate
from assaylake.quality.log import parse_check_results
from assaylake.session import cached, run_concurrently, materialize
from assaylake.sources.feeds import (
    DIMENSIONS,
    EVENT_FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Source,
)
from assaylake.tables import Archive, Tables

MID_2024 = dt.date(2024, 7, 1)


def gate_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver orders: unique IDs, allowed statuses, a plausible row count and chronological timestamps."""
    return _gate_silver(Archive(spark, data_dir), [ORDERS]).drop("asset")


def gate_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver items: a unique key, a seller, and plausible prices, with tolerances for rare anomalies."""
    return _gate_silver(Archive(spark, data_dir), [ITEMS]).drop("asset")


def gate_fact_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver payments: a unique key, allowed payment types, and plausible amounts and installments."""
    return _gate_silver(Archive(spark, data_dir), [PAYMENTS]).drop("asset")


def gate_fact_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver reviews: unique IDs, scores in range, and answer timestamps after creation."""
    return _gate_silver(Archive(spark, data_dir), [REVIEWS]).drop("asset")


def gate_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each of the five silver dimensions against its own contract."""
    return _gate_silver(Archive(spark, data_dir), DIMENSIONS)


def gate_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily orders and delivery performance marts, and validate their aggregate invariants."""
    return _gate_marts(Archive(spark, data_dir), CORE_MARTS)


def gate_business_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the eleven non-core marts. The results determine which ones a gated gold job publishes."""
    return _gate_marts(
        StagedSilver(Archive(spark, data_dir)),
        [mart for mart in MARTS if mart not in CORE_MARTS],
    )


def gate_new_table_contract(
    spark: SparkSession,
    data_dir: str,
    contract_file: Path | str = BUNDLED_CONTRACTS / "partner" / "lineitem.yml",
) -> DataFrame:
    """Validate the archived table named in a contract file, without any table-specific code."""
    contract = read_contract(contract_file)
    lake = Lakehouse.scratch(spark)
    run_gate(
        Archive(spark, data_dir).read(contract.table), contract, lake.results_table()
    )
    return _read_check_results(lake).drop("asset")


def gate_results_log(
    spark: SparkSession, data_dir: str, first_run_on: dt.date = MID_2024
) -> DataFrame:
    """Summarize two gate runs for each of the four fact tables: on rows loaded before `first_run_on`, then on all."""
    archive = Archive(spark, data_dir)
    lake = Lakehouse.scratch(spark)

    def run_gate_twice(feed: Source) -> None:
        raw_df = archive.raw(feed)
        for df in (raw_df.filter(to_date("ingestion_ts") < first_run_on), raw_df):
            run_gate(
                archive.conformed(feed, df).current(),
                archive.contract(feed),
                lake.results_table(),
            )

    run_concurrently(spark, run_gate_twice, EVENT_FEEDS)
    return trends.summarize_runs(lake.gate_runs())


def gate_bronze_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in the nine raw tables, where duplicates would break a merge."""
    return findings.raw_key_uniqueness(Archive(spark, data_dir))


def gate_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver items that fail row-level checks, once per failed check."""
    archive = Archive(spark, data_dir)
    failures = find_failing_rows(archive.silver(ITEMS), archive.contract(ITEMS))
    bad_value = col("bad_value").cast("decimal(12,2)")
    return failures.select(
        "check_id", "order_id", "order_item_id", "severity", bad_value
    )


def gate_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate row-level checks on the four silver fact tables by load month, to show when bad rows arrived."""
    return findings.checks_by_load_month(Archive(spark, data_dir))


def gate_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undeclared values that fail the contracts' `in_set` checks."""
    return findings.undeclared_values(Archive(spark, data_dir))


def gate_guarded_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each month's payments total passed its gate, and which month's total was visible to consumers."""
    lake = Lakehouse.scratch(spark)
    publishing.publish_total(
        lake, publishing.compute_monthly_outcomes(Archive(spark, data_dir))
    )
    return publishing.publication_log_table(lake).read().drop(PERIOD_COLUMN)


def contract_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each column of the silver fact tables with its contract."""
    archive = Archive(spark, data_dir)

    def detect_feed_drift(feed: Source) -> DataFrame:
        contract = archive.contract(feed)
        return findings.detect_schema_drift(
            archive.silver(feed, *business_columns(feed.columns, contract)), contract
        )

    return union_all(map(detect_feed_drift, EVENT_FEEDS))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for the measures that have range checks."""
    return measures.column_profile(Archive(spark, data_dir))


def learn_check_bounds(
    spark: SparkSession, data_dir: str, train_before: dt.date = MID_2024
) -> DataFrame:
    """Learn range check bounds from older rows, test them on newer rows, and save them as proposed contracts."""
    bounds = materialize(measures.learn_bounds(Archive(spark, data_dir), train_before))
    measures.propose_contracts(Lakehouse.scratch(spark), bounds)
    return bounds


def dq_failure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per failed check in the archived gate results log."""
    return trends.failure_records(Archive(spark, data_dir).gate_runs())


def dq_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed, warned and blocked gate runs per table and day."""
    return trends.daily_trend(Archive(spark, data_dir).gate_runs())


def dq_check_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each check's weekly share of unexpected rows, to detect drift before it fails a gate."""
    return trends.check_drift(Archive(spark, data_dir).gate_runs())


def dq_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each table was blocked and how long it took to recover."""
    return trends.find_incidents(Archive(spark, data_dir).gate_runs())


def _gate_silver(archive: Archive, sources: Sequence[Source]) -> DataFrame:
    lake = Lakehouse.scratch(archive.spark)

    def validate_source(source: Source) -> None:
        contract = archive.contract(source)
        arguments_text = str([check.arguments for check in contract.checks]).lower()
        checked_cols = [
            name
            for name in business_columns(source.columns, contract)
            if name.lower() in arguments_text
        ]
        with cached(archive.silver(source, *checked_cols)) as silver_df:
            run_gate(silver_df, contract, lake.results_table())

    run_concurrently(archive.spark, validate_source, sources)
    return _read_check_results(lake)


def _gate_marts(tables: Tables, marts: Sequence[str]) -> DataFrame:
    lake = Lakehouse.scratch(tables.spark)
    inputs = prepare_mart_inputs(tables, marts)

    def refresh_and_validate(mart: str) -> None:
        run_gate(
            refresh_mart(lake, mart, inputs[mart]),
            load_contract("gold", mart),
            lake.results_table(),
        )

    run_concurrently(tables.spark, refresh_and_validate, marts)
    return _read_check_results(lake)


def _read_check_results(lake: Lakehouse) -> DataFrame:
    return (
        parse_check_results(lake.gate_runs())
        .withColumnsRenamed(
            {"element_count": "evaluated", "unexpected_count": "unexpected"}
        )
        .select("asset", "check_id", "severity", "evaluated", "unexpected", "success")
    )
