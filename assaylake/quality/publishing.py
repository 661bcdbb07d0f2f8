"""Publish a monthly payments total only when its quality gate passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, last, lit, when, zeroifnull

from assaylake.functions.columns import alias_columns, all_of, to_money, total
from assaylake.functions.times import period_start
from assaylake.lakehouse import Lakehouse
from assaylake.operators.frames import union_all
from assaylake.operators.merge import PERIOD_COLUMN, upsert
from assaylake.quality.checks import build_test
from assaylake.session import materialize
from assaylake.sources.feeds import PAYMENTS
from assaylake.sources.table import Table
from assaylake.tables import Tables

# Maps each failure count column to the corresponding check in the payments contract.
_CHECK_IDS_BY_METRIC = {
    "bad_type_rows": "payment_type_in_set",
    "bad_value_rows": "payment_value_plausible",
}


def publication_log_table(lake: Lakehouse) -> Table:
    schema = f"""run_month date, silver_rows bigint, bad_type_rows bigint, bad_value_rows bigint, published boolean,
                 visible_month date, visible_total decimal(20,2), {PERIOD_COLUMN} date"""
    return lake.table("dq", "payments_total_runs", schema)


def published_total_table(lake: Lakehouse) -> Table:
    return lake.table("gold", "payments_total", "run_month date, total decimal(20,2)")


def compute_monthly_outcomes(tables: Tables) -> DataFrame:
    """Compute the gate result for silver payments as of each month end, and the total then visible to consumers.

    Silver is not rebuilt for each month. A payment's latest version in a month contributes its delta from the
    previous version, and a running sum of the deltas gives each month's state.
    """
    # An unpartitioned window is safe here because there is only one row per month.
    running_window = Window.orderBy("run_month")
    deltas_df = _compute_monthly_deltas(tables)
    cumulative_df = deltas_df.withColumns(
        {
            name: F.sum(name).over(running_window)
            for name in deltas_df.columns
            if name != "run_month"
        }
    )
    is_published = all_of(col(name) == 0 for name in _CHECK_IDS_BY_METRIC)

    def last_published(value: Column) -> Column:
        return last(when(is_published, value), ignorenulls=True).over(running_window)

    return cumulative_df.select(
        "run_month",
        "silver_rows",
        *_CHECK_IDS_BY_METRIC,
        is_published.alias("published"),
        last_published(col("run_month")).alias("visible_month"),
        last_published(to_money("total")).alias("visible_total"),
    )


def publish_total(lake: Lakehouse, outcomes: DataFrame) -> None:
    """Upsert monthly outcomes into the publication log. If any passed, publish the log's latest passing month."""
    outcomes = materialize(outcomes)
    log_table = publication_log_table(lake)
    upsert(
        log_table,
        outcomes,
        ["run_month"],
        period_start("run_month", "year"),
        keys_are_unique=True,
    )
    if outcomes.filter("published").isEmpty():
        return
    latest_passing_df = (
        log_table.read().filter("published").orderBy(desc("run_month")).limit(1)
    )
    published_total_table(lake).swap(
        latest_passing_df.select("run_month", col("visible_total").alias("total"))
    )


def _compute_monthly_deltas(tables: Tables) -> DataFrame:
    """Compute the change in silver payments' row count, failure counts and total for each load month."""
    contract = tables.contract(PAYMENTS)
    checks = {check.id: check for check in contract.checks}
    metrics = {
        "silver_rows": lit(1),
        **{
            name: build_test(checks[check_id]).fails.cast("int")
            for name, check_id in _CHECK_IDS_BY_METRIC.items()
        },
        "total": col("payment_value"),
    }
    raw_df = tables.raw(PAYMENTS).withColumn(
        "run_month", period_start("ingestion_ts", "month")
    )
    versions = (
        tables.conformed(PAYMENTS, raw_df)
        .current(per=["run_month"])
        .withColumns(metrics)
    )
    key_window = Window.partitionBy(*contract.key).orderBy("run_month")
    delta_cols = {
        name: col(name) - zeroifnull(lag(name).over(key_window)) for name in metrics
    }
    deltas_df = union_all(
        [
            versions.select("run_month", *alias_columns(delta_cols)),
            raw_df.select("run_month"),
        ]
    )
    return deltas_df.groupBy("run_month").agg(
        *(total(name).alias(name) for name in metrics)
    )
