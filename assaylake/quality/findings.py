"""Detailed diagnostics behind quality gate metrics, for fixing the data or the contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from assaylake.contracts import Check, ColumnSpec, Contract
from assaylake.functions.columns import as_column, literal, typed_null, explode_rows
from assaylake.functions.parsing import to_spark_type
from assaylake.functions.times import period_start
from assaylake.operators.frames import lookup_join, union_all
from assaylake.quality.checks import build_test, compound_unique
from assaylake.quality.evaluate import evaluate_segments, compute_uniqueness_metrics
from assaylake.session import run_concurrently, materialize
from assaylake.sources.feeds import DIMENSIONS, EVENT_FEEDS, SOURCES, Source
from assaylake.tables import Tables


def raw_key_uniqueness(tables: Tables) -> DataFrame:
    """How often keys repeat, as exact text, in each event feed and in the latest snapshot of each dimension."""

    def compute_source_metrics(source: Source) -> DataFrame:
        df = tables.raw(source)
        if source in DIMENSIONS:
            latest_ts = df.select(F.max("ingestion_ts")).first()[0]
            df = df.filter(col("ingestion_ts") == literal(latest_ts))
        metrics_df = compute_uniqueness_metrics(
            df, compound_unique(tables.contract(source).key)
        )
        success = col("unexpected") == 0
        return metrics_df.select(
            lit(source.raw_table).alias("table_name"), "*", success.alias("success")
        )

    return union_all(run_concurrently(tables.spark, compute_source_metrics, SOURCES))


def checks_by_load_month(tables: Tables) -> DataFrame:
    """Evaluate the row-level checks of each silver fact table separately for each load month.

    On a large table, a tolerance can mask a bad month, and a strict check does not show when the bad rows arrived.
    """

    def evaluate_feed(feed: Source) -> DataFrame:
        df = tables.silver(feed).withColumn(
            "load_month", period_start("ingestion_ts", "month")
        )
        monthly_results = evaluate_segments(df, tables.contract(feed), "load_month")
        return monthly_results.select(lit(feed.asset).alias("asset"), "*")

    return union_all(map(evaluate_feed, EVENT_FEEDS))


def undeclared_values(tables: Tables) -> DataFrame:
    """Return silver values outside their contract's allowed set, with their frequency and first and last seen times."""

    def count_values(source: Source, check: Check) -> DataFrame:
        """Count rows per undeclared value, grouping all declared values under null."""
        name = check.arguments["column"]
        bad_value = when(build_test(check).fails, as_column(name).cast("string"))
        return (
            tables.silver(source, "ingestion_ts", name)
            .groupBy(lit(name).alias("column_name"), bad_value.alias("bad_value"))
            .agg(
                count(as_column(name)).alias("row_count"),
                F.min("ingestion_ts").alias("first_seen"),
                F.max("ingestion_ts").alias("last_seen"),
            )
        )

    checks = (
        (source, check)
        for source in SOURCES
        for check in tables.contract(source).checks
    )
    counts = materialize(
        union_all(
            count_values(source, check)
            for source, check in checks
            if check.kind == "in_set"
        )
    )
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("value_rows"))
    share = col("row_count") / col("value_rows")
    return lookup_join(
        counts.filter(isnotnull("bad_value")), totals, "column_name"
    ).select(
        "column_name",
        "bad_value",
        "row_count",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def detect_schema_drift(df: DataFrame, contract: Contract) -> DataFrame:
    """Compare a table with its contract's schema in a single scan.

    A column's `finding` is undeclared, missing, type_mismatch, null_violation or ok.
    """
    declared_specs = {column.name: column for column in contract.columns}
    actual_types = dict(df.dtypes)

    def compare_column(name: str) -> dict[str, Column]:
        spec = declared_specs.get(name)
        null_count = (
            count_if(as_column(name).isNull())
            if name in actual_types
            else typed_null("bigint")
        )
        return {
            "column_name": lit(name),
            "nullable": lit(spec.nullable) if spec else typed_null("boolean"),
            "null_rows": null_count,
            "finding": _classify_column_drift(spec, actual_types.get(name), null_count),
        }

    return df.select(
        explode_rows(compare_column(name) for name in actual_types | declared_specs)
    ).select(
        lit(contract.asset).alias("asset"),
        "column_name",
        isnotnull("nullable").alias("declared"),
        "nullable",
        "null_rows",
        "finding",
    )


def _classify_column_drift(
    spec: ColumnSpec | None, actual_type: str | None, null_count: Column
) -> Column:
    if spec is None:
        return lit("undeclared")
    if actual_type is None:
        return lit("missing")
    if to_spark_type(actual_type) != to_spark_type(spec.type):
        return lit("type_mismatch")
    return (
        lit("ok")
        if spec.nullable
        else when(null_count > 0, "null_violation").otherwise("ok")
    )
