"""Approximate metrics from bounded-size sketches, for cases where exact computation is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    to_date,
    when,
    xxhash64,
)

from assaylake.functions.columns import explode_rows
from assaylake.functions.times import hours_between, month_label, period_start
from assaylake.lakehouse import Lakehouse
from assaylake.marts.orders import purchase_period
from assaylake.operators.frames import union_all
from assaylake.operators.frequent import approx_top_values
from assaylake.operators.merge import PERIOD_COLUMN, upsert
from assaylake.sources.feeds import GEOLOCATION, ITEMS, ORDERS, Source
from assaylake.sources.table import Table
from assaylake.tables import Tables

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# HyperLogLog (HLL) distinct counts use 2^14 registers: 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

JOIN_COLUMNS = {
    ITEMS: ("seller_id", "product_id"),
    ORDERS: ("customer_id",),
    GEOLOCATION: ("geolocation_zip_code_prefix",),
}


def delivery_percentiles(tables: Tables) -> DataFrame:
    """Estimate percentiles of the hours from purchase to delivery, per purchase week and overall."""
    time_columns = ("order_purchase_timestamp", "order_delivered_customer_date")
    estimates = percentile_approx("hours", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        tables.silver(ORDERS, *time_columns)
        .select(
            purchase_period("week").alias("week"),
            hours_between(*time_columns).alias("hours"),
        )
        .rollup("week")
        .agg(count("hours").alias("delivered_orders"), estimates.alias("estimates"))
        .filter(col("delivered_orders") > 0)
        .select(
            coalesce(col("week").cast("string"), lit("all")).alias("period"),
            "delivered_orders",
            get("estimates", 0).alias("p50_hours"),
            get("estimates", 1).alias("p95_hours"),
            get("estimates", 2).alias("p99_hours"),
        )
    )


def key_sketches_table(lake: Lakehouse, feed: Source) -> Table:
    schema = f"column_name string, load_date date, value_rows bigint, sketch binary, {PERIOD_COLUMN} date"
    return lake.table("dq", f"key_sketches_{feed.name}", schema)


def store_key_sketches(target: Table, raw: DataFrame, columns: Sequence[str]) -> None:
    """Upsert one HLL sketch per column and load date. `raw` must hold whole days, as existing sketches are replaced."""

    def build_sketch(name: str) -> dict[str, Column]:
        # Hash first because the sketch would otherwise skip empty strings, which should count as a distinct value.
        hashed = when(isnotnull(name), xxhash64(name))
        sketch = hll_sketch_agg(hashed, SKETCH_BITS)
        return {"column_name": lit(name), "value_rows": count(name), "sketch": sketch}

    sketches = raw.groupBy(to_date("ingestion_ts").alias("load_date")).agg(
        explode_rows(map(build_sketch, columns))
    )
    upsert(
        target,
        sketches,
        ["column_name", "load_date"],
        period_start("load_date", "year"),
        keys_are_unique=True,
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and overall distinct counts per column using only the daily sketches."""
    periods = sketches.withColumn(
        "period", explode(array(month_label("load_date"), lit("all")))
    )
    return periods.groupBy("column_name", "period").agg(
        F.sum("value_rows").alias("value_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )


def hot_keys(tables: Tables, share: float = 0.01) -> DataFrame:
    """Find hot join keys in a single pass over each column, using a fixed number of counters.

    Returns every value with at least `share` of a column's non-null rows, and none with less than `share / 2`.
    The estimation error is well below `share / 4`, so the threshold is set to `0.75 * share`.
    """
    threshold = 0.75 * share

    def find_heavy_hitters(source: Source, column: str) -> DataFrame:
        top_k = approx_top_values(
            tables.raw(source),
            column,
            math.ceil(1 / threshold),
            counters=math.ceil(50 / share),
        )
        return top_k.filter(col("rows") >= threshold * col("all_rows")).select(
            "column_name",
            col("value").alias("key_value"),
            col("rows").alias("approx_rows"),
            col("all_rows").alias("value_rows"),
        )

    return union_all(
        find_heavy_hitters(source, column)
        for source, columns in JOIN_COLUMNS.items()
        for column in columns
    )
