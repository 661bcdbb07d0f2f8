"""Profile the numeric columns that have range checks, and learn suggested bounds from their values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from typing import Any

import yaml
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, isnull, sqrt, to_date

from assaylake.contracts import WARNING, Contract, parse_contract
from assaylake.contracts.loader import FORMAT_VERSION
from assaylake.functions.columns import alias_columns, safe_divide, total
from assaylake.lakehouse import Lakehouse
from assaylake.operators.frames import lookup_join, union_all
from assaylake.operators.quantiles import percentile, value_at, value_counts, with_ranks
from assaylake.session import materialize
from assaylake.sources import files
from assaylake.sources.feeds import (
    EVENT_FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    Source,
)
from assaylake.sources.literals import create_literal_df
from assaylake.tables import Tables

MEASURES = {
    ORDERS: ("days_to_delivery",),
    ITEMS: ("price", "freight_value"),
    PAYMENTS: ("payment_value", "payment_installments"),
    REVIEWS: ("review_score",),
    PRODUCTS: ("product_weight_g",),
}

# Learned bounds trim 1 in 200 training values from each tail, and pass if at most 2% of newer values are out of range.
TAIL_ONE_IN = 200
TOLERATED_PERCENT = 2


def column_profile(tables: Tables) -> DataFrame:
    """Compute each measure's counts, range, mean, standard deviation and exact percentiles from its value counts."""
    counts = _count_measure_values(tables, MEASURES)
    column_counts = counts.groupBy("column_name").agg(
        total("copies").alias("row_count"),
        total("copies", where=isnull("value")).alias("null_count"),
        count("value").alias("distinct_count"),
    )
    value = col("value")
    frequency = col("copies")
    mean = safe_divide("value_sum", "n")
    variance = safe_divide(F.sum(frequency * F.pow(value - mean, 2)), F.max("n") - 1)
    statistics = (
        with_ranks(
            counts.filter(value.isNotNull()), "column_name", value_sum=value * frequency
        )
        .groupBy("column_name")
        .agg(
            F.min(value).cast("double").alias("min_value"),
            F.max(value).cast("double").alias("max_value"),
            F.max(mean).alias("mean_value"),
            sqrt(variance).alias("stddev_value"),
            percentile(0.5).alias("median_value"),
            percentile(0.99).alias("p99_value"),
        )
    )
    return column_counts.join(statistics, "column_name", "left")


def learn_bounds(tables: Tables, train_before: dt.date) -> DataFrame:
    """Learn bounds for each fact measure from rows loaded before `train_before`, and test them on rows loaded since."""
    counts = _count_measure_values(
        tables, EVENT_FEEDS, is_older=to_date("ingestion_ts") < train_before
    )
    is_train = col("is_older") & isnotnull("value")
    is_test = ~col("is_older") & isnotnull("value")
    tail_size = floor(col("n") / TAIL_ONE_IN)
    bounds = (
        with_ranks(counts.filter(is_train), "column_name")
        .groupBy("column_name")
        .agg(
            value_at(tail_size).alias("lower_bound"),
            value_at(col("n") - 1 - tail_size).alias("upper_bound"),
        )
    )
    out_of_bounds = ~col("value").between(col("lower_bound"), col("upper_bound"))
    metrics_df = (
        lookup_join(counts, bounds, "column_name")
        .groupBy("column_name")
        .agg(
            total("copies", where=is_train).alias("train_values"),
            F.max("lower_bound").alias("lower_bound"),
            F.max("upper_bound").alias("upper_bound"),
            total("copies", where=is_test).alias("test_values"),
            total("copies", where=is_test & out_of_bounds).alias("unexpected"),
        )
    )
    return metrics_df.withColumn(
        "holds", col("unexpected") * 100 <= col("test_values") * TOLERATED_PERCENT
    )


def propose_contracts(lake: Lakehouse, bounds: DataFrame) -> None:
    """Save learned bounds (one row per measure) as a proposed contract per table, separate from active contracts."""
    bounds_by_column = {
        row.column_name: row
        for row in bounds.filter(isnotnull("lower_bound")).collect()
    }
    for feed in EVENT_FEEDS:
        contract = lake.contract(feed)
        document = {
            "version": FORMAT_VERSION,
            "layer": contract.layer,
            "table": contract.table,
            "owner": contract.owner,
            "columns": [
                {"name": spec.name, "type": spec.type} for spec in contract.columns
            ],
            "checks": [
                _build_range_check(bounds_by_column[name])
                for name in MEASURES[feed]
                if name in bounds_by_column
            ],
        }
        files.save_version(
            lake.spark,
            _proposal_folder(lake, feed),
            yaml.safe_dump(document, sort_keys=False),
        )


def load_proposed_contract(lake: Lakehouse, feed: Source) -> Contract | None:
    """Load the latest proposed contract for a feed's silver table, or return None if there is none."""
    text = files.read_latest_version(lake.spark, _proposal_folder(lake, feed))
    return None if text is None else parse_contract(yaml.safe_load(text))


def _proposal_folder(lake: Lakehouse, feed: Source) -> str:
    return lake.state_path(f"proposed_contracts/{feed.silver_table}")


def _build_range_check(bounds: Row) -> dict[str, Any]:
    return {
        "id": f"{bounds.column_name}_in_learned_range",
        "kind": "between",
        "column": bounds.column_name,
        "at_least": float(bounds.lower_bound),
        "at_most": float(bounds.upper_bound),
        "mostly": (100 - TOLERATED_PERCENT) / 100,
        "severity": WARNING,
        "rationale": f"Nearly all of {bounds.train_values} earlier values lay in this range.",
    }


def _count_measure_values(
    tables: Tables, sources: Collection[Source], **group_cols: Column
) -> DataFrame:
    """Compute value counts per measure. A placeholder row with a null count keeps the measures of empty tables."""

    def unpivot_measures(source: Source) -> DataFrame:
        measure_cols = [col(name).cast("decimal(12,2)") for name in MEASURES[source]]
        df = tables.silver(source, "ingestion_ts", *MEASURES[source]).select(
            *measure_cols, *alias_columns(group_cols)
        )
        return df.unpivot(list(group_cols), MEASURES[source], "column_name", "value")

    placeholder_rows = (
        {"column_name": name} for source in sources for name in MEASURES[source]
    )
    placeholder_df = create_literal_df(
        tables.spark, placeholder_rows, "column_name string"
    )
    counts = value_counts(
        union_all(map(unpivot_measures, sources)), ["column_name", *group_cols]
    )
    return materialize(union_all([counts, placeholder_df]))
