"""Event feed change reports: restatements, distribution drift and daily silver merge metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    struct,
    to_date,
    when,
)

from assaylake.functions.columns import explode_rows, total
from assaylake.functions.times import hours_interval, period_start
from assaylake.operators.frames import lookup_join, union_all
from assaylake.operators.quantiles import value_counts
from assaylake.session import materialize
from assaylake.sources.feeds import ITEMS, ORDERS, PAYMENTS, REVIEWS, Source
from assaylake.tables import Tables

_CATEGORICAL_COLUMNS = {
    ORDERS: "order_status",
    PAYMENTS: "payment_type",
    REVIEWS: "review_score",
}


def restatements(tables: Tables, run_hour: int = 8) -> DataFrame:
    """Report count changes in the daily orders mart between consecutive nightly runs at `run_hour` UTC.

    The mart is not rebuilt. An order's latest version before a run adds -1 to its old group and +1 to its new one, and
    a running sum of these deltas gives the counts. Both windows hold at most one row per run in each partition.
    """
    group_keys = ("order_date", "order_status")
    raw = tables.raw(ORDERS).withColumn(
        "run_date", to_date(col("ingestion_ts") + hours_interval(24 - run_hour))
    )
    new_group = struct(
        to_date("order_purchase_timestamp").alias("order_date"), "order_status"
    )
    versions = (
        tables.conformed(ORDERS, raw)
        .current(per=["run_date"])
        .withColumn("new", new_group)
    )
    transitions = versions.withColumn(
        "old", lag("new").over(Window.partitionBy("order_id").orderBy("run_date"))
    )
    deltas = explode_rows(
        {"group": col(side), "step": lit(delta)}
        for side, delta in (("old", -1), ("new", 1))
    )
    deltas = (
        transitions.select("run_date", deltas)
        .filter(isnotnull("group"))
        .select("run_date", "group.*", "step")
    )
    changes = (
        deltas.groupBy("run_date", *group_keys)
        .agg(F.sum("step").alias("change"))
        .filter("change != 0")
    )
    count = F.sum("change").over(Window.partitionBy(*group_keys).orderBy("run_date"))
    return changes.select(
        "run_date",
        *group_keys,
        (count - col("change")).alias("old_count"),
        count.alias("new_count"),
    )


def distribution_drift(tables: Tables) -> DataFrame:
    """Measure monthly drift in order status, payment type and review score against the previous non-empty month.

    Total variation distance equals the sum of the increases in each value's share, so values that disappear need no
    row. Each window partition holds one row per month, even for high-cardinality columns.
    """
    values = union_all(
        tables.conformed(feed).valid.select(
            lit(column).alias("column_name"),
            period_start("ingestion_ts", "month").alias("load_month"),
            col(column).cast("string").alias("value"),
        )
        for feed, column in _CATEGORICAL_COLUMNS.items()
    )
    counts = materialize(value_counts(values, ["column_name", "load_month"]))

    column_window = Window.partitionBy("column_name").orderBy("load_month")
    monthly_totals = counts.groupBy("column_name", "load_month").agg(
        F.sum("copies").alias("row_count")
    )
    monthly_totals = monthly_totals.withColumns(
        {
            "last_month": lag("load_month").over(column_window),
            "last_rows": lag("row_count").over(column_window),
        }
    )
    value_window = Window.partitionBy("column_name", "value").orderBy("load_month")
    lagged_counts = counts.withColumns(
        {
            "last_seen": lag("load_month").over(value_window),
            "last_copies": lag("copies").over(value_window),
        }
    )

    previous_count = when(
        col("last_seen") == col("last_month"), col("last_copies")
    ).otherwise(0)
    share_delta = col("copies") / col("row_count") - previous_count / col("last_rows")
    distance = when(
        F.count("last_month") > 0,
        least(total(share_delta, where=share_delta > 0), lit(1.0)),
    )
    return (
        lookup_join(lagged_counts, monthly_totals, "column_name", "load_month")
        .groupBy("column_name", "load_month", "row_count")
        .agg(
            distance.alias("distance"),
            count_if(isnull("last_seen")).alias("new_values"),
        )
    )


def change_counts(tables: Tables, feed: Source = ITEMS) -> DataFrame:
    """Count the inserts, updates, no-ops, duplicates and rejects from merging each daily batch of a feed into silver.

    The merges are not replayed. Each key's latest row per day is compared with its latest row from an earlier day, so
    both windows are bounded by the number of days.
    """
    raw = tables.raw(feed).withColumn("batch_date", to_date("ingestion_ts"))
    row = struct(*feed.columns)
    previous_row = lag(row).over(
        Window.partitionBy(*tables.contract(feed).key).orderBy("batch_date")
    )
    change_type = (
        when(isnull("stored"), "inserted")
        .when(col("stored") == row, "unchanged")
        .otherwise("updated")
    )
    changes = (
        tables.conformed(feed, raw)
        .current(per=["batch_date"], count_as="valid_rows")
        .withColumn("stored", previous_row)
        .select("batch_date", "valid_rows", change_type.alias("effect"))
    )
    daily_counts = (
        union_all([changes, raw.select("batch_date", lit(1).alias("sent"))])
        .groupBy("batch_date")
        .agg(
            total("sent").alias("input_rows"),
            (total("sent") - total("valid_rows")).alias("quarantined"),
            (total("valid_rows") - F.count("effect")).alias("superseded"),
            *(
                count_if(col("effect") == name).alias(name)
                for name in ("inserted", "updated", "unchanged")
            ),
        )
    )
    return daily_counts.withColumn(
        "silver_rows", F.sum("inserted").over(Window.orderBy("batch_date"))
    )
