"""Event arrival reports: late data, lag behind the parent order, volume anomalies and feed outages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from assaylake.functions.columns import safe_divide, explode_rows, total
from assaylake.functions.times import hours_interval, hours_between
from assaylake.operators.frames import lookup_join, union_all
from assaylake.operators.quantiles import percentile, value_counts, with_ranks
from assaylake.operators.running import running_max, with_running_aggregates
from assaylake.session import materialize, stage
from assaylake.sources.feeds import (
    EVENT_FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Source,
)
from assaylake.sources.literals import create_literal_df
from assaylake.tables import Tables

# Event timestamp columns per feed. A row's event time is the latest of these values.
_EVENT_TIME_COLUMNS = {
    ORDERS: (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
    REVIEWS: ("review_creation_date",),
}

# The column that identifies a child record within its order.
_CHILD_ID_COLUMNS = {
    ITEMS: "order_item_id",
    PAYMENTS: "payment_sequential",
    REVIEWS: "review_id",
}


def lateness(
    tables: Tables, delays: Sequence[int] = (1, 24, 72, 168, 720)
) -> DataFrame:
    """Count the rows a watermark would drop for each delay in hours, assuming it advances after every load."""
    events = union_all(
        tables.conformed(feed).valid.select(
            lit(feed.name).alias("feed"),
            "ingestion_ts",
            array_max(array(*time_columns)).alias("event_time"),
        )
        for feed, time_columns in _EVENT_TIME_COLUMNS.items()
    )
    events = stage(events).filter(col("event_time") <= col("ingestion_ts"))
    loads = events.groupBy("feed", "ingestion_ts").agg(
        F.max("event_time").alias("newest")
    )
    running_aggs = {"frontier": running_max("newest")}
    watermarks = with_running_aggregates(
        loads, ["feed"], ["ingestion_ts"], to_date("ingestion_ts"), running_aggs
    )
    delay_metrics = explode_rows(
        {
            "delay_hours": lit(delay),
            "row_count": count("event_time"),
            "late_rows": count_if(
                col("event_time") + hours_interval(delay) < col("frontier")
            ),
        }
        for delay in delays
    )
    return (
        union_all(
            [
                lookup_join(events, watermarks, "feed", "ingestion_ts"),
                _feed_names(tables, _EVENT_TIME_COLUMNS),
            ]
        )
        .groupBy("feed")
        .agg(delay_metrics)
        .withColumn("late_share", safe_divide("late_rows", "row_count"))
    )


def lag_behind_order(tables: Tables) -> DataFrame:
    """Report how many hours after their order items, payments and reviews first arrive, with exact percentiles."""
    children = union_all(
        tables.conformed(feed)
        .valid.groupBy("order_id", child_id)
        .agg(F.min("ingestion_ts").alias("arrived"))
        .select(lit(feed.name).alias("feed"), "order_id", "arrived")
        for feed, child_id in _CHILD_ID_COLUMNS.items()
    )
    orders = (
        tables.conformed(ORDERS)
        .valid.groupBy("order_id")
        .agg(F.min("ingestion_ts").alias("order_arrived"))
    )
    lags = lookup_join(children, orders, "order_id").select(
        "feed", hours_between("order_arrived", "arrived").alias("value")
    )
    lag_counts = materialize(value_counts(lags, ["feed"]))
    feed_totals = (
        union_all([lag_counts, _feed_names(tables, _CHILD_ID_COLUMNS)])
        .groupBy("feed")
        .agg(
            total("copies").alias("children"),
            total("copies", where=isnull("value")).alias("orphans"),
            total("copies", where=col("value") < 0).alias("early"),
        )
    )
    lag_stats = (
        with_ranks(lag_counts.filter(isnotnull("value")), "feed")
        .groupBy("feed")
        .agg(
            percentile(0.5).alias("median_lag_hours"),
            percentile(0.95).alias("p95_lag_hours"),
            F.max("value").alias("max_lag_hours"),
        )
    )
    return feed_totals.join(lag_stats, "feed", "left")


def volume_anomalies(tables: Tables, baseline_days: int = 28) -> DataFrame:
    """Classify each feed's daily row count against its trailing median, including days with no rows.

    The windows process one row per feed and day, regardless of input volume.
    """
    feed_window = Window.partitionBy("feed").orderBy("load_date")
    gap_days = zeroifnull(
        datediff(lead("load_date").over(feed_window), "load_date") - 1
    )
    daily_counts = (
        _load_times(tables)
        .groupBy("feed", to_date("ingestion_ts").alias("load_date"))
        .count()
        .withColumn("silent_days", gap_days)
        .withColumn("days_later", explode(sequence(lit(0), "silent_days")))
        .select(
            "feed",
            date_add("load_date", "days_later").alias("load_date"),
            when(col("days_later") == 0, col("count")).otherwise(0).alias("row_count"),
        )
    )
    lookback = feed_window.rowsBetween(-baseline_days, -1)
    median = when(
        count("*").over(lookback) == baseline_days,
        F.percentile("row_count", 0.5).over(lookback),
    )
    row_count = col("row_count")
    baseline = col("baseline")
    volume_status = (
        when(zeroifnull(baseline) == 0, "unknown")
        .when(row_count == 0, "silent")
        .when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("normal")
    )
    return daily_counts.withColumn("baseline", median).withColumn(
        "verdict", volume_status
    )


def outages(tables: Tables, max_silent_hours: int = 24) -> DataFrame:
    """Find gaps longer than `max_silent_hours` between a feed's loads, with the row count of the catch-up load.

    Quality gates only validate rows that arrived. This report shows how long a table was stale without failing a gate.
    """
    loads = _load_times(tables).groupBy("feed", "ingestion_ts").count()
    running_aggs = {"silent_from": running_max("ingestion_ts")}
    gap_hours = hours_between("silent_from", "ingestion_ts")
    return (
        with_running_aggregates(
            loads, ["feed"], ["ingestion_ts"], to_date("ingestion_ts"), running_aggs
        )
        .filter(gap_hours > max_silent_hours)
        .select(
            "feed",
            "silent_from",
            col("ingestion_ts").alias("resumed_at"),
            gap_hours.alias("silent_hours"),
            col("count").alias("catch_up_rows"),
        )
    )


def _load_times(tables: Tables) -> DataFrame:
    """Return the `feed` and `ingestion_ts` of every raw event row."""
    return union_all(
        tables.raw(feed).select(lit(feed.name).alias("feed"), "ingestion_ts")
        for feed in EVENT_FEEDS
    )


def _feed_names(tables: Tables, feeds: Iterable[Source]) -> DataFrame:
    """Return one placeholder row per feed so that empty feeds still appear in aggregations."""
    return create_literal_df(
        tables.spark, ({"feed": feed.name} for feed in feeds), "feed string"
    )
