"""Stream-stream join of reviews and order deliveries, regardless of which arrives first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.times import utc_ntz_to_timestamp, hours_interval
from assaylake.lakehouse import Lakehouse
from assaylake.sources.feeds import ORDERS, REVIEWS
from assaylake.sources.table import Table
from assaylake.streaming.lateness import LATE_ROW_COUNTS_SCHEMA, monitor_late_rows
from assaylake.streaming.runner import run_stream

# A review matches a delivery if it is ingested at most this many days before or after the delivery.
DAYS_BEFORE = 7
DAYS_AFTER = 30

_TABLE_NAME = "reviewed_deliveries"
_TIME_BUCKET_DAYS = 2 * (DAYS_BEFORE + DAYS_AFTER)


def reviewed_deliveries_table(lake: Lakehouse) -> Table:
    schema = """review_id string, order_id string, review_score int, days_to_delivery int,
                review_ingestion_ts timestamp_ntz, order_ingestion_ts timestamp_ntz"""
    return lake.table("silver", _TABLE_NAME, schema)


def refused_rows(lake: Lakehouse) -> Table:
    """Return the table of per-batch counts of rows that arrived too late to join. Batches with none are omitted."""
    return lake.table("dq", f"{_TABLE_NAME}_late", LATE_ROW_COUNTS_SCHEMA)


def pair_reviews_with_deliveries(
    lake: Lakehouse,
    interval: str | None = None,
    lateness: str = f"{DAYS_BEFORE + DAYS_AFTER} days",
    salts: int = 4,
) -> StreamingQuery:
    """Join reviews to their order's deliveries within the ingestion-time window, and append each distinct pair.

    Rows may reach bronze up to `lateness` out of ingestion order; later ones are counted in `refused_rows`.
    Rows are evicted from the state once they can no longer match. To limit skew, an order's reviews are distributed
    across tasks by time bucket and salt, and each delivery is replicated to every bucket and salt it could match.
    `salts` must not change for an existing checkpoint.
    """
    valid_reviews = lake.conformed_stream(REVIEWS).valid
    reviews = _deduplicate_events(
        valid_reviews, "review", lateness, "review_id", "order_id", "review_score"
    )
    salt = pmod(xxhash64("review_id"), lit(salts)).cast("int")
    reviews = reviews.withColumns(
        {"review_stretch": _time_bucket("review_ingestion_ts"), "review_salt": salt}
    )

    delivered = lake.conformed_stream(ORDERS).valid.filter(
        col("order_status") == "delivered"
    )
    orders = _deduplicate_events(
        delivered,
        "order",
        lateness,
        col("order_id").alias("delivered_id"),
        "days_to_delivery",
    )
    buckets = sequence(
        _time_bucket("order_ingestion_ts", -DAYS_BEFORE),
        _time_bucket("order_ingestion_ts", DAYS_AFTER),
    )
    orders = orders.withColumn("order_stretch", explode(buckets))
    orders = orders.withColumn("order_salt", explode(lit(list(range(salts)))))

    join_conditions = [
        col("order_id") == col("delivered_id"),
        col("review_stretch") == col("order_stretch"),
        col("review_salt") == col("order_salt"),
        _within_join_window("review_ingestion_ts", "order_ingestion_ts"),
        # This condition only bounds the state. The extra day allows for DST changes in the session time zone.
        _within_join_window("review_loaded_at", "order_loaded_at", spare_days=1),
    ]
    output_table = reviewed_deliveries_table(lake)
    joined_df = reviews.join(orders, join_conditions).select(*output_table.columns)
    return monitor_late_rows(
        run_stream(
            joined_df, output_table, lake.checkpoint("silver", _TABLE_NAME), interval
        ),
        refused_rows(lake),
    )


def _deduplicate_events(
    valid_df: DataFrame, prefix: str, lateness: str, *columns: Column | str
) -> DataFrame:
    loaded_at = utc_ntz_to_timestamp("ingestion_ts").alias(f"{prefix}_loaded_at")
    events = valid_df.select(
        *columns, col("ingestion_ts").alias(f"{prefix}_ingestion_ts"), loaded_at
    )
    return events.withWatermark(f"{prefix}_loaded_at", lateness).dropDuplicates()


def _time_bucket(time_column: str, offset_days: int = 0) -> Column:
    return floor((unix_date(to_date(time_column)) + offset_days) / _TIME_BUCKET_DAYS)


def _within_join_window(
    review_time: str, order_time: str, spare_days: int = 0
) -> Column:
    before = hours_interval(24 * (DAYS_BEFORE + spare_days))
    after = hours_interval(24 * (DAYS_AFTER + spare_days))
    return col(review_time).between(col(order_time) - before, col(order_time) + after)
