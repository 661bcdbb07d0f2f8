"""Per-feed reject rates over a 24-hour sliding window, with alerts on spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, window
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.times import (
    utc_ntz_to_timestamp,
    timestamp_to_utc_ntz,
    period_start,
)
from assaylake.lakehouse import Lakehouse
from assaylake.operators.frames import union_all
from assaylake.operators.merge import PERIOD_COLUMN, upsert
from assaylake.operators.quarantine import REASON_COLUMN
from assaylake.sources.feeds import EVENT_FEEDS, Source
from assaylake.sources.table import Table
from assaylake.streaming.runner import run_stream

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"
ALERT_MIN_ROWS = 3
ALERT_THRESHOLD_PERCENT = 5

_TABLE_NAME = "reject_rates"


def reject_rates_table(lake: Lakehouse) -> Table:
    schema = f"""feed string, window_start timestamp_ntz, row_count bigint, rejected_rows bigint,
                 rejected_share double, alert boolean, {PERIOD_COLUMN} date"""
    return lake.table("dq", _TABLE_NAME, schema)


def watch_reject_rates(lake: Lakehouse, interval: str | None = None) -> StreamingQuery:
    """Stream the four bronze feeds and upsert metrics for every window a batch affects, including open windows.

    Window state is never evicted, so late rows are always counted. The state grows by sixteen rows a day.
    """
    row_count = col("row_count")
    rejected_count = col("rejected_rows")
    metrics_df = (
        union_all(_stream_quarantine_reasons(lake, feed) for feed in EVENT_FEEDS)
        .groupBy("feed", window("loaded_at", WINDOW_DURATION, SLIDE_DURATION))
        .agg(count("*").alias("row_count"), count(REASON_COLUMN).alias("rejected_rows"))
        .select(
            "feed",
            timestamp_to_utc_ntz("window.start").alias("window_start"),
            row_count,
            rejected_count,
            (rejected_count / row_count).alias("rejected_share"),
            (
                (rejected_count >= ALERT_MIN_ROWS)
                & (rejected_count * 100 > row_count * ALERT_THRESHOLD_PERCENT)
            ).alias("alert"),
        )
    )

    def upsert_metrics(batch_df: DataFrame, _batch_id: int) -> None:
        year = period_start("window_start", "year")
        upsert(
            reject_rates_table(lake),
            batch_df,
            ["feed", "window_start"],
            year,
            keys_are_unique=True,
        )

    return run_stream(
        metrics_df,
        upsert_metrics,
        lake.checkpoint("dq", _TABLE_NAME),
        interval,
        mode="update",
    )


def _stream_quarantine_reasons(lake: Lakehouse, feed: Source) -> DataFrame:
    checked_df = lake.conformed_stream(feed).judged
    return checked_df.select(
        lit(feed.name).alias("feed"),
        REASON_COLUMN,
        utc_ntz_to_timestamp("ingestion_ts").alias("loaded_at"),
    )
