"""Replay historical exports into the landing folders, simulating one incoming batch per time window."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    floor,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    to_date,
)

from assaylake.functions.parsing import parse_as
from assaylake.lakehouse import Lakehouse
from assaylake.operators.frames import lookup_join, union_all
from assaylake.session import LOAD_SETTINGS, run_concurrently, session_defaults, stage
from assaylake.sources import files
from assaylake.sources.csv_files import (
    FILE_COLUMNS,
    CsvLayout,
    csv_writer,
    gzip_csv_writer,
    read_csv,
)
from assaylake.sources.feeds import EVENT_FEEDS, ORDERS, REVIEWS, Source, select_sources
from assaylake.sources.literals import create_empty_df

# Feeds with their own event time column. The others inherit the date of their order.
_EVENT_TIME_COLUMNS = {
    ORDERS: "order_purchase_timestamp",
    REVIEWS: "review_creation_date",
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplayResult:
    """Row counts written per feed. `day_zero` is the start of the first window, or None if nothing was written."""

    day_zero: dt.date | None
    window_days: int
    rows_written: dict[str, int]


def replay(
    lake: Lakehouse,
    feeds: Iterable[str] | None = None,
    window_days: int = 7,
    force: bool = False,
) -> ReplayResult:
    """Partition the event exports into one landing folder per feed and window, with windows aligned across feeds.

    Raw values are written unchanged; rows without an event date are dropped. A feed that already has landing files
    is skipped to avoid ingesting duplicates into bronze, unless `force` is set to overwrite its batches. Batches
    from a previous replay that receive no new rows are moved to the hidden `_superseded` folder.
    Each feed is written in a single pass regardless of the number of windows: every task writes one file per window
    present in its partition. Output is gzipped if any file in the feed's export is gzipped.
    """
    if window_days < 1:
        raise ValueError("window_days must be at least 1")
    requested_feeds = select_sources(feeds, EVENT_FEEDS)
    zero_counts = {feed.name: 0 for feed in requested_feeds}
    pending_feeds = [
        feed for feed in requested_feeds if force or not has_landing_files(lake, feed)
    ]
    if not pending_feeds:
        logger.info("landing is already filled, so the replay is skipped")
        return ReplayResult(None, window_days, zero_counts)
    if missing_paths := [
        path
        for path in map(lake.export_folder, pending_feeds)
        if not files.exists(lake.spark, path)
    ]:
        raise FileNotFoundError(f"there is no export at {', '.join(missing_paths)}")

    min_event_date = F.min("event_date").alias("event_date")
    # Always derive the window origin from both orders and reviews, regardless of which feeds are replayed.
    orders, reviews = (
        with_event_date(_read_export(lake, feed), feed) for feed in (ORDERS, REVIEWS)
    )
    order_dates = stage(orders.groupBy("order_id").agg(min_event_date), dense=True)
    start_date = (
        union_all(df.select("event_date") for df in (order_dates, reviews))
        .select(min_event_date)
        .first()[0]
    )
    if start_date is None:
        return ReplayResult(None, window_days, zero_counts)

    batch_id = format_string(
        "%04d", floor(datediff("event_date", lit(start_date)) / window_days)
    )

    def replay_feed(feed: Source) -> tuple[str, int]:
        dated_df = with_event_date(_read_export(lake, feed), feed, order_dates)
        batched_df = dated_df.withColumn("batch", batch_id).drop("event_date")
        gzipped = any(
            path.endswith(".gz")
            for path in files.list_data_files(lake.spark, lake.export_folder(feed))
        )
        return feed.name, _write_batches(batched_df, lake.landing_folder(feed), gzipped)

    with session_defaults(lake.spark, LOAD_SETTINGS):
        return ReplayResult(
            start_date,
            window_days,
            zero_counts
            | dict(run_concurrently(lake.spark, replay_feed, pending_feeds)),
        )


def has_landing_files(lake: Lakehouse, feed: Source) -> bool:
    return files.find_first_data_file(lake.spark, lake.landing_folder(feed)) is not None


def with_event_date(
    df: DataFrame, feed: Source, order_dates: DataFrame | None = None
) -> DataFrame:
    """Add `event_date` and drop rows without one. `order_dates` has one row per order, so the join cannot fan out."""
    if feed not in _EVENT_TIME_COLUMNS:
        return lookup_join(df, order_dates, "order_id", how="inner").select(
            *df.columns, "event_date"
        )
    event_date = to_date(parse_as(col(_EVENT_TIME_COLUMNS[feed]), "timestamp"))
    return df.withColumn("event_date", event_date).filter(isnotnull("event_date"))


def count_landed_rows(lake: Lakehouse, result: ReplayResult) -> DataFrame:
    """Count the rows in a replay's landing folders, per feed and batch."""

    def count_rows_per_file(feed: Source) -> DataFrame:
        landing_df = CsvLayout(feed.columns).read(
            lake.spark, [lake.landing_folder(feed)], columns={}
        )
        batch_id = (
            regexp_extract("file_path", r"/batch=(\d+)/[^/]*$", 1)
            .cast("int")
            .alias("batch_id")
        )
        return (
            landing_df.groupBy("file_path")
            .count()
            .select(lit(feed.name).alias("feed"), batch_id, "count")
        )

    written_feeds = [feed for feed in EVENT_FEEDS if result.rows_written.get(feed.name)]
    feed_counts = run_concurrently(lake.spark, count_rows_per_file, written_feeds)
    counts_df = (
        union_all(feed_counts)
        if feed_counts
        else create_empty_df(lake.spark, "feed string, batch_id int, count long")
    )
    window_start = date_add(
        lit(result.day_zero).cast("date"), col("batch_id") * result.window_days
    )
    return counts_df.groupBy("feed", "batch_id").agg(
        window_start.alias("window_start"), F.sum("count").alias("row_count")
    )


def _read_export(lake: Lakehouse, feed: Source) -> DataFrame:
    return read_csv(
        lake.spark, lake.export_folder(feed), feed, keep_empty_text=True
    ).drop(*FILE_COLUMNS)


def _write_batches(batched_df: DataFrame, folder: str, gzipped: bool) -> int:
    spark = batched_df.sparkSession
    existing_partitions = [
        name
        for name in files.list_subfolders(spark, folder)
        if name.startswith("batch=")
    ]
    old_files = {
        name: files.find_first_data_file(spark, f"{folder}/{name}")
        for name in existing_partitions
    }
    observation = Observation()
    observed_df = batched_df.observe(observation, count("*").alias("rows"))
    writer = gzip_csv_writer(observed_df) if gzipped else csv_writer(observed_df)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch"
    ).save(folder)

    superseded_folder = f"{folder}/_superseded/{uuid.uuid4().hex}"
    for name, old_file in old_files.items():
        if old_file and files.exists(spark, old_file):
            files.move(spark, f"{folder}/{name}", f"{superseded_folder}/{name}")
    return observation.get["rows"]
