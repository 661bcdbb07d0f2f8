"""Streaming deduplication of a feed's records, regardless of how often or how late they are redelivered."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.columns import to_ddl
from assaylake.lakehouse import Lakehouse
from assaylake.sources.feeds import ITEMS, Source
from assaylake.sources.table import BATCH_ID, Table
from assaylake.streaming.runner import run_stream


def distinct_records_table(lake: Lakehouse, feed: Source) -> Table:
    metadata_types = {"first_ingestion_ts": "timestamp_ntz", BATCH_ID: "bigint"}
    return lake.table("bronze", _table_name(feed), to_ddl(feed.types | metadata_types))


def drop_redeliveries(
    lake: Lakehouse, interval: str | None = None, feed: Source = ITEMS
) -> StreamingQuery:
    """Append each distinct record when it is first seen, with the earliest ingestion time among its duplicates.

    Uses an aggregation because `dropDuplicates` would keep an arbitrary duplicate and shuffle all duplicates of a
    record to one task. A record is new if it first appears in the current batch. There is no watermark, since a
    duplicate may arrive at any time; the state holds one entry per distinct record.
    """
    bronze_df = (
        lake.bronze_table(feed)
        .read_stream()
        .withColumn("batch_time", current_timestamp())
    )
    distinct_df = bronze_df.groupBy(*feed.columns).agg(
        F.min("ingestion_ts").alias("first_ingestion_ts"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    sink = distinct_records_table(lake, feed).append_batch
    checkpoint = lake.checkpoint("bronze", _table_name(feed))
    return run_stream(
        distinct_df.filter("is_new").drop("is_new"),
        sink,
        checkpoint,
        interval,
        mode="update",
    )


def _table_name(feed: Source) -> str:
    return f"{feed.name}_distinct"
