"""Streaming ingestion of event feeds: landing files to bronze, and bronze to silver."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from assaylake.lakehouse import Lakehouse
from assaylake.loading.evolving import EvolvingBronzeLoader
from assaylake.loading.silver import SilverHandler
from assaylake.sources import files
from assaylake.sources.feeds import Source
from assaylake.streaming.runner import BatchHandler, run_stream

# Cap the micro-batch size so that a failure does not force the entire backlog to be reprocessed.
BATCH_BYTES = 2**40

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_to_bronze(
    lake: Lakehouse,
    feed: Source,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    guard_types: bool = False,
) -> StreamingQuery:
    """Append each new landing file of a feed to its bronze table, exactly once and unchanged.

    The stream carries only file metadata, so a header change requires neither a restart nor a new checkpoint.
    """
    folder = lake.landing_folder(feed)
    reader = files.file_stream_reader(
        lake.spark, folder, maxBytesPerTrigger=batch_bytes
    )
    listing_df = reader.load(folder, "binaryFile", _LISTING_SCHEMA).select(
        "path", "modificationTime"
    )
    loader = EvolvingBronzeLoader(lake, feed.name, feed.columns, guard_types)
    return run_stream(
        listing_df, loader.load_files, lake.checkpoint("bronze", feed.name), interval
    )


def stream_to_silver(
    lake: Lakehouse,
    feed: Source,
    interval: str | None = None,
    load: BatchHandler | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream new bronze rows into the quarantine and silver tables. `load` overrides the default batch handler."""
    bronze_df = lake.bronze_table(feed).read_stream(maxBytesPerTrigger=batch_bytes)
    handler = load or SilverHandler(lake.settings, feed)
    return run_stream(
        bronze_df, handler, lake.checkpoint("silver", feed.silver_table), interval
    )
