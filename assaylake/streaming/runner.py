"""Run streaming queries with an available-now or processing-time trigger."""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assaylake.session import session_defaults
from assaylake.sources.table import Table

BatchHandler = Callable[[DataFrame, int], None]

_STREAM_DEFAULTS = {
    # No job waits for a watermark to emit rows, so the work of a no-data micro-batch can be left to the next batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # With an isolated class loader, a stream would recompile all its generated code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Used unless the session configures a state store. RocksDB keeps state on disk, so it is not limited by executor heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_DEFAULTS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_start_lock = threading.Lock()


def run_stream(
    df: DataFrame,
    sink: Table | BatchHandler,
    checkpoint: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Append a stream to a table exactly once, or pass each micro-batch to a `foreachBatch` handler.

    Without `interval`, process all available data and block until done. With an interval such as "5 minutes", return
    immediately and leave the query running on that processing-time trigger.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _start_lock, _stream_defaults(df.sparkSession):
        query = (
            writer.start(sink.path, "parquet")
            if isinstance(sink, Table)
            else writer.foreachBatch(sink).start()
        )
    if not interval:
        query.awaitTermination()
    return query


def _stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply streaming defaults temporarily. A query copies the session config on start, so it is safe to restore."""
    defaults = _STREAM_DEFAULTS | (
        _STATE_DEFAULTS
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        else {}
    )
    return session_defaults(spark, defaults)
