"""Monitor late rows dropped by a stream's watermark."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from assaylake.sources.literals import create_literal_df
from assaylake.sources.table import BATCH_ID, Table

LATE_ROW_COUNTS_SCHEMA = f"refused_rows bigint, watermark string, {BATCH_ID} bigint"

logger = logging.getLogger(__name__)


def monitor_late_rows(query: StreamingQuery, metrics_table: Table) -> StreamingQuery:
    """Log and store the number of late rows dropped in each batch of `query` until it terminates."""
    if query.isActive:
        metrics_table.spark.streams.addListener(
            _LateRowsListener(str(query.runId), metrics_table)
        )
    for progress in query.recentProgress:
        _record_late_rows(progress, metrics_table)
    return query


def _record_late_rows(progress: StreamingQueryProgress, metrics_table: Table) -> None:
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        logger.error(
            "%d rows came later than the stream allows and were left out; see %s",
            dropped_count,
            metrics_table.path,
        )
        row = {
            "refused_rows": dropped_count,
            "watermark": progress.eventTime.get("watermark"),
        }
        metrics_table.append_batch(
            create_literal_df(metrics_table.spark, [row], LATE_ROW_COUNTS_SCHEMA),
            progress.batchId,
        )


class _LateRowsListener(StreamingQueryListener):
    def __init__(self, run_id: str, metrics_table: Table) -> None:
        self._run_id = run_id
        self._refusals = metrics_table

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: the query has already started when this listener is registered."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) == self._run_id:
            _record_late_rows(event.progress, self._refusals)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id:
            self._refusals.spark.streams.removeListener(self)
