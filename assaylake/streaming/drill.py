"""Recovery drill: inject failures at the silver stream's two most vulnerable points to show that it recovers on restart."""

from __future__ import annotations

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from assaylake.lakehouse import Lakehouse
from assaylake.loading.silver import SilverLoader
from assaylake.sources.feeds import Source
from assaylake.streaming.ingest import stream_to_silver

BEFORE_MERGE = "between the quarantine write and the merge"
BEFORE_COMMIT = "between the merge and the checkpoint"


class InjectedFailure(Exception):
    """A failure raised deliberately by the recovery drill."""


class RecoveryDrill:
    """Run a feed's silver stream, failing each batch in `failure_points` once at the specified point."""

    def __init__(self, feed: Source, failure_points: dict[int, str]) -> None:
        self.feed = feed
        self.pending = dict(failure_points)

    def catch_up(self, lake: Lakehouse) -> None:
        """Process all available bronze data, restarting from the checkpoint only after injected failures."""
        load = partial(self._load, SilverLoader(lake, self.feed))
        while True:
            pending_count = len(self.pending)
            try:
                stream_to_silver(lake, self.feed, load=load)
                return
            except StreamingQueryException:
                if len(self.pending) == pending_count:
                    raise

    def _load(self, loader: SilverLoader, raw_df: DataFrame, batch_id: int) -> None:
        batch = loader.conform(raw_df)
        loader.quarantine(batch, batch_id)
        self._stop_if_planned(batch_id, BEFORE_MERGE)
        loader.merge(batch)
        self._stop_if_planned(batch_id, BEFORE_COMMIT)

    def _stop_if_planned(self, batch_id: int, failure_point: str) -> None:
        if self.pending.get(batch_id) == failure_point:
            del self.pending[batch_id]
            raise InjectedFailure(
                f"recovery drill: batch {batch_id} stops {failure_point}"
            )
