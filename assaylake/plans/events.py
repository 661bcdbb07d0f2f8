"""Event job: load each feed's landing files through bronze and silver, then run its quality gate."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assaylake.lakehouse import Lakehouse
from assaylake.loading.silver import SilverHandler
from assaylake.plans.report import RunReport, run_table_pipelines
from assaylake.quality.gate import gate_silver
from assaylake.quality.results import GateResult
from assaylake.session import LOAD_SETTINGS, session_defaults
from assaylake.sources.feeds import EVENT_FEEDS, Source, select_sources
from assaylake.streaming.ingest import stream_to_bronze, stream_to_silver


def run_events(
    lake: Lakehouse, feeds: Iterable[str] | None = None, guard_types: bool = False
) -> RunReport:
    """Load new events incrementally, validate each silver table, and register the tables in the catalog.

    Columns are matched by header name, and new columns are added to the bronze schema. With `guard_types`, a file that
    violates a column's inferred type is reported and skipped.
    """
    sources = select_sources(feeds, EVENT_FEEDS)
    with session_defaults(lake.spark, LOAD_SETTINGS):
        report = run_table_pipelines(
            lake.spark,
            {
                feed.asset: partial(_load_pending_events, lake, feed, guard_types)
                for feed in sources
            },
        )
    lake.register_sources(sources)
    return report


def start_event_streams(
    lake: Lakehouse,
    interval: str,
    feeds: Iterable[str] | None = None,
    guard_types: bool = False,
) -> list[StreamingQuery]:
    """Start long-running streams that trigger every `interval` and validate each micro-batch.

    The streams use the same checkpoints as `run_events`.
    """
    queries = []
    for feed in select_sources(feeds, EVENT_FEEDS):
        queries.append(stream_to_bronze(lake, feed, interval, guard_types=guard_types))
        batch_handler = partial(_load_and_gate, SilverHandler(lake.settings, feed))
        queries.append(stream_to_silver(lake, feed, interval, batch_handler))
    return queries


def _load_pending_events(
    lake: Lakehouse, feed: Source, guard_types: bool
) -> GateResult:
    stream_to_bronze(lake, feed, guard_types=guard_types)
    stream_to_silver(lake, feed)
    return gate_silver(lake, feed)


def _load_and_gate(load: SilverHandler, raw: DataFrame, batch_id: int) -> None:
    load(raw, batch_id)
    lake = load.lake(raw)
    gate_silver(lake, load.source)
    lake.register_sources([load.source])
