"""Entry point for the end-to-end pipeline, from CSV exports to validated gold marts."""

from __future__ import annotations

import logging

from assaylake.lakehouse import Lakehouse
from assaylake.loading.replay import replay
from assaylake.marts.catalog import CORE_MARTS
from assaylake.plans.dimensions import run_dimensions
from assaylake.plans.events import run_events
from assaylake.plans.gold import GOLD_DEPENDS_ON, run_gold
from assaylake.plans.report import RunReport, build_skipped_report
from assaylake.session import run_concurrently
from assaylake.sources.feeds import EVENT_FEEDS

logger = logging.getLogger(__name__)


def run_end_to_end(lake: Lakehouse) -> RunReport:
    """Replay and load events while loading dimensions concurrently, then build gold unless a quality gate blocks it.

    Every step resumes from stored state, so rerunning or restarting after an interruption creates no duplicates.
    """
    lake.create_namespaces()
    events_report, dimensions_report = run_concurrently(
        lake.spark, lambda job: job(lake), [_replay_and_load_events, run_dimensions]
    )
    report = events_report + dimensions_report
    if all(report[asset].usable for asset in GOLD_DEPENDS_ON):
        report += run_gold(lake)
    else:
        report += build_skipped_report(f"gold.{name}" for name in CORE_MARTS)
    return report


def _replay_and_load_events(lake: Lakehouse) -> RunReport:
    try:
        replay(lake)
    except Exception as error:
        logger.exception("the replay failed")
        return build_skipped_report((feed.asset for feed in EVENT_FEEDS), error)
    return run_events(lake)
