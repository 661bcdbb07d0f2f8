"""Registry of reports that can run on a live lakehouse, keyed by output table name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from assaylake.lakehouse import Lakehouse
from assaylake.quality import findings, measures, trends
from assaylake.reports import (
    arrivals,
    changes,
    dimensions,
    integrity,
    rejects,
    sketches,
)
from assaylake.tables import Tables

# Reports that span multiple dimension snapshots are excluded: they need an archive, as bronze keeps only the latest.
REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "rule_counts": rejects.rule_counts,
    "reject_recovery": rejects.recovery,
    "reject_sample": rejects.audit_sample,
    "cast_losses": rejects.cast_losses,
    "orphans": integrity.orphan_counts,
    "unbalanced_orders": integrity.unbalanced_orders,
    "outlying_prices": integrity.outlying_prices,
    "lateness": arrivals.lateness,
    "lag_behind_order": arrivals.lag_behind_order,
    "volume_anomalies": arrivals.volume_anomalies,
    "outages": arrivals.outages,
    "distribution_drift": changes.distribution_drift,
    "change_counts": changes.change_counts,
    "restatements": changes.restatements,
    "city_spellings": dimensions.city_spellings,
    "robust_centres": dimensions.robust_centres,
    "delivery_percentiles": sketches.delivery_percentiles,
    "hot_keys": sketches.hot_keys,
    "raw_key_uniqueness": findings.raw_key_uniqueness,
    "checks_by_load_month": findings.checks_by_load_month,
    "undeclared_values": findings.undeclared_values,
    "column_profile": measures.column_profile,
    "gate_failures": lambda tables: trends.failure_records(tables.gate_runs()),
    "gate_trend": lambda tables: trends.daily_trend(tables.gate_runs()),
    "check_drift": lambda tables: trends.check_drift(tables.gate_runs()),
    "incidents": lambda tables: trends.find_incidents(tables.gate_runs()),
}


def refresh_report(lake: Lakehouse, name: str) -> DataFrame:
    """Overwrite a report's table in the dq layer and return the stored result."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {list(REPORTS)}")
    return lake.table("dq", name).swap(REPORTS[name](lake))
