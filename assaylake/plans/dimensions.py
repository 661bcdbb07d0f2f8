"""Dimension job: load each dimension's CSV snapshots through bronze and silver, then run its quality gate."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from assaylake.lakehouse import Lakehouse
from assaylake.loading.bronze import refresh_dimension, list_snapshot_folders
from assaylake.loading.history import load_history
from assaylake.loading.silver import SilverLoader
from assaylake.plans.report import RunReport, run_table_pipelines
from assaylake.quality.gate import gate_silver
from assaylake.quality.results import GateResult
from assaylake.sources import files
from assaylake.sources.feeds import DIMENSIONS, Source, select_sources


def run_dimensions(
    lake: Lakehouse, names: Iterable[str] | None = None, history: bool = False
) -> RunReport:
    """Load and validate the dimensions and register them in the catalog. With `history`, also maintain SCD2 history.

    An export contains either the current snapshot, which is loaded on every run, or one subfolder per snapshot.
    Subfolders are loaded and validated in name order, resuming after the last completed one. The report contains the
    latest gate result for each dimension.
    """
    sources = select_sources(names, DIMENSIONS)
    report = run_table_pipelines(
        lake.spark,
        {
            source.asset: partial(_load_pending_snapshots, lake, source, history)
            for source in sources
        },
    )
    lake.register_sources(sources)
    return report


def load_snapshot(
    lake: Lakehouse, dimension: Source, snapshot_path: str, history: bool = False
) -> GateResult:
    """Overwrite bronze with one snapshot, merge it into silver, and run the quality gate."""
    refresh_dimension(lake, dimension.name, snapshot_path)
    bronze_df = lake.raw(dimension)
    SilverLoader(lake, dimension).load_snapshots(bronze_df)
    if history:
        load_history(lake, dimension, bronze_df)
    return gate_silver(lake, dimension)


def _load_pending_snapshots(
    lake: Lakehouse, dimension: Source, history: bool
) -> GateResult:
    if not (snapshots := list_snapshot_folders(lake, dimension)):
        return load_snapshot(lake, dimension, lake.export_folder(dimension), history)

    checkpoint_path = lake.state_path(f"last_snapshot/{dimension.name}")
    last_completed = files.read_latest_version(lake.spark, checkpoint_path) or ""
    gate_result = None
    for name, snapshot_path in snapshots.items():
        if name > last_completed:
            gate_result = load_snapshot(lake, dimension, snapshot_path, history)
            files.save_version(lake.spark, checkpoint_path, name)
    return gate_result or gate_silver(lake, dimension)
