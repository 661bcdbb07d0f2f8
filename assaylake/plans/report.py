"""Run a job's per-table pipelines and report their outcomes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from assaylake.quality.results import GateResult
from assaylake.session import run_concurrently
from assaylake.sources.literals import create_literal_df

logger = logging.getLogger(__name__)


class JobFailedError(Exception):
    """Raised when at least one of a job's tables was not loaded or is blocked by its quality gate."""


@dataclass(frozen=True)
class TableOutcome:
    """The outcome of one table's pipeline: a gate result, an error, or neither if it was skipped."""

    asset: str
    gate: GateResult | None = None
    error: Exception | None = None

    @property
    def status(self) -> str:
        if self.gate is not None:
            return self.gate.status
        return "skipped" if self.error is None else "error"

    @property
    def usable(self) -> bool:
        return self.gate is not None and not self.gate.blocks


@dataclass(frozen=True)
class RunReport:
    outcomes: tuple[TableOutcome, ...]

    def __add__(self, other: RunReport) -> RunReport:
        return RunReport(self.outcomes + other.outcomes)

    def __getitem__(self, asset: str) -> TableOutcome:
        return {outcome.asset: outcome for outcome in self.outcomes}[asset]

    @property
    def succeeded(self) -> bool:
        return all(outcome.usable for outcome in self.outcomes)

    def raise_errors(self) -> None:
        """Raise `JobFailedError` for the first pipeline error. Failed quality gates do not count as errors."""
        for outcome in self.outcomes:
            if outcome.error is not None:
                raise JobFailedError(
                    f"{outcome.asset} was not loaded"
                ) from outcome.error

    def raise_if_failed(self) -> None:
        self.raise_errors()
        if failures := [
            f"{outcome.asset} {outcome.status}"
            for outcome in self.outcomes
            if not outcome.usable
        ]:
            raise JobFailedError(", ".join(failures))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per table. Counts are null for tables without a gate result."""
        rows = (
            {"asset": outcome.asset, "status": outcome.status}
            | (
                {"row_count": outcome.gate.row_count, **outcome.gate.failure_counts()}
                if outcome.gate
                else {}
            )
            for outcome in self.outcomes
        )
        schema = "asset string, row_count bigint, n_critical_failed int, n_warning_failed int, status string"
        return create_literal_df(spark, rows, schema)


def run_table_pipelines(
    spark: SparkSession, pipelines: Mapping[str, Callable[[], GateResult]]
) -> RunReport:
    """Run the table pipelines concurrently. A failure is reported without stopping the other pipelines."""

    def run_pipeline(asset: str) -> TableOutcome:
        try:
            return TableOutcome(asset, gate=pipelines[asset]())
        except Exception as error:
            logger.exception("loading %s failed", asset)
            return TableOutcome(asset, error=error)

    return RunReport(tuple(run_concurrently(spark, run_pipeline, pipelines)))


def build_skipped_report(
    assets: Iterable[str], error: Exception | None = None
) -> RunReport:
    """Build a report for pipelines that were skipped because of a blocking gate or an upstream `error`."""
    return RunReport(tuple(TableOutcome(asset, error=error) for asset in assets))
