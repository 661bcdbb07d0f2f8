"""Quality gates: evaluate a contract, record the result whether it passes or fails, and return it."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from assaylake.contracts import CRITICAL, WARNING, Contract, load_contract
from assaylake.lakehouse import Lakehouse
from assaylake.quality.evaluate import evaluate
from assaylake.quality.results import GateResult
from assaylake.session import stage
from assaylake.sources.feeds import Source
from assaylake.sources.literals import create_empty_df, create_literal_df
from assaylake.sources.table import Table
from assaylake.tables import GATE_RUN_SCHEMA

TOOL = "contract_gate"

logger = logging.getLogger(__name__)


def run_gate(df: DataFrame, contract: Contract, results_table: Table) -> GateResult:
    """Validate `df`, append the result to `results_table` and log each failed check.

    The result's `blocks` is true if a critical check failed. Call `raise_if_blocked` to turn that into an exception.
    """
    result = evaluate(df, contract)
    _append_gate_result(result, results_table)
    for severity, level in ((WARNING, logging.WARNING), (CRITICAL, logging.ERROR)):
        for failure in result.failures(severity):
            logger.log(
                level, "%s failed the %s check %s", contract.asset, severity, failure
            )
    if result.blocks:
        logger.error("%s is blocked", contract.asset)
    return result


def gate_silver(lake: Lakehouse, source: Source) -> GateResult:
    return run_gate(lake.silver(source), lake.contract(source), lake.results_table())


def gate_stored_table(lake: Lakehouse, layer: str, name: str) -> GateResult:
    """Validate any lakehouse table against its contract file. A table that does not exist is treated as empty."""
    contract = load_contract(layer, name, lake.contracts)
    table = lake.table(layer, name)
    df = (
        table.read() if table.exists() else create_empty_df(lake.spark, contract.schema)
    )
    return run_gate(df, contract, lake.results_table())


def get_blocked_assets(lake: Lakehouse) -> set[str]:
    """Return the tables whose latest gate run failed a critical check."""
    latest_runs = (
        lake.gate_runs()
        .groupBy("asset")
        .agg(max_by("n_critical_failed", "run_ts").alias("failures"))
    )
    return {row.asset for row in latest_runs.filter(col("failures") > 0).collect()}


def publish_if_passes(
    df: DataFrame, contract: Contract, target: Table, results_table: Table
) -> GateResult:
    """Replace `target` with `df` only if no critical check fails, so readers see stale rather than bad data."""
    staged_df = stage(df)
    result = run_gate(staged_df, contract, results_table)
    if not result.blocks:
        target.swap(staged_df)
    return result


def _append_gate_result(result: GateResult, results_table: Table) -> None:
    run = {
        "run_ts": dt.datetime.now(dt.UTC).replace(tzinfo=None),
        "tool": TOOL,
        "overall_success": result.success,
        **result.failure_counts(),
        "payload": json.dumps(result.payload(), default=str, allow_nan=False),
    }
    # Writers to the same directory would share its staging area. Partitioning by asset lets gates run concurrently.
    run_df = create_literal_df(results_table.spark, [run], GATE_RUN_SCHEMA).drop(
        "asset"
    )
    results_table.partition("asset", result.contract.asset).append(run_df)
