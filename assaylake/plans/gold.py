"""Gold job: rebuild marts from stored silver tables and validate each against its contract."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from assaylake.contracts import load_contract
from assaylake.lakehouse import GATE_LOG, Lakehouse
from assaylake.marts.catalog import (
    CORE_MARTS,
    build_mart,
    prepare_mart_inputs,
    refresh_mart,
)
from assaylake.plans.report import RunReport, build_skipped_report, run_table_pipelines
from assaylake.quality.gate import get_blocked_assets, publish_if_passes, run_gate
from assaylake.quality.results import GateResult
from assaylake.sources.feeds import DIMENSIONS, ORDERS
from assaylake.tables import Tables

# Tables whose quality gates must pass before gold is built. Gates on the other fact tables are non-blocking.
GOLD_DEPENDS_ON = frozenset(source.asset for source in (ORDERS, *DIMENSIONS))

logger = logging.getLogger(__name__)


def run_gold(
    lake: Lakehouse, marts: Iterable[str] = CORE_MARTS, guarded: bool = False
) -> RunReport:
    """Overwrite, validate and register the marts. If `guarded`, a mart that fails its gate keeps its existing rows."""
    marts = list(marts)
    inputs = prepare_mart_inputs(lake, marts)
    pipelines = {
        f"gold.{name}": partial(
            _rebuild_and_gate_mart, lake, name, inputs[name], guarded
        )
        for name in marts
    }
    report = run_table_pipelines(lake.spark, pipelines)
    lake.register_tables([GATE_LOG, *(("gold", name) for name in marts)])
    return report


def run_gold_unless_blocked(
    lake: Lakehouse, marts: Iterable[str] = CORE_MARTS, guarded: bool = False
) -> RunReport:
    """Run gold as a separately scheduled job, skipping the marts if the gate log shows a blocked upstream table."""
    if blocked_assets := GOLD_DEPENDS_ON & get_blocked_assets(lake):
        logger.error(
            "gold is not built, as the last gate of %s failed",
            ", ".join(sorted(blocked_assets)),
        )
        return build_skipped_report(f"gold.{name}" for name in marts)
    return run_gold(lake, marts, guarded)


def _rebuild_and_gate_mart(
    lake: Lakehouse, name: str, tables: Tables, guarded: bool
) -> GateResult:
    contract = load_contract("gold", name, lake.contracts)
    if guarded:
        return publish_if_passes(
            build_mart(name, tables),
            contract,
            lake.table("gold", name),
            lake.results_table(),
        )
    return run_gate(refresh_mart(lake, name, tables), contract, lake.results_table())
