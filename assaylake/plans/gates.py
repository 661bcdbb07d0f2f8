"""Quality gate job: validate stored tables against their contracts without loading new data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from assaylake.contracts import list_contracts
from assaylake.lakehouse import Lakehouse
from assaylake.plans.report import RunReport, run_table_pipelines
from assaylake.quality.gate import gate_stored_table


def run_gates(
    lake: Lakehouse, layer: str, tables: Iterable[str] | None = None
) -> RunReport:
    """Run quality gates on the given tables in a layer, defaulting to all tables that have a contract."""
    table_names = (
        [contract.table for contract in list_contracts(layer, lake.contracts)]
        if tables is None
        else tables
    )
    return run_table_pipelines(
        lake.spark,
        {
            f"{layer}.{name}": partial(gate_stored_table, lake, layer, name)
            for name in table_names
        },
    )
