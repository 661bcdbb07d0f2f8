"""SCD Type 2 history for dimensions, maintained alongside the silver tables that hold only current values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assaylake.functions.columns import to_ddl
from assaylake.lakehouse import Lakehouse
from assaylake.operators.conform import collapse, conformed_types
from assaylake.operators.merge import PERIOD_COLUMN
from assaylake.operators.versions import merge_scd2_versions, build_scd2_versions
from assaylake.sources.feeds import Source
from assaylake.sources.table import Table
from assaylake.tables import Tables

_VALIDITY_TYPES = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}


def get_snapshot_states(
    tables: Tables, dimension: Source, raw_df: DataFrame | None = None
) -> DataFrame:
    """Return one conformed row per key and snapshot in `raw_df` (default: all of the dimension's snapshots)."""
    collapsed_df = collapse(
        tables.raw(dimension) if raw_df is None else raw_df, tables.contract(dimension)
    )
    return tables.conformed(dimension, collapsed_df).current(per=["ingestion_ts"])


def build_full_history(tables: Tables, dimension: Source) -> DataFrame:
    """Compute the full SCD Type 2 history from all snapshots."""
    key, *attributes = dimension.columns
    return build_scd2_versions(get_snapshot_states(tables, dimension), key, attributes)


def get_history_table(lake: Lakehouse, dimension: Source) -> Table:
    key, *attributes = dimension.columns
    types = conformed_types(dimension.raw_types, lake.contract(dimension)) | {
        "version_no": "int"
    }
    schema = to_ddl(
        {name: types[name] for name in (key, "version_no", *attributes)}
        | _VALIDITY_TYPES
        | {PERIOD_COLUMN: "date"}
    )
    return lake.table("silver", f"{dimension.silver_table}_history", schema)


def load_history(lake: Lakehouse, dimension: Source, raw_df: DataFrame) -> None:
    """Merge one or more complete snapshots into the history table. They must not predate those already merged."""
    key, *attributes = dimension.columns
    merge_scd2_versions(
        get_history_table(lake, dimension),
        get_snapshot_states(lake, dimension, raw_df),
        key,
        attributes,
        lake.grain,
    )
