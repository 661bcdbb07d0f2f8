"""Storage layout for a deployment's files, tables and checkpoints."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from assaylake.contracts import BUNDLED_CONTRACTS
from assaylake.functions.columns import to_ddl, quoted
from assaylake.functions.times import period_start
from assaylake.operators.conform import ConformedData, conformed_types
from assaylake.operators.merge import PERIOD_COLUMN
from assaylake.operators.quarantine import REASON_COLUMN, REJECTED_AT_COLUMN
from assaylake.session import run_concurrently, unique_folder_path
from assaylake.sources import files
from assaylake.sources.feeds import SOURCES, Source, select_sources
from assaylake.sources.table import BATCH_ID, Table
from assaylake.tables import GATE_RUN_SCHEMA, Tables

LAYERS = ("bronze", "silver", "quarantine", "gold", "dq")
PROCESSED_AT = "_silver_processed_ts"
GATE_LOG = ("dq", "run_results")

# Prevents concurrent jobs from racing to create the same namespaces and views.
_catalog_lock = threading.Lock()


class Lakehouse(Tables):
    """A lakehouse with the following layout under one storage `root`:

        exports/<source>/                      CSV exports to load
        landing/<feed>/<any folders>/          incoming event files
        <layer>/<table>/                       Parquet tables of the five layers
        models/<name>/                         fitted models
        meta/checkpoints/<layer>/<table>/      streaming checkpoints
        meta/schemas/, meta/state/             schemas and job state persisted between runs

    `exports` and `landing` override the locations of those two folders. `export_names` maps a source name to its
    file or folder name in `exports` when the two differ.

    Each layer appears in the catalog as the namespace `<prefix>_<layer>`. `grain` is the calendar period used to
    partition merged tables; choose one that gives gigabyte-scale partitions. It can be changed at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "shop",
        contracts: Path | str = BUNDLED_CONTRACTS,
        grain: str = "month",
        *,
        exports: str | None = None,
        landing: str | None = None,
        export_names: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, contracts)
        self.root = str(root).rstrip("/")
        self.prefix = prefix
        self.grain = grain
        self.exports = exports or f"{self.root}/exports"
        self.landing = landing or f"{self.root}/landing"
        self.export_names = {
            source.name: export_names[source.name]
            for source in select_sources(export_names or (), SOURCES)
        }

    @classmethod
    def scratch(cls, spark: SparkSession, **settings: Any) -> Lakehouse:
        """Create an empty scratch lakehouse in the cluster's shared folder."""
        return cls(
            spark,
            unique_folder_path(spark),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}",
            **settings,
        )

    @property
    def settings(self) -> dict[str, Any]:
        """Serializable settings to reopen this lakehouse in any session or process: `Lakehouse(spark, **settings)`."""
        names = (
            "root",
            "prefix",
            "contracts",
            "grain",
            "exports",
            "landing",
            "export_names",
        )
        return {name: getattr(self, name) for name in names}

    def export_folder(self, source: Source) -> str:
        """Return the path to a source's export, which may be a folder or a single file."""
        return f"{self.exports}/{self.export_names.get(source.name, source.name)}"

    def landing_folder(self, feed: Source) -> str:
        return f"{self.landing}/{feed.name}"

    def checkpoint(self, layer: str, name: str) -> str:
        return f"{self.root}/meta/checkpoints/{layer}/{name}"

    def schema_folder(self, name: str) -> str:
        return f"{self.root}/meta/schemas/{name}"

    def state_path(self, name: str) -> str:
        return f"{self.root}/meta/state/{name}"

    def model_folder(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def period_of(self, time_col: str) -> Column:
        return period_start(time_col, self.grain)

    def table(self, layer: str, name: str, schema: str | None = None) -> Table:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; choose from {LAYERS}")
        return Table(self.spark, f"{self.root}/{layer}/{name}", schema)

    def bronze_table(self, source: Source) -> Table:
        return self.table("bronze", source.name, source.raw_schema)

    def silver_table(self, source: Source) -> Table:
        metadata_types = {PROCESSED_AT: "timestamp_ntz", PERIOD_COLUMN: "date"}
        return self.table(
            "silver",
            source.silver_table,
            to_ddl(self._conformed_types(source) | metadata_types),
        )

    def quarantine_table(self, source: Source) -> Table:
        metadata_types = {
            REASON_COLUMN: "string",
            REJECTED_AT_COLUMN: "timestamp_ntz",
            BATCH_ID: "bigint",
        }
        return self.table(
            "quarantine",
            source.silver_table,
            to_ddl(self._conformed_types(source) | metadata_types),
        )

    def results_table(self) -> Table:
        return self.table(*GATE_LOG, GATE_RUN_SCHEMA)

    def raw(self, source: Source) -> DataFrame:
        return self.bronze_table(source).read().select(*source.raw_types)

    def silver(self, source: Source, *columns: str) -> DataFrame:
        df = self.silver_table(source).read()
        return df.select(*map(quoted, columns)) if columns else df

    def conformed_stream(self, feed: Source) -> ConformedData:
        """Read a feed's bronze table as a stream and apply its contract."""
        return self.conformed(feed, self.bronze_table(feed).read_stream())

    def gate_runs(self) -> DataFrame:
        return self.results_table().read()

    def create_namespaces(self) -> None:
        with _catalog_lock:
            for layer in LAYERS:
                statement = f"CREATE SCHEMA IF NOT EXISTS {self.namespace(layer)} LOCATION :folder"
                self.spark.sql(statement, {"folder": f"{self.root}/{layer}"})

    def register_tables(self, tables: Iterable[tuple[str, str]] | None = None) -> None:
        """Register the given (layer, name) tables as SQL views, skipping any that do not exist. Defaults to all tables.

        Views always read a table's current files. Bronze uses schema merging, as later event files may add columns.
        """
        if tables is None:
            names_by_layer = {
                layer: files.list_subfolders(self.spark, f"{self.root}/{layer}")
                for layer in LAYERS
            }
            tables = [
                (layer, name) for layer in LAYERS for name in names_by_layer[layer]
            ]

        def register_view(table_id: tuple[str, str]) -> None:
            if (table := self.table(*table_id)).exists():
                source = f"parquet.{quoted(table.location)} WITH (mergeSchema = {table_id[0] == 'bronze'})"
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.sql_name(*table_id)} AS SELECT * FROM {source}"
                )

        self.create_namespaces()
        with _catalog_lock:
            run_concurrently(self.spark, register_view, tables)

    def register_sources(self, sources: Iterable[Source]) -> None:
        """Register the sources' bronze, silver, history and quarantine tables, plus the quality gate log."""
        tables = [GATE_LOG]
        for source in sources:
            name = source.silver_table
            tables += (
                ("bronze", source.name),
                ("quarantine", name),
                ("silver", name),
                ("silver", f"{name}_history"),
            )
        self.register_tables(tables)

    def sql_name(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{quoted(name)}"

    def namespace(self, layer: str) -> str:
        return quoted(f"{self.prefix}_{layer}")

    def _conformed_types(self, source: Source) -> dict[str, str]:
        return conformed_types(source.raw_types, self.contract(source))
