"""Read access to the marketplace's data layers, whether materialized or computed on demand."""

from __future__ import annotations

from abc import ABC, abstractmethod
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from assaylake.contracts import BUNDLED_CONTRACTS, Contract, load_contract
from assaylake.operators.conform import ConformedData, collapse
from assaylake.sources.csv_files import CSV_FILE_SCHEMA
from assaylake.sources.feeds import Source

GATE_RUN_SCHEMA = (
    "run_ts timestamp_ntz, tool string, asset string, overall_success boolean, "
    "n_critical_failed int, n_warning_failed int, payload string"
)


class Tables(ABC):
    """Read interface that lets marts, reports and models run on either an `Archive` or a live `Lakehouse`."""

    def __init__(
        self, spark: SparkSession, contracts: Path | str = BUNDLED_CONTRACTS
    ) -> None:
        self.spark = spark
        self.contracts = Path(contracts)

    @abstractmethod
    def raw(self, source: Source) -> DataFrame:
        """Return the unmodified source rows, with `ingestion_ts` and `source_file`."""

    @abstractmethod
    def silver(self, source: Source, *columns: str) -> DataFrame:
        """Return the latest valid row for each key, selecting the given columns (all by default)."""

    @abstractmethod
    def gate_runs(self) -> DataFrame:
        """Return the log of quality gate runs."""

    def contract(self, source: Source) -> Contract:
        return load_contract("silver", source.silver_table, self.contracts)

    def conformed(
        self, source: Source, raw_df: DataFrame | None = None
    ) -> ConformedData:
        """Apply the source's contract to the given batch or stream, or to all its raw rows by default."""
        return ConformedData(
            self.raw(source) if raw_df is None else raw_df, self.contract(source)
        )


class Archive(Tables):
    """A read-only folder with the full history of each export, as `<table>.parquet`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        contracts: Path | str = BUNDLED_CONTRACTS,
    ) -> None:
        super().__init__(spark, contracts)
        self.folder = folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(self.path(table), format="parquet", schema=schema)

    def raw(self, source: Source) -> DataFrame:
        return self.read(source.raw_table, source.raw_schema)

    def silver(self, source: Source, *columns: str) -> DataFrame:
        contract = self.contract(source)
        return ConformedData(collapse(self.raw(source), contract), contract).current(
            *columns
        )

    def gate_runs(self) -> DataFrame:
        return self.read("gate_runs", GATE_RUN_SCHEMA)

    def landing_files(self, feed: str | None = None) -> DataFrame:
        """Return one row per unparsed CSV file with its source feed, optionally filtered to `feed`."""
        csv_files = self.read("landing_files", f"feed string, {CSV_FILE_SCHEMA}")
        return (
            csv_files if feed is None else csv_files.filter(csv_files["feed"] == feed)
        )
