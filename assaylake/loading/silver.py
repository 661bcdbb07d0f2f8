"""Load the silver layer: keep the latest typed, valid row per key and quarantine rejected rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_micros

from assaylake.contracts import Contract
from assaylake.functions.times import utc_ntz_to_timestamp, utc_now
from assaylake.lakehouse import PROCESSED_AT, Lakehouse
from assaylake.operators.conform import ConformedData, collapse
from assaylake.operators.merge import is_later, overwrite_table, upsert
from assaylake.session import cached
from assaylake.sources.feeds import Source
from assaylake.sources.table import BATCH_ID

# Sentinel ID that no stream assigns, so later batches append to an overwritten quarantine table.
_OVERWRITE_BATCH_ID = -1


class SilverLoader:
    """Load batches of a source's raw rows into its silver and quarantine tables according to its contract.

    A stored row is updated only by a row that is later in arrival order, and rejected rows are stored by batch ID.
    Loading is therefore idempotent and independent of batch boundaries and batch order.
    """

    def __init__(
        self, lake: Lakehouse, source: Source, contract: Contract | None = None
    ) -> None:
        self.contract = contract or lake.contract(source)
        self.silver = lake.silver_table(source)
        self.rejects = lake.quarantine_table(source)
        self._period = lake.period_of("ingestion_ts")

    def __call__(self, raw_df: DataFrame, batch_id: int | Column) -> None:
        """Load one batch. Quarantine is written first so that rejected rows are recorded even if the merge fails."""
        batch = self.conform(raw_df)
        with cached(batch.typed):
            self.quarantine(batch, batch_id)
            self.merge(batch)

    def load_snapshots(self, raw_df: DataFrame) -> None:
        """Load full dimension snapshots, deriving batch IDs from ingestion time. Missing keys remain in silver."""
        self(raw_df, unix_micros(utc_ntz_to_timestamp("ingestion_ts")))

    def conform(self, raw_df: DataFrame) -> ConformedData:
        return ConformedData(collapse(raw_df, self.contract), self.contract)

    def quarantine(self, batch: ConformedData, batch_id: int | Column) -> None:
        self.rejects.append_batch(batch.rejected, batch_id)

    def merge(self, batch: ConformedData) -> None:
        """Upsert the latest valid row per key. A batch without valid rows leaves silver unchanged."""
        if batch.valid.isEmpty():
            return
        target_columns = self.silver.columns
        arrived_later = is_later(
            [name for name in batch.arrival_order() if name in target_columns]
        )
        latest_df = _get_latest_with_processed_ts(batch)
        upsert(
            self.silver,
            latest_df,
            self.contract.key,
            self._period,
            update_if=arrived_later,
            keys_are_unique=True,
            keys_from=batch.typed,
        )

    def replace(self, batch: ConformedData) -> None:
        """Overwrite silver and quarantine from this batch. A table is unchanged if computing its new rows fails."""
        rejected_df = batch.rejected.withColumn(BATCH_ID, lit(_OVERWRITE_BATCH_ID))
        self.rejects.replace_partitions(
            rejected_df, BATCH_ID, clear=self.rejects.partition_values(BATCH_ID)
        )
        overwrite_table(self.silver, _get_latest_with_processed_ts(batch), self._period)


@dataclass(frozen=True)
class SilverHandler:
    """Streaming wrapper for `SilverLoader`. Holds no SparkSession, so it can be pickled and run in another process."""

    lake_settings: dict[str, Any]
    source: Source

    def __call__(self, raw_df: DataFrame, batch_id: int) -> None:
        SilverLoader(self.lake(raw_df), self.source)(raw_df, batch_id)

    def lake(self, raw_df: DataFrame) -> Lakehouse:
        return Lakehouse(raw_df.sparkSession, **self.lake_settings)


def _get_latest_with_processed_ts(batch: ConformedData) -> DataFrame:
    return batch.current(sifted=True).withColumn(PROCESSED_AT, utc_now())
