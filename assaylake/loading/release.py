"""Release quarantined rows into silver once they pass an updated contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from assaylake.contracts import Contract
from assaylake.lakehouse import Lakehouse
from assaylake.loading.silver import SilverLoader
from assaylake.operators.conform import get_raw_columns
from assaylake.operators.frames import lookup_join
from assaylake.operators.quarantine import REASON_COLUMN
from assaylake.operators.sieve import apply_bloom_filter
from assaylake.session import stage
from assaylake.sources.feeds import Source


def release_quarantine(
    lake: Lakehouse, feed: Source, contract: Contract | None = None
) -> DataFrame:
    """Revalidate a feed's quarantined rows from their raw values and merge those that pass `contract` into silver.

    Rows keep their original arrival order, so newer records are never overwritten and the release is idempotent. The
    contract must not change the stored column types. Bronze is not read, and no rows are deleted from quarantine.

    Every quarantined row is written to the dq table `<table>_release` and returned with its newly parsed values, the
    post-merge `silver` row for its key, and an `outcome`: "held" if it is still invalid, "applied" if it is now the
    current row for its key (at most one among exact duplicates), and "superseded" otherwise.
    """
    loader = SilverLoader(lake, feed, contract)
    quarantined_df = loader.rejects.read()
    key_columns = list(loader.contract.key)
    row_id = (
        struct("_metadata.file_path", "_metadata.row_index")
        if loader.rejects.exists()
        else lit(0)
    )
    raw_df = stage(
        quarantined_df.select(
            *get_raw_columns(quarantined_df, feed.raw_types), row_id.alias("place")
        )
    )
    batch = loader.conform(raw_df.drop("place"))
    loader.merge(batch)

    silver_df = apply_bloom_filter(
        loader.silver.read(), batch.typed, key_columns
    ).select(*key_columns, struct("*").alias("silver"))
    validated_df = lookup_join(loader.conform(raw_df).judged, silver_df, *key_columns)
    arrival_columns = batch.arrival_order()
    is_current = struct(*arrival_columns) == struct(
        *(col("silver")[name].alias(name) for name in arrival_columns)
    )
    applied_df = (
        validated_df.filter(isnull(REASON_COLUMN) & is_current)
        .groupBy(*key_columns)
        .agg(F.min("place").alias("winner"))
    )
    outcome = when(isnotnull(REASON_COLUMN), "held").when(
        col("place") == col("winner"), "applied"
    )
    outcomes_df = lookup_join(validated_df, applied_df, *key_columns).withColumn(
        "outcome", outcome.otherwise("superseded")
    )
    return lake.table("dq", f"{feed.silver_table}_release").swap(
        outcomes_df.drop("place", "winner")
    )
