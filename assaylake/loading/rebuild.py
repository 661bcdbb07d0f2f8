"""Rebuild a silver fact table from bronze after a contract change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from assaylake.contracts import Contract
from assaylake.lakehouse import Lakehouse
from assaylake.loading.silver import SilverLoader
from assaylake.operators.conform import business_columns, get_raw_columns
from assaylake.operators.quarantine import REASON_COLUMN
from assaylake.session import materialize
from assaylake.sources.feeds import EVENT_FEEDS, Source
from assaylake.sources.literals import create_empty_df


def rebuild_silver(
    lake: Lakehouse, feed: Source, contract: Contract | None = None
) -> DataFrame:
    """Overwrite a feed's silver and quarantine tables by applying `contract` to all of its bronze rows.

    Source files are not reread. Run this while the feed's stream is stopped and has caught up with bronze.
    Returns the keys whose previous row now violates a rule, with the `reason`, the `old` row, and the `new` row that
    replaces it. The `outcome` is "reverted" if there is a replacement, otherwise "removed".
    """
    if feed not in EVENT_FEEDS:
        raise ValueError(
            f"bronze holds only the latest snapshot of {feed.name}, which is too little to rebuild it"
        )
    loader = SilverLoader(lake, feed, contract)
    key_cols = list(loader.contract.key)
    row_struct = struct(
        *business_columns(feed.columns, loader.contract), "ingestion_ts"
    )
    rejected_df = loader.conform(_get_raw_rows_for_silver(lake, feed)).rejected
    rejected_df = materialize(
        rejected_df.select(
            *key_cols, col(REASON_COLUMN).alias("reason"), row_struct.alias("old")
        )
    )

    loader.replace(loader.conform(lake.raw(feed)))

    changes_df = rejected_df.join(
        lake.silver(feed).select(*key_cols, row_struct.alias("new")), key_cols, "left"
    )
    return changes_df.withColumn(
        "outcome", when(isnull("new"), "removed").otherwise("reverted")
    )


def _get_raw_rows_for_silver(lake: Lakehouse, feed: Source) -> DataFrame:
    """Recover raw rows from the stored silver table, whose schema follows the contract it was built with."""
    table = lake.table("silver", feed.silver_table)
    silver_df = (
        table.read() if table.exists() else create_empty_df(lake.spark, feed.raw_schema)
    )
    return silver_df.select(*get_raw_columns(silver_df, feed.raw_types))
