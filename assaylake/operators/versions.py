"""SCD Type 2 history: track every version of a dimension row with its validity period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from assaylake.functions.columns import is_true, typed_null
from assaylake.functions.times import period_start
from assaylake.operators.frames import union_all
from assaylake.operators.merge import upsert
from assaylake.sources.table import Table


def build_scd2_versions(
    snapshots_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    current_df: DataFrame | None = None,
) -> DataFrame:
    """Build numbered SCD2 versions from `snapshots_df`, which has one row per key and `ingestion_ts`.

    A version opens when a key first appears or an attribute changes; a missing key does not close its version. If
    `current_df` provides the current stored versions, numbering continues from them, snapshot rows that are not newer
    are ignored, and only newly opened or closed versions are returned. Each key has at most one row per snapshot,
    which bounds the size of its window partition.
    """
    version_window = Window.partitionBy(key).orderBy("valid_from")
    is_stored = isnotnull("stored_no")
    candidates_df = snapshots_df.select(
        key,
        *attributes,
        col("ingestion_ts").alias("valid_from"),
        typed_null("int").alias("stored_no"),
    )
    if current_df is not None:
        stored_df = current_df.select(
            key, *attributes, "valid_from", col("version_no").alias("stored_no")
        )
        stored_valid_from = F.max(when(is_stored, col("valid_from"))).over(
            Window.partitionBy(key)
        )
        candidates_df = union_all([stored_df, candidates_df]).withColumn(
            "is_old", is_true(col("valid_from") <= stored_valid_from)
        )
        candidates_df = candidates_df.filter(is_stored | ~col("is_old"))

    values = struct(*attributes)
    changes_df = candidates_df.withColumn(
        "before", lag(values).over(version_window)
    ).filter(~values.eqNullSafe(col("before")))
    versions_df = changes_df.withColumns(
        {
            "version_no": F.sum(coalesce("stored_no", lit(1)))
            .over(version_window)
            .cast("int"),
            "valid_to": lead("valid_from").over(version_window),
        }
    )
    return versions_df.filter(~is_stored | isnotnull("valid_to")).select(
        key,
        "version_no",
        *attributes,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def merge_scd2_versions(
    history_table: Table,
    snapshots_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    grain: str,
) -> None:
    """Upsert newer snapshots into the history table, closing and opening versions. The merge is idempotent."""
    history_table.finish_interrupted_write()
    current_df = (
        history_table.read().filter("is_current") if history_table.exists() else None
    )
    changes_df = build_scd2_versions(snapshots_df, key, attributes, current_df)
    upsert(
        history_table,
        changes_df,
        [key, "version_no"],
        period_start("valid_from", grain),
        keys_are_unique=True,
    )
