"""Split archived data into consecutive deliveries to backfill an incremental job in batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from assaylake.functions.columns import literal
from assaylake.operators.frames import union_all
from assaylake.session import run_concurrently, unique_folder_path
from assaylake.sources import files


class Writer(Protocol):
    """The subset of the `DataFrameWriter` interface needed to write a delivery."""

    def save(self, path: str) -> None: ...


def deliver_in_batches(
    feeds: Mapping[str, DataFrame],
    num_batches: int,
    time: str = "ingestion_ts",
    writer: Callable[[DataFrame], Writer] = lambda df: df.write.format("parquet"),
) -> Iterator[int]:
    """Write each DataFrame in `feeds` to its folder, one subfolder per batch, yielding each batch's index as it lands.

    All batches are staged concurrently up front, then each is published atomically with a rename.
    """
    spark = next(iter(feeds.values())).sparkSession
    filters = delivery_filters(feeds.values(), num_batches, time)
    staging_paths = {
        key: unique_folder_path(spark)
        for key in itertools.product(feeds, range(len(filters)))
    }

    def stage_batch(key: tuple[str, int]) -> None:
        folder, batch_index = key
        writer(feeds[folder].filter(filters[batch_index])).save(staging_paths[key])

    run_concurrently(spark, stage_batch, staging_paths)
    for batch_index in range(len(filters)):
        for folder in feeds:
            files.move(
                spark,
                staging_paths[folder, batch_index],
                f"{folder}/batch={batch_index:04d}",
            )
        yield batch_index


def delivery_filters(
    dfs: Iterable[DataFrame], num_batches: int, time: str = "ingestion_ts"
) -> list[Column]:
    """Return filters for `num_batches` consecutive time ranges, with boundaries shared across `dfs`.

    Each range covers roughly the same number of distinct timestamps. Rows with the same timestamp stay together,
    so there are fewer ranges only if there are fewer distinct timestamps.
    """
    timestamps_df = union_all(df.select(time) for df in dfs).distinct()
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = timestamps_df.select(percentile_approx(time, probabilities)).first()[0]
    boundaries = [literal(quantile) for quantile in sorted(set(quantiles or []))[:-1]]
    lower_filters = [lit(True), *(col(time) > boundary for boundary in boundaries)]
    upper_filters = [*(col(time) <= boundary for boundary in boundaries), lit(True)]
    return [
        lower & upper for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]


def split_into_deliveries(
    df: DataFrame, num_batches: int, time: str = "ingestion_ts"
) -> list[DataFrame]:
    """Split a single DataFrame into consecutive time ranges."""
    return [
        df.filter(condition) for condition in delivery_filters([df], num_batches, time)
    ]


def split_first_snapshot(snapshots_df: DataFrame) -> list[DataFrame]:
    """Split a dimension into its first snapshot and all later ones, so a backfill of any length takes two batches."""
    snapshot_ts = col("ingestion_ts")
    first_ts = literal(snapshots_df.select(F.min(snapshot_ts)).first()[0])
    return [
        snapshots_df.filter(snapshot_ts == first_ts),
        snapshots_df.filter(snapshot_ts > first_ts),
    ]
