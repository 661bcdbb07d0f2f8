"""Spark session setup and the shared folder where jobs store intermediate results."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merges cache their batch. Without this, even a small batch would run one task per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Loading nine tables concurrently in every batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation takes longer than the operation itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Tables and gzipped CSV expand tenfold in memory, where each task sorts its rows before a partitioned write.
LOAD_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "64k",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 8
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"

_folder_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings overridden by `settings`."""
    with suppress(PySparkRuntimeError):
        return SparkSession.active()
    builder = SparkSession.builder.appName("assaylake").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_listing_parallelism(spark: SparkSession) -> None:
    """List files with one task per core, unless already configured. Spark defaults to one task per path."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS),
        )


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every executor can reach.

    Only a local session may leave it unset: it then gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="assaylake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def unique_folder_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"


def compressed_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer using zstd unless the session sets a codec. Spark's default barely compresses random IDs."""
    return rows.write.format("parquet").option(
        "compression", rows.sparkSession.conf.get(_PARQUET_CODEC_KEY, "zstd")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, truncating the lineage. The result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Like `materialize`, but write Parquet, which is compact at scale and gives Spark a size estimate for join planning.

    `dense` trades a little write time for smaller files.
    """
    staging_path = unique_folder_path(rows.sparkSession)
    (compressed_parquet_writer(rows) if dense else rows.write).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to independent items concurrently in the caller's job group, returning results in input order."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
