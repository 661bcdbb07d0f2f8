"""A path-based Parquet table supporting append, partition overwrite and full overwrite."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from assaylake.session import compressed_parquet_writer
from assaylake.sources import files
from assaylake.sources.literals import create_empty_df

BATCH_ID = "batch_id"

# Column and value of the single partition that `swap` writes to.
_EDITION, _CURRENT = "edition", "current"


@dataclass(frozen=True)
class Table:
    """A Parquet table. With a DDL `schema`, it reads as empty before the first write and supports streaming reads."""

    spark: SparkSession
    path: str
    schema: str | None = None

    @property
    def columns(self) -> list[str]:
        return (
            self.read().columns
            if self.schema is None
            else StructType.fromDDL(self.schema).names
        )

    @property
    def location(self) -> str:
        """The data path, usable by any Parquet reader."""
        current_path = self.partition(_EDITION, _CURRENT).path
        return current_path if files.exists(self.spark, current_path) else self.path

    def exists(self) -> bool:
        return files.find_first_data_file(self.spark, self.path) is not None

    def partition(self, column: str, value: object) -> Table:
        return Table(self.spark, f"{self.path}/{column}={value}")

    def partition_values(self, column: str) -> list[str]:
        partition_specs = (
            name.partition("=") for name in files.list_subfolders(self.spark, self.path)
        )
        return [value for name, _, value in partition_specs if name == column]

    def read(self) -> DataFrame:
        if self.schema is not None and not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(self.location, format="parquet", schema=self.schema)

    def read_stream(self, **options: str | int) -> DataFrame:
        """Read an append-only table as a stream. `options` are passed to Spark's file source."""
        return (
            files.file_stream_reader(self.spark, self.path, **options)
            .schema(self.schema)
            .parquet(self.path)
        )

    def append(self, df: DataFrame) -> None:
        compressed_parquet_writer(df).mode("append").parquet(self.path)

    def append_batch(self, df: DataFrame, batch_id: int | Column) -> None:
        """Idempotently append `df` under a batch ID (an integer or expression). A retry overwrites the same partition."""
        self.replace_partitions(df.withColumn(BATCH_ID, lit(batch_id)), BATCH_ID)

    def replace_partitions(
        self, df: DataFrame, column: str, clear: Iterable[object] = ()
    ) -> None:
        """Overwrite only the partitions present in `df`, and truncate any in `clear` that receive no new rows.

        Spark commits the partitions only after every task has finished, so `df` may be derived from this table,
        and a job that fails before the commit leaves the table unchanged.
        """
        partition_paths = (self.partition(column, value).path for value in clear)
        old_files = {
            path: files.find_first_data_file(self.spark, path)
            for path in partition_paths
        }
        writer = (
            compressed_parquet_writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(column).parquet(self.path)
        for path, old_file in old_files.items():
            # An old file remains only if its partition received no new rows.
            if old_file and files.exists(self.spark, old_file):
                create_empty_df(self.spark, df.drop(column).schema).write.mode(
                    "overwrite"
                ).parquet(path)

    def finish_interrupted_write(self) -> None:
        """Move staged partitions into place if `replace_partitions` failed after Spark deleted the old ones."""
        for staged_path in files.glob_paths(
            self.spark, f"{self.path}/.spark-staging-*/*=*"
        ):
            partition_path = f"{self.path}/{posixpath.basename(staged_path)}"
            if not files.exists(self.spark, partition_path):
                files.move(self.spark, staged_path, partition_path)

    def swap(self, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema with the same guarantees as `replace_partitions`, and return the new contents."""
        current_partition = self.partition(_EDITION, _CURRENT)
        if current_partition.exists():
            self.replace_partitions(
                df.withColumn(_EDITION, lit(_CURRENT)), _EDITION, clear=[_CURRENT]
            )
        else:
            compressed_parquet_writer(df).mode("overwrite").parquet(
                current_partition.path
            )
        return self.spark.read.schema(df.schema).parquet(current_partition.path)
