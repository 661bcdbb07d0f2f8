"""Restore CSV files from an archive to seed a new lakehouse with historical data."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, regexp_replace, translate, when

from assaylake.functions.columns import literal
from assaylake.lakehouse import Lakehouse
from assaylake.sources import files
from assaylake.sources.csv_files import gzip_csv_writer
from assaylake.sources.deliveries import Writer
from assaylake.sources.feeds import ARRIVAL_COLUMNS, DIMENSIONS, Source
from assaylake.tables import Archive

# Characters that Spark escapes in partition folder names.
_UNSAFE_PATH_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def restore_export(
    archive: Archive, lake: Lakehouse, source: Source, all_snapshots: bool = True
) -> None:
    """Export a source's archived rows. Dimensions get one subfolder per snapshot, or only the latest snapshot."""
    raw_df = archive.raw(source)
    if source in DIMENSIONS and all_snapshots:
        snapshots_df = raw_df.withColumn(
            "snapshot", translate(col("ingestion_ts").cast("string"), " :", "T")
        )
        gzip_csv_writer(snapshots_df).partitionBy("snapshot").save(
            lake.export_folder(source)
        )
        return
    if source in DIMENSIONS:
        raw_df = raw_df.filter(
            col("ingestion_ts")
            == literal(raw_df.select(F.max("ingestion_ts")).first()[0])
        )
    gzip_csv_writer(raw_df).save(lake.export_folder(source))


def landing_file_writer(csv_files: DataFrame) -> Writer:
    """Return a writer that restores archived files, partitioned by landing time and original path.

    The writer appends an LF to every file, so the final line ending is stripped first, keeping the CR in CRLF files.
    """
    text = col("csv_text")
    trailing_cr = when(text.rlike(r"\A[^\n]*\r\n"), "\r").otherwise("")
    contents_df = csv_files.select(
        concat(regexp_replace(text, r"\r?\n\z", ""), trailing_cr).alias("text"),
        col("landed_at").cast("string").alias("ingestion_ts"),
        col("file_path").alias("source_file"),
    )
    return _FilePerRowWriter(contents_df, ARRIVAL_COLUMNS)


@dataclass(frozen=True)
class _FilePerRowWriter:
    """Writes each row's `text` under Hive-style `column=value` partition folders.

    On a mounted file system, tasks write directly and bypass Hadoop, which may spawn a process to set permissions on
    every folder, file and checksum. That takes far longer than writing a small file.
    """

    rows: DataFrame
    columns: tuple[str, ...]

    def save(self, path: str) -> None:
        spark = self.rows.sparkSession
        columns = self.columns
        if (root := files.mounted_path(spark, path)) is None:
            self.rows.write.format("text").partitionBy(*columns).save(path)
            return
        if files.exists(spark, path):
            raise FileExistsError(f"{path} already exists")

        def write_row(row: Row) -> None:
            escaped_values = (
                _UNSAFE_PATH_CHARS.sub(
                    lambda match: f"%{ord(match[0]):02X}", row[column]
                )
                for column in columns
            )
            folder = Path(
                root,
                *(
                    f"{column}={value}"
                    for column, value in zip(columns, escaped_values, strict=True)
                ),
            )
            folder.mkdir(parents=True, exist_ok=True)
            contents = f"{row.text}\n".encode()
            # Name the file by content hash so that task retries do not create duplicates.
            (
                folder / f"part-{hashlib.sha256(contents).hexdigest()[:16]}.csv"
            ).write_bytes(contents)

        files.make_folder(spark, path)
        self.rows.foreach(write_row)
