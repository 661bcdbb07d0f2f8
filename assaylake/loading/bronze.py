"""Bronze layer: unmodified source rows, plus load timestamp and source file metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from assaylake.functions.columns import literal
from assaylake.functions.times import timestamp_to_utc_ntz, utc_now
from assaylake.lakehouse import Lakehouse
from assaylake.sources import files
from assaylake.sources.csv_files import FILE_COLUMNS, read_csv
from assaylake.sources.feeds import DIMENSIONS, Source, select_sources

LOAD_TS = "_load_ts"
LOAD_FILE = "_load_file"


def with_load_metadata(
    df: DataFrame, default_ingestion_ts: Column, default_source_file: Column
) -> DataFrame:
    """Convert file records to bronze rows by adding the timestamp and file path of this load.

    Replayed rows keep their own `ingestion_ts` and `source_file`. All other rows get the given defaults.
    """
    metadata = {
        "ingestion_ts": default_ingestion_ts,
        "source_file": default_source_file,
    }
    metadata |= {
        name: coalesce(name, value)
        for name, value in metadata.items()
        if name in df.columns
    }
    return df.withColumns(
        metadata | {LOAD_TS: utc_now(), LOAD_FILE: col("file_path")}
    ).drop(*FILE_COLUMNS)


def refresh_dimension(
    lake: Lakehouse, name: str, snapshot_path: str | None = None
) -> None:
    """Overwrite a bronze dimension's data and schema from a CSV file or folder (default: its export folder).

    A snapshot without an `ingestion_ts` column uses its latest file modification time, so reloading is idempotent.
    If the snapshot cannot be read, the table is left unchanged.
    """
    (dimension,) = select_sources([name], DIMENSIONS)
    snapshot_path = snapshot_path or lake.export_folder(dimension)
    if not files.exists(lake.spark, snapshot_path):
        raise FileNotFoundError(f"there is no export at {snapshot_path}")
    records_df = read_csv(lake.spark, snapshot_path, dimension)
    snapshot_ts = (
        col("landed_at")
        if "ingestion_ts" in records_df.columns
        else _get_latest_modification_time(lake, snapshot_path)
    )
    lake.bronze_table(dimension).swap(
        with_load_metadata(records_df, snapshot_ts, col("file_path"))
    )


def list_snapshot_folders(lake: Lakehouse, dimension: Source) -> dict[str, str]:
    """Map each snapshot name in a dimension's export folder to its path. Names must sort chronologically."""
    folder = lake.export_folder(dimension)
    return {
        name: f"{folder}/{name}" for name in files.list_subfolders(lake.spark, folder)
    }


def _get_latest_modification_time(lake: Lakehouse, path: str) -> Column:
    files_df = lake.spark.read.format("binaryFile").load(path)
    return literal(
        files_df.select(timestamp_to_utc_ntz(F.max("modificationTime"))).first()[0]
    ).cast("timestamp_ntz")
