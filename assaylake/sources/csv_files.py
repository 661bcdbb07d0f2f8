"""CSV readers and writers that preserve text exactly, including whitespace, quotes, backslashes and line breaks."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from assaylake.functions.columns import to_ddl, typed_null
from assaylake.functions.times import timestamp_to_utc_ntz
from assaylake.operators.frames import union_all
from assaylake.session import configure_listing_parallelism
from assaylake.sources import files
from assaylake.sources.feeds import Source
from assaylake.sources.literals import create_empty_df

# One row per CSV file, holding its full contents.
CSV_FILE_SCHEMA = "file_path string, landed_at timestamp_ntz, csv_text string"
# File metadata added to every record: path and modification time.
FILE_COLUMNS = ("file_path", "landed_at")

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size to keep reads parallel.
_WRITE_OPTIONS = _DIALECT | {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": 500_000,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Initial and maximum read sizes. Nearly every header fits in the first; anything over the second is not a header.
_HEADER_BYTES = (2**10, 2**20)
_QUOTED_NAME_PATTERN = r'(?<![^,\r\n\ufeff])"(?:[^"]|"")*+"?'
# Captures the first record and its line separator, skipping any byte order mark and blank lines.
_HEADER_PATTERN = re.compile(
    rf"\ufeff?[\r\n]*((?:{_QUOTED_NAME_PATTERN}|[^\r\n])*+)(\r\n|\n|\r(?=.))?",
    re.DOTALL,
)
_NOT_A_CHARACTER = "\uffff"


@dataclass(frozen=True)
class CsvLayout:
    """The header names and line separator that files must share to be read in a single scan."""

    names: tuple[str, ...]
    ending: str = "\n"

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        columns: Mapping[str, tuple[str, str]],
        **options: str,
    ) -> DataFrame:
        """Read the files and add `FILE_COLUMNS`. `columns` maps each header name to an output column and its type.

        Missing columns are null. Setting `lineSep` explicitly makes Spark preserve line breaks in quoted fields.
        """
        configure_listing_parallelism(spark)
        schema = to_ddl(
            {
                f"_{index}": columns.get(name, ("", "string"))[1]
                for index, name in enumerate(self.names)
            }
        )
        reader = spark.read.schema(schema).options(
            **_DIALECT, multiLine=True, lineSep=self.ending, **options
        )
        data_columns = (
            (
                col(f"_{self.names.index(name)}")
                if name in self.names
                else typed_null(data_type)
            ).alias(column)
            for name, (column, data_type) in columns.items()
        )
        landed_at = timestamp_to_utc_ntz(col("_metadata.file_modification_time")).alias(
            "landed_at"
        )
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        return reader.csv(escaped_paths).select(
            *data_columns, "_metadata.file_path", landed_at
        )


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("csv").options(**_WRITE_OPTIONS)


def gzip_csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for `.csv.gz` files, which all of this package's readers handle like plain CSV."""
    return csv_writer(rows).options(**_GZIP_OPTIONS)


def group_files_by_layout(
    spark: SparkSession, paths: Sequence[str]
) -> dict[CsvLayout, list[str]]:
    """Group files by layout, preserving input order. Only headers are read, and files without one are skipped."""
    initial_bytes, max_bytes = _HEADER_BYTES
    paths_by_layout = defaultdict(list)
    for path, head in zip(
        paths, files.read_file_heads(spark, paths, initial_bytes), strict=True
    ):
        header, line_sep = _HEADER_PATTERN.match(head.decode(errors="replace")).groups()
        if not line_sep and len(head) == initial_bytes:
            (head,) = files.read_file_heads(spark, [path], max_bytes)
            header, line_sep = _HEADER_PATTERN.match(
                head.decode(errors="replace")
            ).groups()
            if not line_sep and len(head) == max_bytes:
                raise ValueError(f"{path} does not start with a CSV header")
        if header:
            paths_by_layout[
                CsvLayout(tuple(next(csv.reader([header]))), line_sep or "\n")
            ].append(path)
    return dict(paths_by_layout)


def read_csv(
    spark: SparkSession, path: str, source: Source, keep_empty_text: bool = False
) -> DataFrame:
    """Read a source's CSV file or folder, returning all header columns plus `FILE_COLUMNS`.

    Empty fields are read as null. With `keep_empty_text`, quoted empty strings are preserved so that they round-trip.
    """
    options = {"nullValue": _NOT_A_CHARACTER} if keep_empty_text else {}

    def read_group(layout: CsvLayout, paths: list[str]) -> DataFrame:
        if missing := [name for name in source.columns if name not in layout.names]:
            raise ValueError(f"{paths[0]} lacks the columns {missing} of {source.name}")
        columns = {
            name: (name, source.raw_types.get(name, "string")) for name in layout.names
        }
        return layout.read(spark, paths, columns, **options)

    dfs = [
        read_group(layout, paths)
        for layout, paths in group_files_by_layout(
            spark, files.list_data_files(spark, path)
        ).items()
    ]
    return union_all(
        dfs
        or [
            create_empty_df(spark, f"{source.raw_schema}, {CSV_FILE_SCHEMA}").drop(
                "csv_text"
            )
        ]
    )
