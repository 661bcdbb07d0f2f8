"""Bronze ingestion with schema evolution for event feeds, whose files may add, drop or reorder columns."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    try_url_decode,
    unix_micros,
    when,
)

from assaylake.functions.columns import built_once, to_ddl
from assaylake.functions.parsing import parse_as
from assaylake.lakehouse import Lakehouse
from assaylake.loading.bronze import LOAD_FILE, LOAD_TS, with_load_metadata
from assaylake.operators.csv_records import parse_records, parse_headers
from assaylake.operators.frames import union_all
from assaylake.operators.type_inference import (
    profile_column_types,
    infer_initial_types,
    find_type_violations,
)
from assaylake.session import cached
from assaylake.sources import files
from assaylake.sources.csv_files import FILE_COLUMNS, group_files_by_layout
from assaylake.sources.feeds import ARRIVAL_COLUMNS, ARRIVAL_TYPES
from assaylake.sources.table import BATCH_ID, Table

# Exceeding this many distinct names indicates headerless files whose first records are being parsed as headers.
MAX_COLUMNS = 2_000

_RESERVED_NAMES = (*FILE_COLUMNS, BATCH_ID, *ARRIVAL_COLUMNS)
_TYPE_CONFLICT_SCHEMA = "file_path string, column_name string, known_type string, found_type string, bad_cells bigint, example string"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedColumn:
    """A CSV header name, its bronze column name, and its inferred type (None until a file provides values)."""

    header: str
    column: str
    type: str | None = None


class EvolvingBronzeLoader:
    """Loads batches of CSV files into bronze, matching columns by header name.

    A new header name adds a string column. The feed's schema is persisted, and existing rows read as null in the new
    column, so no reload or rewrite is needed. With `guard_types`, each column's type is inferred once, and later files
    with incompatible values are reported in `breaks` instead of being loaded.

    Ingestion metadata comes from, in order of precedence: the row's own `ingestion_ts` and `source_file`, partition
    folders such as `ingestion_ts=...` in its file path, and the file's modification time and path. It never depends on
    when the load runs.
    """

    def __init__(
        self,
        lake: Lakehouse,
        feed: str,
        expected: Sequence[str] = (),
        guard_types: bool = False,
    ) -> None:
        self.lake = lake
        self.feed = feed
        self.expected = expected
        self.guard_types = guard_types
        self.breaks = lake.table(
            "dq", f"type_breaks_{feed}", f"{_TYPE_CONFLICT_SCHEMA}, {BATCH_ID} bigint"
        )

    def columns(self) -> list[FeedColumn]:
        schema_json = files.read_latest_version(
            self.lake.spark, self.lake.schema_folder(self.feed)
        )
        return _evolve_schema(
            [FeedColumn(**entry) for entry in json.loads(schema_json or "[]")],
            self.expected,
        )

    def table(self) -> Table:
        text_types = {column.column: "string" for column in self.columns()}
        audit_types = ARRIVAL_TYPES | {LOAD_TS: "timestamp_ntz", LOAD_FILE: "string"}
        return self.lake.table("bronze", self.feed, to_ddl(text_types | audit_types))

    def load_files(self, files_df: DataFrame, batch_id: int) -> None:
        """Load the files in the `path` column of `files_df`, with one Spark CSV scan per header layout."""
        sorted_files = sorted(
            files_df.select(unix_micros("modificationTime"), "path").collect()
        )
        paths_by_layout = group_files_by_layout(
            self.lake.spark, [path for _, path in sorted_files]
        )

        def read_records(column_mapping: Mapping[str, str]) -> DataFrame:
            columns = {
                header: (column, "string") for header, column in column_mapping.items()
            }
            return union_all(
                layout.read(self.lake.spark, paths, columns)
                for layout, paths in paths_by_layout.items()
            )

        if paths_by_layout:
            self._load(
                [name for layout in paths_by_layout for name in layout.names if name],
                read_records,
                batch_id,
            )

    def load_texts(self, csv_files: DataFrame, batch_id: int) -> None:
        """Load files that are archived as rows of `CSV_FILE_SCHEMA`."""
        first_seen = F.min(struct("landed_at", "file_path", "position")).alias(
            "first_seen"
        )
        headers_df = (
            parse_headers(csv_files)
            .groupBy("column_name")
            .agg(first_seen)
            .orderBy("first_seen")
        )
        headers = [
            row.column_name
            for row in headers_df.take(MAX_COLUMNS + len(ARRIVAL_COLUMNS) + 1)
        ]
        self._load(
            headers,
            lambda column_mapping: parse_records(csv_files, column_mapping).drop(
                "_record", "_ragged"
            ),
            batch_id,
        )

    def _load(
        self,
        headers: list[str],
        read_records: Callable[[Mapping[str, str]], DataFrame],
        batch_id: int,
    ) -> None:
        bronze_table = self.lake.table("bronze", self.feed)
        # Downstream streams track bronze files by name, so a retry must not rewrite a committed batch.
        if bronze_table.partition(BATCH_ID, batch_id).exists():
            return
        columns = _evolve_schema(self.columns(), headers)
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"the headers of feed {self.feed} name more than {MAX_COLUMNS} columns"
            )
        records_df = read_records(
            {column.header: column.column for column in columns}
            | {name: name for name in ARRIVAL_COLUMNS}
        )
        if self.guard_types:
            columns, records_df = self._guard(columns, records_df, batch_id)

        folder = self.lake.schema_folder(self.feed)
        if (
            schema_json := json.dumps(list(map(asdict, columns)))
        ) != files.read_latest_version(self.lake.spark, folder):
            files.save_version(self.lake.spark, folder, schema_json)
        timestamped_df = records_df.withColumn("ingestion_ts", _parse_ingestion_ts())
        source_file = coalesce(_extract_partition_value("source_file"), "file_path")
        bronze_table.append_batch(
            with_load_metadata(timestamped_df, col("landed_at"), source_file), batch_id
        )

    def _guard(
        self, columns: list[FeedColumn], records_df: DataFrame, batch_id: int
    ) -> tuple[list[FeedColumn], DataFrame]:
        """Infer missing types and record type violations. Return the updated columns and the records of valid files."""
        with cached(
            profile_column_types(
                records_df, {column.header: column.column for column in columns}
            )
        ) as profile_df:
            if any(column.type is None for column in columns):
                inferred_types = dict(infer_initial_types(profile_df).collect())
                columns = [
                    replace(
                        column, type=column.type or inferred_types.get(column.header)
                    )
                    for column in columns
                ]
            self.breaks.append_batch(
                find_type_violations(
                    profile_df, {column.header: column.type for column in columns}
                ),
                batch_id,
            )
        violations = self.breaks.partition(BATCH_ID, batch_id)
        if not violations.exists():
            return columns, records_df
        logger.error(
            "files of feed %s break its column types and were not loaded; see %s",
            self.feed,
            violations.path,
        )
        return columns, records_df.join(violations.read(), "file_path", "left_anti")


def _evolve_schema(
    existing_columns: list[FeedColumn], headers: Iterable[str]
) -> list[FeedColumn]:
    """Append new headers as columns. Names are sanitized, as Spark is case-insensitive and restricts some characters."""
    columns = {column.header: column for column in existing_columns}
    used_names = {
        *_RESERVED_NAMES,
        *(column.column.lower() for column in existing_columns),
    }
    for header in headers:
        if header in columns or header in ARRIVAL_COLUMNS:
            continue
        name = re.sub(r"\W", "_", header).lstrip("_") or "column"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns[header] = FeedColumn(header, name)
    return list(columns.values())


@built_once
def _parse_ingestion_ts() -> Column:
    return parse_as(
        coalesce("ingestion_ts", _extract_partition_value("ingestion_ts")), "timestamp"
    )


@built_once
def _extract_partition_value(name: str) -> Column:
    """Extract the value of a `name=value` folder from the file path, undoing both URL and partition escaping."""
    value = regexp_extract("file_path", f"/{name}=([^/]*)/", 1)
    for _ in range(2):
        value = try_url_decode(F.replace(value, lit("+"), lit("%2B")))
    return when(col("file_path").contains(f"/{name}="), value)
