"""Pre-ingestion reports on the CSV files in the landing zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnull,
    lit,
    min_by,
    nullifzero,
    octet_length,
    regexp_extract,
    sha2,
    struct,
    when,
    zeroifnull,
)

from assaylake.functions import csv_text
from assaylake.loading.legacy import LEGACY_REVIEWS
from assaylake.session import materialize
from assaylake.sources.feeds import PAYMENTS, REVIEWS

EXPECTED_HEADERS = {
    PAYMENTS.name: PAYMENTS.columns,
    REVIEWS.name: REVIEWS.columns,
    LEGACY_REVIEWS: REVIEWS.columns,
}


def inventory(csv_files: DataFrame) -> DataFrame:
    """Count files, bytes, empty files and resent files per feed and folder.

    File contents are compared by SHA-256 digest and never shuffled. Among files with identical content, only the
    earliest is an original, so a folder's resent count is its non-empty files minus its originals.
    """
    file_metadata = materialize(
        csv_files.select(
            "feed",
            "file_path",
            "landed_at",
            regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder"),
            octet_length("csv_text").alias("size"),
            sha2("csv_text", 256).alias("digest"),
        )
    )
    original_counts = (
        file_metadata.filter(col("size") > 0)
        .groupBy("feed", "digest")
        .agg(min_by("folder", struct("landed_at", "file_path")).alias("folder"))
        .groupBy("feed", "folder")
        .agg(count("*").alias("originals"))
    )
    folder_stats = file_metadata.groupBy("feed", "folder").agg(
        count("*").alias("file_count"),
        F.sum("size").alias("total_bytes"),
        count_if(col("size") == 0).alias("empty_files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return folder_stats.join(original_counts, ["feed", "folder"], "left").select(
        "feed",
        "folder",
        "file_count",
        "total_bytes",
        "empty_files",
        (col("file_count") - col("empty_files") - zeroifnull("originals")).alias(
            "resent_files"
        ),
        "first_landed",
        "last_landed",
    )


def header_drift(
    csv_files: DataFrame, expected: Mapping[str, Sequence[str]] = EXPECTED_HEADERS
) -> DataFrame:
    """Report each file's added, missing and moved columns against its expected header. Only headers are parsed."""

    def position_in(header_column: str) -> Column:
        return nullifzero(array_position(header_column, col("column_name")).cast("int"))

    feed_header = coalesce(
        *(
            when(col("feed") == feed, lit(list(names)))
            for feed, names in expected.items()
        )
    )
    names_if_drifted = when(
        col("found") != col("expected"), array_union("expected", "found")
    )
    drift_type = (
        when(isnull("expected_position"), "added")
        .when(isnull("found_position"), "missing")
        .otherwise("moved")
    )
    return (
        csv_files.filter(col("feed").isin(list(expected)))
        .select(
            "file_path",
            feed_header.alias("expected"),
            csv_text.header("csv_text").alias("found"),
        )
        .withColumn("column_name", explode(names_if_drifted))
        .withColumns(
            {
                "expected_position": position_in("expected"),
                "found_position": position_in("found"),
            }
        )
        .filter(~equal_null("expected_position", "found_position"))
        .select(
            "file_path",
            "column_name",
            drift_type.alias("drift"),
            "expected_position",
            "found_position",
        )
    )
