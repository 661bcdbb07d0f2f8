"""Load review files from the legacy exporter, which does not escape quotes reliably."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assaylake.contracts import load_contract
from assaylake.functions.csv_text import has_valid_quoting
from assaylake.lakehouse import Lakehouse
from assaylake.loading.silver import SilverLoader
from assaylake.operators.csv_records import parse_records
from assaylake.session import materialize
from assaylake.sources.feeds import REVIEWS

LEGACY_REVIEWS = "order_reviews_legacy"


def load_legacy_reviews(lake: Lakehouse, csv_files: DataFrame, batch_id: int) -> None:
    """Quarantine malformed records with their original text, and merge the valid records into silver.

    Records are not repaired, because guessing the intended values would hide the exporter's bug from its maintainers.
    `batch_id` must not collide with those of the reviews stream, which shares the quarantine table; use a date such as
    20240131.
    """
    records_df = parse_records(
        csv_files, {name: name for name in REVIEWS.columns}
    ).select(
        *REVIEWS.columns,
        col("landed_at").alias("ingestion_ts"),
        col("file_path").alias("source_file"),
        col("_record").alias("record_text"),
        col("_ragged").alias("ragged"),
        (~has_valid_quoting(col("_record"))).alias("misquoted"),
    )
    # Materialize to avoid reparsing the files for every hard rule.
    SilverLoader(lake, REVIEWS, load_contract("amendments", "legacy_reviews"))(
        materialize(records_df), batch_id
    )
