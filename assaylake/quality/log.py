"""Parse the JSON payloads in the gate results log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    size,
    when,
)

from assaylake.contracts import CRITICAL, WARNING

_PAYLOAD_SCHEMA = """
    suite_name string,
    results array<struct<
        success boolean,
        expectation_config struct<
            type string,
            kwargs struct<column string, column_list array<string>>,
            meta struct<id string, severity string>>,
        result struct<observed_value string, element_count bigint, unexpected_count bigint, exception_info string>>>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_payload(runs: DataFrame) -> DataFrame:
    """Add a `parsed` column with the run's payload as a struct, or null if the payload is not valid JSON.

    Spark would partially parse a truncated payload and ignore trailing text. To reject both, each payload is wrapped
    in an envelope whose last field is only reached after a complete JSON value.
    """
    envelope = concat(lit('{"payloads": ['), "payload", lit('], "whole": true}'))
    schema = f"payloads array<struct<{_PAYLOAD_SCHEMA}>>, whole boolean"
    is_valid = col("_opened.whole") & (size("_opened.payloads") == 1)
    return (
        runs.withColumn("_opened", from_json(envelope, schema, _STRICT_JSON_OPTIONS))
        .withColumn("parsed", when(is_valid, get("_opened.payloads", 0)))
        .drop("_opened")
    )


def parse_check_results(runs: DataFrame) -> DataFrame:
    """Return one row per run and check, with the run's `run_ts` and `asset`. Invalid JSON payloads are skipped."""
    # With plain `inline`, Spark would push a non-empty array filter down to the scan and parse every payload again.
    checks = with_parsed_payload(runs).select(
        "run_ts", "asset", inline_outer("parsed.results")
    )
    return checks.dropna("all", subset=["success", "expectation_config"]).select(
        "run_ts",
        "asset",
        col("expectation_config.meta.id").alias("check_id"),
        col("expectation_config.type").alias("check_type"),
        when(col("expectation_config.meta.severity") == CRITICAL, CRITICAL)
        .otherwise(WARNING)
        .alias("severity"),
        "expectation_config.kwargs",
        "success",
        "result.*",
    )
