"""Data quality trends from the gate results log. Identical log rows are duplicate writes of the same run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    nullif,
    sha2,
    to_date,
    transform,
    unix_date,
    when,
)

from assaylake.functions.times import period_start, seconds_between
from assaylake.operators.running import (
    running_min,
    running_sum,
    with_running_aggregates,
)
from assaylake.quality.log import parse_check_results, with_parsed_payload
from assaylake.quality.results import TABLE_LEVEL


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Return each run, numbered per asset, with its result and the failed check IDs from its payload."""
    numbered_runs = with_running_aggregates(
        runs,
        ["asset"],
        ["run_ts"],
        to_date("run_ts"),
        {"earlier_runs": running_sum(lit(1))},
    )
    failures = F.filter("parsed.results", lambda result: ~result["success"])
    failed_ids = transform(
        failures, lambda result: result["expectation_config"]["meta"]["id"]
    )
    return with_parsed_payload(numbered_runs).select(
        (col("earlier_runs") + 1).cast("int").alias("run_no"),
        "asset",
        "overall_success",
        "n_critical_failed",
        "n_warning_failed",
        (col("n_critical_failed") > 0).alias("blocks"),
        "parsed.suite_name",
        array_join(array_sort(failed_ids), ",").alias("failed_checks"),
    )


def failure_records(runs: DataFrame) -> DataFrame:
    """Return one row per failed check, with the affected column and the most informative diagnostic value."""
    empty, zero = lit(""), lit(0)
    column_name = coalesce(
        nullif("kwargs.column", empty),
        nullif(array_join("kwargs.column_list", ","), empty),
        lit(TABLE_LEVEL),
    )
    diagnostic = coalesce(
        nullif("observed_value", lit("0")),
        nullif("unexpected_count", zero).cast("string"),
        nullif("element_count", zero).cast("string"),
        nullif("exception_info", empty),
    )
    # Most runs have no failed checks, so pre-filter to avoid shuffling and parsing their payloads.
    candidate_runs = runs.filter(col("payload").contains("false")).distinct()
    return (
        parse_check_results(candidate_runs)
        .filter(~col("success"))
        .withColumns({"column_name": column_name, "diagnostic": diagnostic})
        .select(
            "run_ts",
            "asset",
            "check_id",
            "check_type",
            "severity",
            "column_name",
            "diagnostic",
        )
    )


def daily_trend(runs: DataFrame) -> DataFrame:
    """Count passed, warned and blocked runs per asset and day, with the unblocked share over seven calendar days."""
    is_blocked = col("n_critical_failed") > 0
    has_warnings = col("n_warning_failed") > 0
    daily_df = (
        runs.withColumn("payload", sha2("payload", 256))
        .distinct()
        .groupBy("asset", to_date("run_ts").alias("run_date"))
        .agg(
            count("*").alias("runs"),
            count_if(is_blocked).alias("blocked_runs"),
            count_if(~is_blocked & has_warnings).alias("warned_runs"),
            count_if(~is_blocked & ~has_warnings).alias("passed_runs"),
        )
    )
    window_7d = (
        Window.partitionBy("asset")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-6, Window.currentRow)
    )
    unblocked_count = col("runs") - col("blocked_runs")
    return daily_df.withColumn(
        "unblocked_share_7d",
        F.sum(unblocked_count).over(window_7d) / F.sum("runs").over(window_7d),
    )


def check_drift(runs: DataFrame) -> DataFrame:
    """Compute each check's weekly share of unexpected rows and its baseline over the preceding four weeks."""
    weekly_df = (
        parse_check_results(runs.distinct())
        .filter(
            isnotnull("check_id")
            & isnotnull("unexpected_count")
            & (col("element_count") > 0)
        )
        .groupBy(
            "asset", "check_id", period_start("run_ts", "week").alias("week_start")
        )
        .agg(
            count("*").alias("measurements"),
            count_if(~col("success")).alias("failed"),
            F.sum("unexpected_count").alias("unexpected"),
            F.sum("element_count").alias("elements"),
        )
    )
    baseline_window = (
        Window.partitionBy("asset", "check_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-28, -1)
    )
    shares = {
        "unexpected_share": col("unexpected") / col("elements"),
        "baseline_share": F.sum("unexpected").over(baseline_window)
        / F.sum("elements").over(baseline_window),
    }
    return weekly_df.withColumns(shares).drop("unexpected", "elements")


def find_incidents(runs: DataFrame) -> DataFrame:
    """Group each asset's consecutive blocked runs into incidents, keyed by the timestamp of the next unblocked run."""
    deduplicated_runs = runs.groupBy("asset", "run_ts").agg(
        bool_or(col("n_critical_failed") > 0).alias("blocked")
    )
    recovery_agg = {"recovered_at": running_min(when(~col("blocked"), col("run_ts")))}
    incidents = (
        with_running_aggregates(
            deduplicated_runs,
            ["asset"],
            ["run_ts"],
            to_date("run_ts"),
            recovery_agg,
            descending=True,
        )
        .filter("blocked")
        .groupBy("asset", "recovered_at")
        .agg(
            F.min("run_ts").alias("started_at"),
            F.max("run_ts").alias("last_blocked_at"),
            count("*").alias("blocked_runs"),
        )
    )
    minutes = seconds_between("started_at", "recovered_at").cast("double") / 60
    return incidents.select(
        "asset",
        "started_at",
        "last_blocked_at",
        "blocked_runs",
        "recovered_at",
        minutes.alias("minutes_to_recover"),
    )
