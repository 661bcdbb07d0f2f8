"""Evaluate a table against all checks in a contract with a single query.

Each uniqueness test scans its key columns and pre-aggregates their hashes in each task before the shuffle. Distinct
hashes imply distinct keys, so a follow-up query counts the actual keys only if a hash is duplicated. Row and aggregate
metrics are observed during the first uniqueness test's scan. They share a separate scan if there is no uniqueness test,
if any of them needs a non-additive aggregate, or if rows may not have been observed exactly once.
"""

from __future__ import annotations

import re
from fractions import Fraction
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from assaylake.contracts import Check, Contract
from assaylake.functions.columns import (
    any_of,
    as_column,
    typed_null,
    quoted,
    explode_rows,
    total,
)
from assaylake.operators.frames import union_all
from assaylake.quality.checks import (
    AggregateTest,
    UniqueKeyTest,
    RowTest,
    Test,
    build_test,
)
from assaylake.quality.results import CheckResult, GateResult

_ROW_COUNT = "_row_count"


def evaluate(df: DataFrame, contract: Contract) -> GateResult:
    """Run the contract's checks on `df`. A check with an analysis error (e.g. a missing column) fails with that error."""
    tests = {check.id: build_test(check) for check in contract.checks}
    errors: dict[str, str] = {}
    try:
        metrics = _compute_all_metrics(df, tests)
    except AnalysisException:
        # Either a check is invalid for this schema, or Spark cannot observe it (e.g. some subqueries).
        errors = _find_analysis_errors(df, tests)
        metrics = _collect_metrics(
            _build_metrics_df(
                df, {name: test for name, test in tests.items() if name not in errors}
            )
        )
    for name, test in tests.items():
        if (
            isinstance(test, UniqueKeyTest)
            and name not in errors
            and metrics[name].unexpected
        ):
            metrics[name] = compute_uniqueness_metrics(df, test).first()
    results = (
        (
            CheckResult(check, success=False, error=errors[check.id])
            if check.id in errors
            else _build_check_result(check, tests[check.id], metrics[check.id])
        )
        for check in contract.checks
    )
    return GateResult(contract, metrics[_ROW_COUNT], tuple(results))


def compute_uniqueness_metrics(df: DataFrame, test: UniqueKeyTest) -> DataFrame:
    """Return one row of key uniqueness metrics. Every row with a duplicated key counts as unexpected."""
    key_counts = (
        df.filter(test.applies)
        .groupBy(*map(quoted, test.columns))
        .agg(count("*").alias("_size"))
    )
    is_duplicate = col("_size") > 1
    return key_counts.agg(
        total("_size").alias("evaluated"),
        total("_size", where=is_duplicate).alias("unexpected"),
        count_if(is_duplicate).alias("repeated_keys"),
        zeroifnull(F.max("_size")).alias("largest_group"),
    )


def find_failing_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Return each row once per failed row-level check, with `check_id`, `severity` and `bad_value` as a string."""

    def build_check_columns(check: Check, test: RowTest) -> dict[str, Column]:
        column = check.arguments.get("column")
        return {
            "check_id": lit(check.id),
            "severity": lit(check.severity),
            "bad_value": (
                as_column(column).cast("string") if column else typed_null("string")
            ),
            "_fails": test.fails,
        }

    check_columns = [
        build_check_columns(check, test) for check, test in _build_row_tests(contract)
    ]
    failing_df = df.filter(any_of(columns["_fails"] for columns in check_columns))
    return (
        failing_df.select("*", explode_rows(check_columns))
        .filter("_fails")
        .drop("_fails")
    )


def evaluate_segments(df: DataFrame, contract: Contract, segment_col: str) -> DataFrame:
    """Evaluate the contract's row-level checks for each value of `segment_col`, to locate the source of failures."""

    def build_metric_columns(check: Check, test: RowTest) -> dict[str, Column]:
        evaluated = count_if(test.applies)
        unexpected = count_if(test.fails)
        return {
            "check_id": lit(check.id),
            "severity": lit(check.severity),
            "evaluated": evaluated,
            "unexpected": unexpected,
            "success": _within_tolerance(check, evaluated, unexpected),
        }

    check_metrics = explode_rows(
        build_metric_columns(check, test) for check, test in _build_row_tests(contract)
    )
    return df.groupBy(segment_col).agg(check_metrics)


def _build_row_tests(contract: Contract) -> list[tuple[Check, RowTest]]:
    tests = [
        (check, test)
        for check in contract.checks
        if isinstance(test := build_test(check), RowTest)
    ]
    if not tests:
        raise ValueError(f"{contract.asset} has no checks on single rows")
    return tests


def _compute_all_metrics(df: DataFrame, tests: dict[str, Test]) -> dict[str, Any]:
    """Compute the row count and each test's metrics, reusing the uniqueness tests' scans where possible."""
    key_test_ids = [
        name for name, test in tests.items() if isinstance(test, UniqueKeyTest)
    ]
    if not key_test_ids or any(
        isinstance(test, AggregateTest) and not test.summed for test in tests.values()
    ):
        return _collect_metrics(_build_metrics_df(df, tests))
    observation = Observation()
    metrics = _collect_metrics(_build_metrics_df(df, tests, observation))
    # A task retried after losing shuffle output is observed twice, whereas the uniqueness test never double-counts.
    keyed_row_count = metrics[key_test_ids[0]].evaluated
    if keyed_row_count and (observed := observation.get)[_ROW_COUNT] == keyed_row_count:
        return metrics | observed
    other_tests = {
        name: test for name, test in tests.items() if name not in key_test_ids
    }
    return metrics | _collect_metrics(_build_metrics_df(df, other_tests))


def _build_metrics_df(
    df: DataFrame, tests: dict[str, Test], observation: Observation | None = None
) -> DataFrame:
    """Build one metrics column per test, with one row per uniqueness test and one row for all other tests.

    If `observation` is given, it collects the other tests' metrics instead.
    """
    aggregates = [count("*").alias(_ROW_COUNT)]
    aggregates += (
        _metric_aggregates(test).alias(name)
        for name, test in tests.items()
        if not isinstance(test, UniqueKeyTest)
    )
    metric_dfs = [df.agg(*aggregates)] if observation is None else []
    for name, test in tests.items():
        if isinstance(test, UniqueKeyTest):
            input_df = df if metric_dfs else df.observe(observation, *aggregates)
            metric_dfs.append(
                _compute_hashed_key_metrics(input_df, test).select(
                    struct("evaluated", "unexpected").alias(name)
                )
            )
    return union_all(metric_dfs)


def _collect_metrics(metrics_df: DataFrame) -> dict[str, Any]:
    return {
        name: metrics
        for row in metrics_df.collect()
        for name, metrics in row.asDict().items()
        if metrics is not None
    }


def _compute_hashed_key_metrics(df: DataFrame, test: UniqueKeyTest) -> DataFrame:
    """Compute uniqueness metrics on the key's hash. `evaluated` is exact, while `unexpected` is an upper bound."""
    key_cols = list(map(quoted, test.columns))
    # Equal maps, and strings that are equal under a collation, may have different hashes.
    if re.search("map<| collate ", df.select(*key_cols).schema.simpleString()):
        return compute_uniqueness_metrics(df, test)
    return compute_uniqueness_metrics(
        df.filter(test.applies).select(xxhash64(*key_cols).alias("digest")),
        UniqueKeyTest(("digest",)),
    )


def _metric_aggregates(test: RowTest | AggregateTest) -> Column:
    evaluated = count_if(test.applies).alias("evaluated")
    if isinstance(test, RowTest):
        return struct(evaluated, count_if(test.fails).alias("unexpected"))
    return struct(evaluated, test.figure.cast("double").alias("observed"))


def _find_analysis_errors(df: DataFrame, tests: dict[str, Test]) -> dict[str, str]:
    errors = {}
    for name, test in tests.items():
        try:
            _build_metrics_df(df, {name: test})
        except AnalysisException as error:
            errors[name] = str(error).strip().partition("\n")[0]
    return errors


def _build_check_result(check: Check, test: Test, metrics: Row) -> CheckResult:
    if isinstance(test, AggregateTest):
        value = metrics.observed
        observed = int(value) if value is not None and value.is_integer() else value
        return CheckResult(
            check, test.accepts(value), metrics.evaluated, observed=observed
        )
    success = _within_tolerance(check, metrics.evaluated, metrics.unexpected)
    return CheckResult(check, success, metrics.evaluated, metrics.unexpected)


def _within_tolerance(
    check: Check, evaluated: int | Column, unexpected: int | Column
) -> bool | Column:
    """Check the pass rate against `mostly`. Integer arithmetic keeps the boundary exact: 99 of 100 rows meets 0.99."""
    threshold = Fraction(str(check.mostly))
    return (
        evaluated - unexpected
    ) * threshold.denominator >= evaluated * threshold.numerator
