"""Test the data quality gate: check kinds, tolerances, severities and the results log."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, nullif

from assaylake.contracts import (
    CRITICAL,
    WARNING,
    Check,
    ColumnSpec,
    Contract,
    ContractError,
)
from assaylake.quality import measures, publishing
from assaylake.quality.checks import RowTest, register_check_kind
from assaylake.quality.evaluate import evaluate, evaluate_segments, find_failing_rows
from assaylake.quality.findings import detect_schema_drift
from assaylake.quality.gate import publish_if_passes, run_gate
from assaylake.quality.log import parse_check_results
from assaylake.quality.results import GateBlockedError
from assaylake.quality.trends import failure_records
from assaylake.session import stage
from assaylake.sources.feeds import PAYMENTS
from assaylake.tables import Archive
from tests.support.archives import write_archive
from tests.support.frames import create_df, tuples, values
from tests.support.rows import make_payment
from tests.support.traffic import measure_input_rows

ROWS = [
    (1, 5, "a"),
    (1, 1, "b"),
    (2, None, "zz"),
    (None, 0, None),
    (None, 0, "a"),
    (None, None, "a"),
]
SCHEMA = "id int, n int, `odd.name` string"

# Check kind, arguments and the expected result on ROWS: (evaluated count, unexpected count, success).
CASES = [
    ("row_count", {"at_least": 6, "at_most": 6}, (6, None, True)),
    ("row_count", {"at_most": 5}, (6, None, False)),
    ("mean", {"column": "n", "at_least": 1.5}, (4, None, True)),
    ("aggregate", {"figure": "max(n) - min(n)", "at_most": 4}, (6, None, False)),
    ("not_null", {"column": "odd.name"}, (6, 1, False)),
    ("unique", {"column": "id"}, (3, 2, False)),
    ("compound_unique", {"column_list": ["id", "n"]}, (5, 2, False)),
    (
        "compound_unique",
        {"column_list": ["id", "n"], "skip_nulls": "any"},
        (2, 0, True),
    ),
    (
        "compound_unique",
        {"column_list": ["id", "odd.name"], "skip_nulls": "never"},
        (6, 2, False),
    ),
    ("between", {"column": "n", "at_least": 0, "at_most": 5}, (4, 0, True)),
    ("between", {"column": "n", "at_least": 1}, (4, 2, False)),
    ("in_set", {"column": "odd.name", "values": ["a", "b"]}, (5, 1, False)),
    ("matches", {"column": "odd.name", "pattern": r"\A.\z"}, (5, 1, False)),
    ("pair_order", {"column": "n", "above": "id"}, (2, 1, False)),
    ("pair_order", {"column": "n", "above": "id", "or_equal": True}, (2, 0, True)),
    (
        "pair_order",
        {"column": "n", "above": "id", "or_equal": True, "skip_nulls": "all"},
        (5, 3, False),
    ),
    ("condition", {"holds": "n > 0", "where": "id IS NOT NULL"}, (3, 1, False)),
]


def check(
    kind: str,
    name: str = "check",
    severity: str = CRITICAL,
    mostly: float = 1.0,
    **arguments: object,
) -> Check:
    return Check(name, kind, severity, "It matters.", mostly, arguments)


def contract(*checks: Check) -> Contract:
    return Contract("silver", "things", "us", (ColumnSpec("id", "int"),), checks=checks)


def test_each_check_kind_returns_expected_counts_and_status():
    checks = (
        check(kind, f"{kind}.{index}", **arguments)
        for index, (kind, arguments, _) in enumerate(CASES)
    )
    result = evaluate(create_df(ROWS, SCHEMA), contract(*checks))
    assert [(r.evaluated, r.unexpected, r.success) for r in result.checks] == [
        case[2] for case in CASES
    ]
    assert result.row_count == len(ROWS)


def test_uniqueness_check_shares_single_scan_with_other_checks(spark):
    df = stage(spark.range(100).withColumn("n", nullif(col("id") % 4, lit(0))))
    results = []
    checks = [
        check(kind, kind, column=column)
        for kind, column in [("not_null", "n"), ("unique", "id"), ("mean", "n")]
    ]
    assert (
        measure_input_rows(
            spark,
            lambda: results.extend(
                evaluate(df, contract(*checks, check("row_count"))).checks
            ),
        )
        == 100
    )
    metrics = [
        (result.evaluated, result.unexpected, result.observed) for result in results
    ]
    assert metrics == [(100, 25, None), (100, 0, None), (75, None, 2), (100, None, 100)]


@pytest.mark.parametrize(
    "chosen",
    [ROWS, ROWS[:3], ROWS[3:], []],
    ids=["mixed", "repeated keys", "null keys", "empty"],
)
def test_uniqueness_check_does_not_affect_other_check_metrics(chosen):
    cases = [
        (kind, arguments)
        for kind, arguments, _ in CASES
        if "unique" not in kind and kind != "aggregate"
    ]
    other_checks = [
        check(kind, f"{kind}.{index}", **arguments)
        for index, (kind, arguments) in enumerate(cases)
    ]
    df = stage(create_df(chosen, SCHEMA))
    baseline, combined = (
        evaluate(df, contract(*other_checks, *extra))
        for extra in ([], [check("unique", column="id")])
    )
    assert (combined.row_count, combined.checks[:-1]) == (len(chosen), baseline.checks)


def test_task_retry_does_not_double_count_observed_rows(monkeypatch):
    df = create_df(ROWS[1:3], SCHEMA)
    original_observe = type(df).observe

    def observe_twice(
        input_df: DataFrame, observation: Observation, *counters: object
    ) -> DataFrame:
        original_observe(input_df.union(input_df), observation, *counters).collect()
        return input_df

    monkeypatch.setattr(type(df), "observe", observe_twice)
    result = evaluate(
        df, contract(check("unique", "key", column="id"), check("not_null", column="n"))
    )
    assert (result.row_count, [r.unexpected for r in result.checks]) == (2, [0, 1])


@pytest.mark.parametrize(
    "unusual",
    [
        check("aggregate", figure="count(DISTINCT id)", at_least=2, at_most=2),
        check("condition", holds="id IN (SELECT * FROM range(3))"),
        check("condition", holds="id <= (SELECT max(id) FROM range(3))"),
    ],
)
def test_distinct_counts_and_subqueries_work_with_uniqueness_check(unusual):
    assert evaluate(
        create_df(ROWS[1:3], SCHEMA),
        contract(check("unique", "key", column="id"), unusual),
    ).success


@pytest.mark.parametrize("figure", ["nan", "inf", "-inf"])
def test_non_finite_metric_is_logged_as_valid_json(lake, figure):
    checks = [
        check("mean", "mean", column="n", at_least=0, at_most=float("inf")),
        check("row_count", "size"),
    ]
    run_gate(
        create_df([(float(figure),)], "n double"),
        contract(*checks),
        lake.results_table(),
    )
    assert tuples(
        parse_check_results(lake.gate_runs()), "check_id", "observed_value"
    ) == [("mean", figure), ("size", "1")]


def test_tolerance_threshold_is_inclusive():
    df = create_df([(n,) for n in [*range(100), None]], "n int")
    checks = (
        check("between", f"from {minimum}", mostly=0.93, column="n", at_least=minimum)
        for minimum in (7, 8)
    )
    assert [result.success for result in evaluate(df, contract(*checks)).checks] == [
        True,
        False,
    ]


def test_empty_table_passes_row_checks_and_fails_on_null_aggregates():
    checks = [
        check("not_null", "a", column="id"),
        check("unique", "b", column="id"),
        check("mean", "c", column="n"),
    ]
    assert [
        result.success
        for result in evaluate(create_df([], SCHEMA), contract(*checks)).checks
    ] == [True, True, False]


def test_invalid_check_fails_without_affecting_other_checks():
    invalid_checks = [
        check("not_null", "lost", column="gone"),
        check("condition", "garbled", holds="n >"),
    ]
    missing_column, syntax_error, valid = evaluate(
        create_df(ROWS, SCHEMA), contract(*invalid_checks, check("row_count"))
    ).checks
    assert (missing_column.success, syntax_error.success, valid.success) == (
        False,
        False,
        True,
    )
    assert (
        "gone" in missing_column.diagnostic
        and "PARSE_SYNTAX_ERROR" in syntax_error.diagnostic
    )


@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        (check("telepathy"), "unknown kind 'telepathy'"),
        (check("between", column="n"), "at_least or at_most"),
        (check("not_null", colum="n"), "colum"),
    ],
)
def test_unknown_kinds_and_invalid_arguments_raise_contract_error(faulty, complaint):
    with pytest.raises(ContractError, match=complaint):
        evaluate(create_df(ROWS, SCHEMA), contract(faulty))


def test_custom_check_kind_can_be_registered():
    @register_check_kind("even")
    def check_even(column: str) -> RowTest:
        return RowTest(passes=col(column) % 2 == 0, applies=isnotnull(column))

    (result,) = evaluate(
        create_df(ROWS, SCHEMA), contract(check("even", column="n"))
    ).checks
    assert (result.evaluated, result.unexpected) == (4, 2)


def test_gate_blocks_only_on_critical_failure_and_logs_every_run(lake, caplog):
    range_check = check("between", "small", WARNING, column="n", at_most=1)
    table_contract = contract(check("not_null", "has_id", column="id"), range_check)
    datasets = [[(1, 1, "")], [(1, 9, "")], [(None, 9, "")]]
    passed, warned, blocked = (
        run_gate(create_df(rows, SCHEMA), table_contract, lake.results_table())
        for rows in datasets
    )

    assert [passed.status, warned.status, blocked.status] == [
        "passed",
        "warned",
        "failed",
    ]
    warned.raise_if_blocked()
    with pytest.raises(GateBlockedError, match="has_id"):
        blocked.raise_if_blocked()
    assert "small (between on n): 1 of 1 rows are unexpected" in caplog.text

    runs = lake.gate_runs().orderBy("run_ts").collect()
    summaries = [
        (run.asset, run.overall_success, run.n_critical_failed, run.n_warning_failed)
        for run in runs
    ]
    assert summaries == [
        ("silver.things", True, 0, 0),
        ("silver.things", False, 0, 1),
        ("silver.things", False, 1, 1),
    ]
    assert json.loads(runs[-1].payload) == blocked.payload()
    failures = tuples(
        failure_records(lake.gate_runs()),
        "check_id",
        "severity",
        "column_name",
        "diagnostic",
    )
    assert (
        failures
        == [("has_id", CRITICAL, "id", "1")] + [("small", WARNING, "n", "1")] * 2
    )


def test_blocked_batch_does_not_overwrite_published_rows(lake):
    target = lake.table("gold", "things")
    table_contract = contract(check("not_null", column="id"))
    for ids in ([1], [2, None]):
        publish_if_passes(
            create_df([(id_,) for id_ in ids], "id int"),
            table_contract,
            target,
            lake.results_table(),
        )
    assert (values(target.read(), "id"), lake.gate_runs().count()) == ([1], 2)


def test_blocked_month_leaves_published_total_unchanged(spark, lake, tmp_path):
    rows = [
        make_payment("o1", "2024-01-05"),
        make_payment("o2", "2024-02-05", payment_type="pix"),
        make_payment("o2", "2024-03-05"),
    ]
    outcomes_df = publishing.compute_monthly_outcomes(
        Archive(spark, write_archive(tmp_path, raw_order_payments=rows))
    )
    published_totals = []
    for month in (1, 2, 3):
        publishing.publish_total(
            lake, outcomes_df.filter(F.month("run_month") == month)
        )
        published_totals += tuples(
            publishing.published_total_table(lake).read(), "month(run_month)", "total"
        )
    assert published_totals == [(1, 10), (1, 10), (3, 20)]
    assert values(publishing.publication_log_table(lake).read(), "published") == [
        False,
        True,
        True,
    ]


def test_failing_rows_and_segments_match_gate_counts():
    range_check = check("between", "small", mostly=0.5, column="n", at_most=1)
    table_contract = contract(range_check, check("not_null", "has_n", column="n"))
    df = create_df(ROWS, SCHEMA)
    failures = tuples(
        find_failing_rows(df, table_contract), "check_id", "id", "bad_value"
    )
    assert failures == [("has_n", None, None), ("has_n", 2, None), ("small", 1, "5")]
    segments = tuples(
        evaluate_segments(df, table_contract, "id").filter("unexpected > 0"),
        "check_id",
        "id",
        "success",
    )
    assert segments == [("has_n", None, False), ("has_n", 2, False), ("small", 1, True)]


def test_detect_schema_drift_reports_each_drift_type():
    declared_columns = (
        ColumnSpec("id", "int", nullable=False),
        ColumnSpec("n", "long"),
        ColumnSpec("gone", "string"),
        ColumnSpec("one", "int", nullable=False),
    )
    drift_df = detect_schema_drift(
        create_df(ROWS, SCHEMA).withColumn("one", lit(1)),
        replace(contract(), columns=declared_columns),
    )
    assert tuples(drift_df, "column_name", "finding", "null_rows") == [
        ("gone", "missing", None),
        ("id", "null_violation", 3),
        ("n", "type_mismatch", 2),
        ("odd.name", "undeclared", 1),
        ("one", "ok", 0),
    ]


def test_learned_bounds_produce_loadable_contract_checks(spark, lake, tmp_path):
    amounts = {"2024-01-01": "10", "2024-02-01": "20.50", "2024-08-01": "99"}
    rows = [
        make_payment(load_date, load_date, payment_value=amount)
        for load_date, amount in amounts.items()
    ]
    archive = Archive(spark, write_archive(tmp_path, raw_order_payments=rows))

    measures.propose_contracts(
        lake, measures.learn_bounds(archive, dt.date(2024, 7, 1))
    )

    (result,) = evaluate(
        archive.silver(PAYMENTS), measures.load_proposed_contract(lake, PAYMENTS)
    ).checks
    assert result.check.arguments == {
        "column": "payment_value",
        "at_least": 10,
        "at_most": 20.5,
    }
    assert (result.evaluated, result.unexpected) == (3, 1)
