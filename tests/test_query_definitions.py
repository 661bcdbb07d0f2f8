"""Tests that every query with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from assaylake.contracts import CRITICAL, load_contract
from assaylake.definitions import get_sql_definition
from assaylake.marts.catalog import CORE_MARTS, MARTS
from assaylake.queries import QUERIES
from tests.support.archives import create_duckdb_views, write_archive
from tests.support.frames import assert_same_rows, tuples
from tests.support.rows import item, make_order

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
GUARDED_MARTS = "run_guarded_marts"
MART_GATES = "gate_business_marts"
QUERIES_WITHOUT_SQL = [
    name
    for name in QUERIES
    if name not in (*QUERIES_WITH_SQL, GUARDED_MARTS, MART_GATES)
]
ARCHIVE_FIXTURES = ["typical_archive", "awkward_archive", "empty_archive"]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single query would leave most cores idle."""

    def run_query(name: str, archive_dir: str) -> tuple[list[str], list[tuple]]:
        result_df = QUERIES[name](spark, archive_dir)
        return result_df.columns, tuples(result_df)

    cases = [
        test_item.callspec.params
        for test_item in request.session.items
        if test_item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["archive"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["archive"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("archive", ARCHIVE_FIXTURES)
def test_query_matches_sql_definition(results, request, name, archive):
    expected = create_duckdb_views(request.getfixturevalue(archive)).execute(
        get_sql_definition(QUERIES[name])
    )
    columns, rows = results[name, archive].result()
    assert columns == [column for column, *_ in expected.description]
    assert_same_rows(rows, expected.fetchall())


def compute_expected_check_results(archive_dir: str, mart: str) -> list[tuple]:
    """Evaluate a mart's quality checks row by row against the output of its SQL definition."""
    rows = (
        create_duckdb_views(archive_dir)
        .sql(get_sql_definition(QUERIES[f"gold_{mart}"]))
        .to_arrow_table()
        .to_pylist()
    )
    check_results = []
    for check in load_contract("gold", mart).checks:
        args = check.arguments
        column_values = [
            tuple(map(row.get, args.get("column_list", [args.get("column")])))
            for row in rows
        ]
        if check.kind == "between":
            low, high = args["at_least"], args.get("at_most", float("inf"))
            failure_flags = [
                not low <= value <= high
                for (value,) in column_values
                if value is not None
            ]
        elif "unique" in check.kind:
            key_counts = Counter(column_values)
            failure_flags = [key_counts[key] > 1 for key in column_values]
        else:
            failure_flags = [value is None for (value,) in column_values]
        passed = len(failure_flags) - sum(failure_flags) >= check.mostly * len(
            failure_flags
        )
        outcome = (
            (None, bool(rows))
            if check.kind == "row_count"
            else (sum(failure_flags), passed)
        )
        check_results.append(
            (f"gold.{mart}", check.id, check.severity, len(failure_flags), *outcome)
        )
    return check_results


@pytest.mark.parametrize("name", [MART_GATES])
@pytest.mark.parametrize("archive", ARCHIVE_FIXTURES)
def test_mart_gates_match_brute_force_results(results, request, name, archive):
    archive_dir = request.getfixturevalue(archive)
    expected = [
        result
        for mart in MARTS
        if mart not in CORE_MARTS
        for result in compute_expected_check_results(archive_dir, mart)
    ]
    assert len(expected) == 55
    assert_same_rows(results[name, archive].result()[1], expected)


@pytest.fixture(scope="module")
def loss_making_archive(spark, tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("losses"),
        raw_orders=[make_order()],
        raw_order_items=[item(price="-10")],
    )


@pytest.mark.parametrize("name", [GUARDED_MARTS])
@pytest.mark.parametrize("archive", [*ARCHIVE_FIXTURES, "loss_making_archive"])
def test_guarded_marts_are_published_iff_critical_checks_pass(
    results, request, name, archive
):
    expected = []
    for mart in MARTS:
        check_results = compute_expected_check_results(
            request.getfixturevalue(archive), mart
        )
        expected_count = max(
            evaluated_count for _, _, _, evaluated_count, *_ in check_results
        )
        expected.append(
            (
                f"gold.{mart}",
                expected_count,
                all(result[-1] for result in check_results if result[2] == CRITICAL),
            )
        )
    _, rows = results[name, archive].result()
    assert_same_rows(
        [(asset, row_count, published) for asset, row_count, *_, published in rows],
        expected,
    )
    assert archive != "loss_making_archive" or any(
        expected_count and not published for _, expected_count, published in expected
    )
