"""Tests for the scheduled jobs and their CLI, using a small synthetic dataset."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pytest

from assaylake.cli import main
from assaylake.lakehouse import Lakehouse
from assaylake.loading.history import get_history_table
from assaylake.loading.silver import SilverLoader
from assaylake.marts.catalog import CORE_MARTS, MARTS
from assaylake.models.catalog import DELIVERY_DAYS, refresh_scores
from assaylake.plans.dimensions import run_dimensions
from assaylake.plans.end_to_end import run_end_to_end
from assaylake.plans.events import start_event_streams, run_events
from assaylake.plans.gold import run_gold, run_gold_unless_blocked
from assaylake.plans.report import JobFailedError
from assaylake.quality.results import GateResult
from assaylake.reports.catalog import REPORTS, refresh_report
from assaylake.session import run_concurrently
from assaylake.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    SOURCES,
    Source,
)
from assaylake.streaming.catalog import STREAMS
from assaylake.streaming.enriched_items import enriched_items_table
from tests.support.frames import tuples, values
from tests.support.rows import header, item, make_order, raw, write_file

# The payment type is undeclared, so the payments gate fails. All other critical checks pass.
EXPORT_LINES = {
    ORDERS: [
        "o1,c1,DELIVERED,2024-01-02 10:00:00,,2024-01-03,2024-01-05,2024-01-10",
        ",c1,created,2024-01-20,,,,",
    ],
    ITEMS: ["o1,1,p1,s1,2024-01-04,50.00,10.00"],
    PAYMENTS: ["o1,1,pix,1,60.00"],
    REVIEWS: ["r1,o1,5,,,2024-01-15,2024-01-16"],
    CUSTOMERS: ["c1,u1,01037,sao paulo,sp", ",u2,01037,sao paulo,sp"],
    PRODUCTS: ["p1,brinquedos,40,300,1,225,16,10,14"],
    SELLERS: ["s1,01037,sao paulo,sp"],
    GEOLOCATION: ["01037,-23.55,-46.64,sao paulo,sp"],
    CATEGORIES: ["brinquedos,toys"],
}


def write_exports(lake: Lakehouse, sources: Iterable[Source]) -> None:
    for source in sources:
        write_file(
            f"{lake.export_folder(source)}/export.csv",
            header(source),
            *EXPORT_LINES[source],
        )


def get_row_counts(lake: Lakehouse) -> list[int]:
    table_getters = (lake.bronze_table, lake.silver_table, lake.quarantine_table)
    return run_concurrently(
        lake.spark,
        lambda table: table.read().count(),
        (get_table(source) for source in SOURCES for get_table in table_getters),
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Lakehouse:
    """Return a lakehouse populated by one end-to-end run."""
    lake = Lakehouse(
        spark,
        str(tmp_path_factory.mktemp("shop")),
        prefix=f"test_{uuid.uuid4().hex[:8]}",
    )
    write_exports(lake, SOURCES)
    run_end_to_end(lake).raise_errors()
    return lake


def test_rerun_adds_no_rows_and_failed_payments_gate_does_not_block_gold(shop):
    counts_before = get_row_counts(shop)
    report = run_end_to_end(shop)

    assert get_row_counts(shop) == counts_before
    assert [outcome.asset for outcome in report.outcomes if not outcome.usable] == [
        PAYMENTS.asset
    ]
    assert report["gold.daily_orders"].gate.row_count == 1
    with pytest.raises(JobFailedError, match="fact_order_payments failed"):
        report.raise_if_failed()


def test_every_layer_can_be_read_with_sql(spark, shop):
    assert values(spark.table(f"{shop.prefix}_bronze.orders"), "order_status") == [
        "DELIVERED",
        "created",
    ]
    assert values(
        spark.table(f"{shop.prefix}_silver.dim_customer"), "customer_city"
    ) == ["Sao Paulo"]
    assert values(
        spark.table(f"{shop.prefix}_quarantine.fact_orders"), "quarantine_reason"
    ) == ["order_id_null"]
    assert values(
        spark.table(f"{shop.prefix}_gold.delivery_performance"), "avg_days_to_delivery"
    ) == [3.0]
    assert "gold.daily_orders" in values(
        spark.table(f"{shop.prefix}_dq.run_results"), "asset"
    )


def test_every_mart_and_report_runs_on_stored_tables(shop):
    assert {
        outcome.status for outcome in run_gold(shop, MARTS, guarded=True).outcomes
    } == {"passed"}
    row_counts = dict(
        zip(
            REPORTS,
            run_concurrently(
                shop.spark, lambda name: refresh_report(shop, name).count(), REPORTS
            ),
        )
    )
    assert (
        row_counts["rule_counts"],
        row_counts["orphans"],
        row_counts["undeclared_values"],
        row_counts["incidents"],
    ) == (19, 9, 1, 1)


def test_every_stream_consumes_event_job_bronze_tables(shop):
    exit_codes = run_concurrently(
        shop.spark, lambda name: main(["stream", name, "--root", shop.root]), STREAMS
    )
    assert set(exit_codes) == {0}
    assert tuples(enriched_items_table(shop).read(), "category", "seller_state") == [
        ("toys", "SP")
    ]


def test_scoring_requires_fitted_model(shop):
    with pytest.raises(FileNotFoundError, match="no model"):
        main(["predict", "delivery_days", "--root", shop.root])
    assert main(["predict", "delivery_days", "--refit", "--root", shop.root]) == 0
    assert tuples(refresh_scores(shop, DELIVERY_DAYS)) == [("o1", 3, pytest.approx(3))]


def test_cli_exit_code_reflects_gate_and_audit_results(shop, capsys):
    lake_args = ["--root", shop.root, "--prefix", shop.prefix]
    assert main(["gate", "silver", "fact_orders", "dim_category", *lake_args]) == 0
    assert (
        capsys.readouterr().out
        == "silver.fact_orders: passed\nsilver.dim_category: warned\n"
    )
    assert main(["gate", "silver", *lake_args]) == 1
    assert "silver.fact_order_payments: failed" in capsys.readouterr().out
    assert main(["audit", "orders", *lake_args]) == 0


def test_cli_runs_query_and_writes_output(spark, awkward_archive, tmp_path):
    assert (
        main(
            [
                "query",
                "quarantine_report",
                awkward_archive,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 19


def test_failed_source_load_blocks_gold_but_not_other_sources(lake):
    write_exports(lake, [source for source in SOURCES if source != SELLERS])
    report = run_end_to_end(lake)

    unfinished = {
        outcome.asset: outcome.status
        for outcome in report.outcomes
        if outcome.gate is None
    }
    assert unfinished == {SELLERS.asset: "error"} | {
        f"gold.{mart}": "skipped" for mart in CORE_MARTS
    }
    assert not lake.table("gold", "daily_orders").exists()
    with pytest.raises(JobFailedError, match="dim_seller was not loaded"):
        report.raise_errors()


def test_standalone_gold_job_is_skipped_until_upstream_gate_passes(lake):
    def ingest_and_run_gold(filename: str, line: str) -> str:
        write_file(f"{lake.landing_folder(ORDERS)}/{filename}", header(ORDERS), line)
        run_events(lake, [ORDERS.name])
        return run_gold_unless_blocked(lake, ["daily_orders"])[
            "gold.daily_orders"
        ].status

    assert ingest_and_run_gold("a.csv", "o1,c1,teleported,2024-01-02,,,,") == "skipped"
    assert ingest_and_run_gold("b.csv", "o1,c1,shipped,2024-01-02,,,,") == "passed"


def test_dimension_job_resumes_after_last_completed_snapshot(lake):
    def load_snapshot(snapshot: str, *lines: str) -> list[tuple]:
        write_file(
            f"{lake.export_folder(CATEGORIES)}/{snapshot}/all.csv",
            header(CATEGORIES),
            *lines,
        )
        run_dimensions(lake, ["category"], history=True).raise_if_failed()
        return tuples(lake.silver(CATEGORIES), *CATEGORIES.columns)

    assert load_snapshot("2024-01-01", "livros,book", "artes,art") == [
        ("artes", "art"),
        ("livros", "book"),
    ]
    write_file(
        f"{lake.export_folder(CATEGORIES)}/2024-01-01/all.csv", "no longer readable"
    )
    assert load_snapshot("2024-01-02", "livros,books") == [
        ("artes", "art"),
        ("livros", "books"),
    ]
    assert values(
        get_history_table(lake, CATEGORIES).read(), "product_category_name_english"
    ) == ["art", "book", "books"]


def test_gate_runs_on_every_snapshot_even_if_later_corrected(lake):
    for snapshot, line in {
        "2024-01-01": "livros,",
        "2024-01-02": "livros,books",
    }.items():
        write_file(
            f"{lake.export_folder(CATEGORIES)}/{snapshot}/all.csv",
            header(CATEGORIES),
            line,
        )
    run_dimensions(lake, ["category"]).raise_if_failed()
    assert [
        failed_count
        for _, failed_count in tuples(lake.gate_runs(), "run_ts", "n_critical_failed")
    ] == [1, 0]


def test_guarded_mart_keeps_previous_rows_when_gate_fails(lake):
    def publish(batch_id: int, price: str) -> GateResult:
        SilverLoader(lake, ITEMS)(
            raw(ITEMS, [item(loaded=f"2024-01-0{batch_id}", price=price)]), batch_id
        )
        return run_gold(lake, ["daily_revenue"], guarded=True)[
            "gold.daily_revenue"
        ].gate

    SilverLoader(lake, ORDERS)(raw(ORDERS, [make_order()]), 0)
    valid_result = publish(1, "10")
    invalid_result = publish(2, "-10")
    assert (valid_result.status, invalid_result.status, invalid_result.row_count) == (
        "passed",
        "failed",
        1,
    )
    assert values(lake.spark.table(f"{lake.prefix}_gold.daily_revenue"), "revenue") == [
        10
    ]


@pytest.mark.parametrize(("guard_types", "rejects"), [(False, 1), (True, 0)])
def test_feed_with_schema_drift_loads_into_silver(lake, guard_types, rejects):
    landing_dir = lake.landing_folder(PAYMENTS)
    write_file(f"{landing_dir}/a.csv", header(PAYMENTS), "o1,1,boleto,1,9")
    run_events(lake, [PAYMENTS.name], guard_types).raise_if_failed()
    write_file(
        f"{landing_dir}/b.csv",
        "\ufefforder_id,currency,payment_value,payment_sequential",
        "o1,BRL,8,1",
        "o2,,7,1",
    )
    write_file(f"{landing_dir}/c.csv", header(PAYMENTS), "o3,1,boleto,1,six")
    run_events(lake, [PAYMENTS.name], guard_types).raise_if_failed()

    assert tuples(lake.silver(PAYMENTS), "order_id", "payment_value") == [
        ("o1", 8),
        ("o2", 7),
    ]
    assert lake.quarantine_table(PAYMENTS).read().count() == rejects
    assert "BRL" in values(
        lake.spark.table(f"{lake.prefix}_bronze.order_payments"), "currency"
    )
    assert values(
        lake.spark.table(f"{lake.prefix}_silver.fact_order_payments"), "order_id"
    ) == ["o1", "o2"]


def test_event_job_runs_continuously_then_resumes_as_scheduled_job(lake):
    landing_dir = lake.landing_folder(PAYMENTS)
    write_file(f"{landing_dir}/a.csv", header(PAYMENTS), "o1,1,boleto,1,9")
    streams = start_event_streams(lake, "1 second", [PAYMENTS.name])
    try:
        for stream in streams:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    assert (values(lake.silver(PAYMENTS), "order_id"), lake.gate_runs().count()) == (
        ["o1"],
        1,
    )

    write_file(f"{landing_dir}/b.csv", header(PAYMENTS), "o2,1,boleto,1,9")
    run_events(lake, [PAYMENTS.name]).raise_if_failed()
    assert (
        values(lake.raw(PAYMENTS), "order_id")
        == values(lake.silver(PAYMENTS), "order_id")
        == ["o1", "o2"]
    )
