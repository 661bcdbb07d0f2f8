"""Tests for streaming behavior across micro-batches and failure recovery."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from assaylake.definitions import get_sql_definition
from assaylake.lakehouse import Lakehouse
from assaylake.loading.inspection import union_silver_and_quarantine
from assaylake.loading.silver import SilverLoader
from assaylake.sources.deliveries import split_into_deliveries
from assaylake.sources.feeds import ITEMS, ORDERS, PAYMENTS, REVIEWS, Source
from assaylake.sources.table import BATCH_ID
from assaylake.streaming.daily_orders import (
    live_daily_orders_table,
    update_daily_orders,
)
from assaylake.streaming.drill import BEFORE_COMMIT, BEFORE_MERGE, RecoveryDrill
from assaylake.streaming.ingest import stream_to_bronze, stream_to_silver
from assaylake.streaming.queries import stream_order_transitions
from assaylake.streaming.redeliveries import distinct_records_table, drop_redeliveries
from assaylake.streaming.reject_rates import reject_rates_table, watch_reject_rates
from assaylake.streaming.reviewed_deliveries import (
    pair_reviews_with_deliveries,
    refused_rows,
    reviewed_deliveries_table,
)
from assaylake.streaming.transitions import (
    append_transitions,
    late_events_table,
    order_transitions_table,
)
from assaylake.streaming.unpaid_orders import (
    get_unpaid_orders_table,
    watch_unpaid_orders,
)
from assaylake.tables import Archive
from tests.support.archives import create_duckdb_views
from tests.support.frames import assert_same_rows, tuples, values
from tests.support.plans import get_physical_plan
from tests.support.rows import (
    data_files,
    header,
    item,
    make_order,
    make_payment,
    raw,
    make_review,
    write_file,
)


def append_to_bronze(lake: Lakehouse, feed: Source, *rows: dict) -> None:
    lake.bronze_table(feed).append(raw(feed, rows))


def test_deliveries_cover_all_rows_and_never_split_a_load():
    orders = [
        make_order(f"o{i}", f"2024-01-0{day}")
        for day in (1, 2, 3)
        for i in range(day**4)
    ]
    deliveries = split_into_deliveries(raw(ORDERS, orders), 3)
    assert [values(delivery_df, "day(ingestion_ts)") for delivery_df in deliveries] == [
        [1],
        [2] * 16,
        [3] * 81,
    ]


def test_backlog_is_processed_in_size_limited_batches(lake):
    for i in range(2):
        write_file(
            f"{lake.landing_folder(PAYMENTS)}/{i}.csv",
            header(PAYMENTS),
            f"o{i},1,boleto,1,9",
        )

    queries = [
        hop(lake, PAYMENTS, batch_bytes=1)
        for hop in (stream_to_bronze, stream_to_silver)
    ]

    assert [query.lastProgress.batchId for query in queries] == [1, 1]
    assert values(lake.silver(PAYMENTS), "order_id") == ["o0", "o1"]


def test_rejected_rows_are_quarantined_even_if_merge_fails(lake, monkeypatch):
    def failing_merge(*_: object) -> None:
        raise OSError("the disk is full")

    monkeypatch.setattr(SilverLoader, "merge", failing_merge)
    append_to_bronze(lake, PAYMENTS, make_payment("o1"), make_payment(None))
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        stream_to_silver(lake, PAYMENTS)
    assert values(union_silver_and_quarantine(lake, PAYMENTS), "destination") == [
        "quarantine"
    ]


def test_mid_batch_restart_does_not_lose_or_duplicate_rows(lake):
    drill = RecoveryDrill(PAYMENTS, {0: BEFORE_MERGE, 1: BEFORE_COMMIT})
    for order_id in ("o1", "o2"):
        append_to_bronze(
            lake,
            PAYMENTS,
            make_payment(order_id),
            make_payment(None),
            make_payment(None),
        )
        drill.catch_up(lake)

    assert not drill.pending
    stored_rows = tuples(
        union_silver_and_quarantine(lake, PAYMENTS), "destination", "order_id"
    )
    assert stored_rows == [("quarantine", None)] * 4 + [
        ("silver", "o1"),
        ("silver", "o2"),
    ]


def test_stream_leaves_session_config_unchanged(spark, lake):
    original_conf = spark.conf.getAll
    stream_to_silver(lake, PAYMENTS)
    assert spark.conf.getAll == original_conf


def test_batch_handlers_run_with_adaptive_query_execution(lake):
    plans = []
    append_to_bronze(lake, PAYMENTS, make_payment())
    stream_to_silver(
        lake,
        PAYMENTS,
        load=lambda batch_df, _: plans.append(
            get_physical_plan(batch_df.hint("rebalance", "order_id"))
        ),
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_live_mart_regroups_updated_orders_and_deletes_empty_groups(lake):
    def update_and_read_mart(batch_id: int, *rows: dict) -> list[tuple]:
        update_daily_orders(lake, raw(ORDERS, rows), batch_id)
        return tuples(
            live_daily_orders_table(lake).read(),
            "day(order_date)",
            "order_status",
            "order_count",
        )

    initial_orders = [
        make_order("o1"),
        make_order("o2", order_purchase_timestamp="2024-01-02"),
    ]
    assert update_and_read_mart(0, *initial_orders) == [
        (1, "created", 1),
        (2, "created", 1),
    ]
    corrected_order = make_order(
        "o1",
        "2024-01-05",
        order_status="SHIPPED",
        order_purchase_timestamp="2024-01-03",
    )
    assert (
        update_and_read_mart(1, corrected_order)
        == update_and_read_mart(1, corrected_order)
        == [(2, "created", 1), (3, "shipped", 1)]
    )


def test_live_mart_rewrites_only_affected_month_partitions(lake):
    purchase_dates = {"stays": "2024-01-05", "moves": "2024-02-05"}
    update_daily_orders(
        lake,
        raw(
            ORDERS,
            [
                make_order(order_id, order_purchase_timestamp=day)
                for order_id, day in purchase_dates.items()
            ],
        ),
        0,
    )
    mart = live_daily_orders_table(lake)
    files_before = data_files(mart.path)
    update_daily_orders(
        lake,
        raw(
            ORDERS,
            [make_order("moves", "2024-04-01", order_purchase_timestamp="2024-03-05")],
        ),
        1,
    )

    assert tuples(mart.read(), "month(order_date)", "order_count") == [(1, 1), (3, 1)]
    assert [
        path.partition("/")[0] for path in files_before & data_files(mart.path)
    ] == ["order_month=2024-01-01"]


def test_deduplication_emits_each_record_only_in_its_first_batch(lake):
    append_to_bronze(lake, ITEMS, item(loaded="2024-01-02"), item(loaded="2024-01-01"))
    drop_redeliveries(lake)
    append_to_bronze(
        lake, ITEMS, item(loaded="2034-01-03"), item(loaded="2034-01-03", price="10.0")
    )
    drop_redeliveries(lake)
    emitted_rows = tuples(
        distinct_records_table(lake, ITEMS).read(),
        BATCH_ID,
        "price",
        "day(first_ingestion_ts)",
    )
    assert emitted_rows == [(0, "10.00", 1), (1, "10.0", 3)]


def test_unpaid_order_alert_waits_for_both_streams_and_is_emitted_once(lake):
    def run_and_read_alerts() -> list[str]:
        watch_unpaid_orders(lake)
        return values(get_unpaid_orders_table(lake).read(), "order_id")

    append_to_bronze(lake, PAYMENTS, make_payment("paid early", "2023-06-01"))
    append_to_bronze(
        lake,
        ORDERS,
        make_order("paid early"),
        make_order("just in time"),
        make_order("too late"),
        make_order("new", "2024-01-09"),
    )
    assert run_and_read_alerts() == []
    append_to_bronze(
        lake,
        PAYMENTS,
        make_payment("just in time", "2024-01-04"),
        make_payment("too late", "2024-01-04 00:00:01"),
    )
    assert run_and_read_alerts() == ["too late"]
    append_to_bronze(
        lake,
        ORDERS,
        make_order("too late", "2024-01-10"),
        make_order("newest", "2024-02-01"),
    )
    append_to_bronze(lake, PAYMENTS, make_payment("other", "2024-02-01"))
    assert run_and_read_alerts() == ["new", "too late"]


def test_review_join_matches_across_batches_and_evicts_expired_state(lake):
    def make_delivered_order(order_id: str, ingestion_ts: str) -> dict:
        return make_order(order_id, ingestion_ts, order_status="delivered")

    def join_and_count_evictions(orders: list[dict], reviews: list[dict]) -> int:
        append_to_bronze(lake, ORDERS, *orders)
        append_to_bronze(lake, REVIEWS, *reviews)
        state_operators = pair_reviews_with_deliveries(lake).lastProgress.stateOperators
        return sum(
            operator.numRowsRemoved
            for operator in state_operators
            if "Join" in operator.operatorName
        )

    join_and_count_evictions(
        [make_delivered_order("o1", "2024-01-01")],
        [make_review("before", "2024-01-01", order_id="o2")],
    )
    join_and_count_evictions(
        [
            make_delivered_order("o2", "2024-01-08"),
            make_delivered_order("o3", "2024-06-01"),
        ],
        [
            make_review("last day", "2024-01-31"),
            make_review("too late", "2024-01-31 01:00:00"),
            make_review("june", "2024-06-01"),
        ],
    )
    assert join_and_count_evictions([make_delivered_order("o4", "2024-06-02")], []) > 0
    assert values(reviewed_deliveries_table(lake).read(), "review_id") == [
        "before",
        "last day",
    ]


def test_append_transitions_is_idempotent_on_retry(spark, lake, awkward_archive):
    batches = split_into_deliveries(Archive(spark, awkward_archive).raw(ORDERS), 2)
    for batch_id in (0, 1, 1):
        append_transitions(lake, batches[batch_id], batch_id)
    expected = (
        create_duckdb_views(awkward_archive)
        .execute(get_sql_definition(stream_order_transitions))
        .fetchall()
    )
    assert_same_rows(order_transitions_table(lake).read().drop(BATCH_ID), expected)


def test_transitions_append_without_reading_the_log_and_report_late_events(lake):
    transition_log = order_transitions_table(lake)
    append_transitions(
        lake, raw(ORDERS, [make_order("o1", "2024-01-05", order_status="approved")]), 0
    )
    for file_name in data_files(transition_log.path):
        Path(transition_log.path, file_name).write_text("deliberately unreadable")
    append_transitions(
        lake,
        raw(
            ORDERS,
            [make_order("o1"), make_order("o1", "2024-01-06", order_status="shipped")],
        ),
        1,
    )

    columns = ("step_no", "from_status", "to_status", "hours_in_previous")
    assert tuples(transition_log.partition(BATCH_ID, 1).read(), *columns) == [
        (2, "approved", "shipped", 24)
    ]
    assert values(late_events_table(lake).read(), "order_status") == ["created"]


@pytest.mark.parametrize("interval", [None, "1 second"])
def test_late_reviews_are_joined_within_watermark_and_counted_as_dropped_beyond_it(
    lake, interval
):
    for ingestion_ts in ("2024-06-10", "2024-06-11"):
        append_to_bronze(
            lake,
            ORDERS,
            make_order(ingestion_ts, ingestion_ts, order_status="delivered"),
        )
        append_to_bronze(lake, REVIEWS, make_review("other", ingestion_ts))
        pair_reviews_with_deliveries(lake)
    append_to_bronze(
        lake,
        REVIEWS,
        make_review("late", "2024-06-05", order_id="2024-06-10"),
        make_review("far too late", "2024-01-01"),
    )
    query = pair_reviews_with_deliveries(lake, interval)
    deadline = time.monotonic() + 120
    while (
        query.isActive
        and not refused_rows(lake).exists()
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    query.stop()

    assert values(reviewed_deliveries_table(lake).read(), "review_id") == ["late"]
    assert values(refused_rows(lake).read(), "refused_rows") == [1]


def test_review_join_distributes_hot_key_across_tasks(lake):
    append_to_bronze(lake, ORDERS, make_order(order_status="delivered"))
    append_to_bronze(lake, REVIEWS, *(make_review(f"r{i}") for i in range(40)))
    pair_reviews_with_deliveries(lake)
    file_paths = values(reviewed_deliveries_table(lake).read(), "_metadata.file_path")
    assert len(file_paths) == 40 and len(set(file_paths)) > 1


def test_reject_rates_include_rows_regardless_of_lateness(lake):
    for ingestion_ts in ("2024-06-10", "2024-06-20", "2023-01-01"):
        append_to_bronze(lake, PAYMENTS, make_payment(None, ingestion_ts))
        watch_reject_rates(lake)
    assert values(reject_rates_table(lake).read(), "rejected_rows") == [1] * 12
