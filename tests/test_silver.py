"""Tests for idempotent, order-independent batch loading into silver and quarantine."""

from __future__ import annotations

import pickle
import random
from dataclasses import replace

import pytest
import yaml

from assaylake.contracts import BUNDLED_CONTRACTS, HardRule, load_contract
from assaylake.definitions import get_sql_definition
from assaylake.lakehouse import Lakehouse
from assaylake.loading.history import get_history_table, load_history
from assaylake.loading.inspection import audit_silver, read_silver_business_columns
from assaylake.loading.progress import (
    METADATA_COLUMNS,
    merge_progress,
    get_progress_table,
)
from assaylake.loading.queries import merge_orders_forward_only
from assaylake.loading.rebuild import rebuild_silver
from assaylake.loading.release import release_quarantine
from assaylake.loading.silver import SilverHandler, SilverLoader
from assaylake.operators.merge import PERIOD_COLUMN
from assaylake.operators.quarantine import REASON_COLUMN
from assaylake.sources import files
from assaylake.sources.feeds import ARRIVAL_COLUMNS, CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from tests.support.archives import DirtyRowGenerator, create_duckdb_views, write_archive
from tests.support.frames import assert_same_rows, parse_timestamp, tuples, values
from tests.support.rows import (
    data_files,
    item,
    make_order,
    make_payment,
    raw,
    make_raw_row,
    write_file,
)


def make_customers(ingestion_ts: str, **cities: str) -> list[dict]:
    return [
        make_raw_row(ingestion_ts, customer_id=key, customer_city=city)
        for key, city in cities.items()
    ]


def test_out_of_order_and_repeated_batches_match_full_load(lake):
    rows = DirtyRowGenerator(seed=5).tables()[ITEMS.raw_table]
    loader = SilverLoader(lake, ITEMS)
    for batch_id in (2, 0, 1, 0):
        loader(raw(ITEMS, rows[batch_id::3]), batch_id)

    full_load = lake.conformed(ITEMS, raw(ITEMS, rows))
    assert_same_rows(
        read_silver_business_columns(lake, ITEMS), full_load.current(*ITEMS.columns)
    )
    quarantine_columns = (*ITEMS.columns, REASON_COLUMN)
    assert_same_rows(
        loader.rejects.read().select(*quarantine_columns),
        full_load.rejected.select(*quarantine_columns),
    )


def test_batch_skips_writes_to_tables_with_no_new_rows(lake):
    loader = SilverLoader(lake, ORDERS)
    loader(raw(ORDERS, [make_order("o1")]), 0)
    assert not loader.rejects.exists()

    silver_files = data_files(loader.silver.path)
    loader(raw(ORDERS, [make_order("o1", "2024-02-01", order_status=None)]), 1)
    assert data_files(loader.silver.path) == silver_files
    assert values(loader.rejects.read(), REASON_COLUMN) == ["order_status_null"]


def test_incremental_load_handles_nulls_duplicates_and_empty_batches(lake):
    loader = SilverLoader(lake, ITEMS)
    later_ts = "2024-02-01"
    loader(
        raw(
            ITEMS,
            [item("emptied"), item("refused"), item("tied"), item("tied"), item(None)],
        ),
        0,
    )
    edge_case_rows = [
        item("emptied", loaded=later_ts, seller_id=None),
        item("refused", loaded=later_ts, price=None),
        item("tied", loaded=later_ts, seller_id=None),
        item("tied", loaded=later_ts, seller_id="s2"),
        item("tied", "01", loaded=later_ts, seller_id="s3"),
        item("", loaded=later_ts),
        item(None, loaded=later_ts),
    ]
    loader(raw(ITEMS, edge_case_rows * 2), 1)
    loader(raw(ITEMS, []), 2)

    silver_rows = tuples(
        lake.silver(ITEMS), "order_id", "seller_id", "month(ingestion_ts)"
    )
    assert silver_rows == [
        ("", "s1", 2),
        ("emptied", None, 2),
        ("refused", "s1", 1),
        ("tied", "s2", 2),
    ]
    assert (
        values(loader.rejects.read(), REASON_COLUMN)
        == ["order_id_null"] * 3 + ["price_unparseable"] * 2
    )


def test_dimension_load_retains_absent_keys_and_is_idempotent(lake):
    loader = SilverLoader(lake, CUSTOMERS)
    latest_df = raw(
        CUSTOMERS,
        [*make_customers("2024-02-01", c1="recife"), make_raw_row("2024-02-01")],
    )
    loader.load_snapshots(
        raw(
            CUSTOMERS,
            [
                *make_customers("2024-01-01", c1="natal", c2="natal"),
                make_raw_row("2024-01-01"),
            ],
        )
    )
    loader.load_snapshots(latest_df)
    rows_before_reload = tuples(lake.silver(CUSTOMERS))
    loader.load_snapshots(latest_df)

    assert tuples(lake.silver(CUSTOMERS)) == rows_before_reload
    assert tuples(lake.silver(CUSTOMERS), "customer_id", "customer_city") == [
        ("c1", "Recife"),
        ("c2", "Natal"),
    ]
    assert values(loader.rejects.read(), REASON_COLUMN) == ["customer_id_null"] * 2


def test_history_adds_version_only_when_attributes_change(lake):
    snapshots = [
        make_customers("2024-01-01", moves="natal", stays="natal"),
        make_customers("2024-02-01", moves="recife"),
        make_customers("2024-03-01", moves="natal", stays="NATAL"),
    ]
    for snapshot in (*snapshots, snapshots[-1]):
        load_history(lake, CUSTOMERS, raw(CUSTOMERS, snapshot))

    columns = (
        "customer_id",
        "version_no",
        "customer_city",
        "month(valid_from)",
        "month(valid_to)",
        "is_current",
    )
    assert tuples(get_history_table(lake, CUSTOMERS).read(), *columns) == [
        ("moves", 1, "Natal", 1, 2, False),
        ("moves", 2, "Recife", 2, 3, False),
        ("moves", 3, "Natal", 3, None, True),
        ("stays", 1, "Natal", 1, None, True),
    ]


def test_history_merge_recovers_interrupted_partition_swap_before_reading(lake):
    """Simulate an interrupted Spark commit: the January partition is missing from the table but still staged."""
    history = get_history_table(lake, CUSTOMERS)
    load_history(
        lake, CUSTOMERS, raw(CUSTOMERS, make_customers("2024-01-01", moves="natal"))
    )
    partition = f"{PERIOD_COLUMN}=2024-01-01"
    files.move(
        lake.spark,
        f"{history.path}/{partition}",
        f"{history.path}/.spark-staging-1/{partition}",
    )

    load_history(
        lake, CUSTOMERS, raw(CUSTOMERS, make_customers("2024-02-01", moves="recife"))
    )

    history_rows = tuples(history.read(), "version_no", "customer_city", "is_current")
    assert history_rows == [(1, "Natal", False), (2, "Recife", True)]


@pytest.mark.parametrize("seed", [1, 2])
def test_progress_merge_in_arrival_order_is_independent_of_batching_and_retries(
    lake, tmp_path, seed
):
    rows = DirtyRowGenerator(seed).tables()[ORDERS.raw_table]
    rows = [
        row | {"ingestion_ts": parse_timestamp(f"2024-01-0{i % 2 + 1}")}
        for i, row in enumerate(rows)
    ]
    rows.sort(
        key=lambda row: [
            (row[name] is not None, row[name])
            for name in (*ARRIVAL_COLUMNS, *ORDERS.columns)
        ]
    )
    boundaries = [
        0,
        *sorted(random.Random(seed).sample(range(len(rows)), 3)),
        len(rows),
    ]
    for batch_id in (0, 1, 1, 2, 3, 3):
        merge_progress(
            lake,
            raw(ORDERS, rows[boundaries[batch_id] : boundaries[batch_id + 1]]),
            batch_id,
        )

    conn = create_duckdb_views(write_archive(tmp_path, raw_orders=rows))
    expected = conn.execute(get_sql_definition(merge_orders_forward_only)).fetchall()
    assert_same_rows(get_progress_table(lake).read().drop(*METADATA_COLUMNS), expected)


def test_batch_handler_works_after_pickling(lake):
    handler = pickle.loads(pickle.dumps(SilverHandler(lake.settings, ORDERS)))
    handler(raw(ORDERS, [make_order("o1"), make_order(None)]), 0)
    assert (
        values(lake.silver(ORDERS), "order_id"),
        lake.quarantine_table(ORDERS).read().count(),
    ) == (["o1"], 1)


def test_failed_rebuild_leaves_silver_and_quarantine_unchanged(lake):
    lake.bronze_table(ORDERS).append(raw(ORDERS, [make_order("o1"), make_order(None)]))
    loader = SilverLoader(lake, ORDERS)
    loader(lake.raw(ORDERS), 0)
    faulty_rule = HardRule(
        "faulty", "if(order_id IS NULL, raise_error('no such luck'), false)"
    )
    with pytest.raises(Exception, match="no such luck"):
        rebuild_silver(
            lake, ORDERS, replace(loader.contract, hard_rules=(faulty_rule,))
        )
    assert (loader.silver.read().count(), loader.rejects.read().count()) == (1, 1)


def test_release_is_idempotent_and_preserves_newer_rows_and_quarantine_records(lake):
    comma_row = make_payment("fixed", "2024-01-02", payment_value="1.299,00")
    rows = [
        make_payment("fixed"),
        comma_row,
        comma_row,
        make_payment("newer", payment_value="5,5"),
        make_payment("newer", "2024-01-02"),
    ]
    loader = SilverLoader(lake, PAYMENTS)
    loader(raw(PAYMENTS, [*rows, make_payment("unreadable", payment_value="1,2,3")]), 0)
    lenient_contract = replace(
        loader.contract,
        columns=tuple(replace(c, decimal_comma=True) for c in loader.contract.columns),
    )

    outcomes = tuples(
        release_quarantine(lake, PAYMENTS, lenient_contract), "order_id", "outcome"
    )
    silver_files = data_files(loader.silver.path)

    assert outcomes == [
        ("fixed", "applied"),
        ("fixed", "superseded"),
        ("newer", "superseded"),
        ("unreadable", "held"),
    ]
    assert (
        tuples(
            release_quarantine(lake, PAYMENTS, lenient_contract), "order_id", "outcome"
        )
        == outcomes
    )
    assert tuples(loader.silver.read(), "order_id", "payment_value") == [
        ("fixed", 1299),
        ("newer", 10),
    ]
    assert (
        data_files(loader.silver.path) == silver_files
        and loader.rejects.read().count() == 4
    )


def test_rebuild_replaces_silver_and_quarantine_and_allows_incremental_loads(lake):
    early_approval = {"order_status": "approved", "order_approved_at": "2023-12-31"}
    rows = [
        make_order("reverts"),
        make_order("reverts", "2024-01-02", **early_approval),
        make_order("goes", **early_approval),
        make_order(None),
    ]
    lake.bronze_table(ORDERS).append(raw(ORDERS, rows))
    loader = SilverLoader(lake, ORDERS)
    loader(lake.raw(ORDERS), 0)

    changes_df = rebuild_silver(
        lake, ORDERS, load_contract("amendments", "orders_in_time_order")
    )
    assert tuples(changes_df, "order_id", "outcome") == [
        ("goes", "removed"),
        ("reverts", "reverted"),
    ]

    loader(raw(ORDERS, [make_order("new"), make_order("broken", customer_id=None)]), 1)
    assert tuples(lake.silver(ORDERS), "order_id", "order_status") == [
        ("new", "created"),
        ("reverts", "created"),
    ]
    reasons = [
        "approved_before_purchase",
        "approved_before_purchase",
        "customer_id_null",
        "order_id_null",
    ]
    assert values(loader.rejects.read(), REASON_COLUMN) == reasons
    with pytest.raises(ValueError, match="latest snapshot"):
        rebuild_silver(lake, CUSTOMERS)


def test_rebuild_applies_contract_type_changes_and_derived_columns(
    spark, lake, tmp_path
):
    lake.bronze_table(ITEMS).append(
        raw(ITEMS, [item("cheap", price="1.005"), item("dear", price="900")])
    )
    SilverLoader(lake, ITEMS)(lake.raw(ITEMS), 0)
    contract_spec = yaml.safe_load(
        (BUNDLED_CONTRACTS / "silver" / "fact_order_items.yml").read_text()
    )
    next(column for column in contract_spec["columns"] if column["name"] == "price")[
        "type"
    ] = "double"
    contract_spec["columns"].append(
        {"name": "taxed", "type": "double", "derive": "price * 2"}
    )
    contract_spec["hard_rules"].append(
        {"reason": "too_dear", "condition": "taxed > 1000"}
    )
    write_file(
        tmp_path / "own" / "silver" / "fact_order_items.yml",
        yaml.safe_dump(contract_spec),
    )
    amended_lake = Lakehouse(spark, lake.root, contracts=tmp_path / "own")

    assert tuples(rebuild_silver(amended_lake, ITEMS), "order_id", "reason") == [
        ("dear", "too_dear")
    ]
    assert tuples(amended_lake.silver(ITEMS), "order_id", "price", "taxed") == [
        ("cheap", 1.005, 2.01)
    ]


def test_audit_detects_mismatches_between_silver_and_bronze(lake):
    SilverLoader(lake, ORDERS)(
        raw(ORDERS, [make_order("same"), make_order("stale"), make_order("surplus")]), 0
    )
    bronze_rows = [
        make_order("same"),
        make_order("stale", "2024-01-02", order_status="shipped"),
        make_order("missing"),
        make_order(None),
    ]
    lake.bronze_table(ORDERS).append(raw(ORDERS, bronze_rows))
    findings = tuples(audit_silver(lake, ORDERS), "order_id", "finding")
    assert findings == [
        ("missing", "missing"),
        ("stale", "stale"),
        ("surplus", "surplus"),
    ]
