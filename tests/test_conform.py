"""Tests for type casting, hard rule validation and deduplication to the latest row per key."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from assaylake.contracts import HardRule, load_contract
from assaylake.operators.conform import ConformedData, collapse, conformed_types
from assaylake.operators.dedupe import latest_per_key
from assaylake.operators.quarantine import REASON_COLUMN, REJECTED_AT_COLUMN
from assaylake.sources.feeds import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SOURCES,
    Source,
)
from assaylake.tables import Archive
from tests.support.frames import (
    assert_same_rows,
    parse_timestamp,
    create_df,
    tuples,
    values,
)
from tests.support.plans import get_physical_plan
from tests.support.rows import (
    item,
    make_order,
    make_payment,
    raw,
    make_review,
    make_raw_row,
)


def conformed(
    source: Source, *rows: dict, **contract_overrides: object
) -> ConformedData:
    contract = replace(
        load_contract("silver", source.silver_table), **contract_overrides
    )
    return ConformedData(collapse(raw(source, rows), contract), contract)


def test_lowercases_order_status_and_derives_calendar_days_to_delivery():
    batch = conformed(
        ORDERS,
        make_order(
            "o1",
            order_status="DELIVERED",
            order_delivered_customer_date="2024-01-05 01:00:00",
        ),
        make_order("o2", order_status="Shipped", order_delivered_customer_date="soon"),
        make_order(
            "o3", order_status=" Lost", order_delivered_customer_date="2023-12-31"
        ),
    )
    actual = tuples(batch.valid, "order_status", "days_to_delivery")
    assert actual == [(" lost", -1), ("delivered", 4), ("shipped", None)]


def test_casts_item_payment_and_review_columns():
    items_df = conformed(
        ITEMS, item(number="01", price="58.9", freight_value="13,29")
    ).valid
    payments_df = conformed(
        PAYMENTS, make_payment(payment_type="CREDIT_CARD", payment_value="99.335")
    ).valid
    reviews_df = conformed(
        REVIEWS, make_review(review_comment_message=" as\nwritten ")
    ).valid

    assert tuples(items_df, "order_item_id", "price", "freight_value") == [
        (1, Decimal("58.90"), None)
    ]
    assert tuples(payments_df, "payment_type", "payment_value") == [
        ("credit_card", Decimal("99.34"))
    ]
    columns = ("review_score", "review_creation_date", "review_comment_message")
    assert tuples(reviews_df, *columns) == [
        (5, parse_timestamp("2024-01-15"), " as\nwritten ")
    ]


def test_normalizes_address_case_and_preserves_leading_zeros():
    row = make_raw_row(
        customer_id="c1",
        customer_zip_code_prefix="01037",
        customer_city="VILA xoré-AÇU",
        customer_state="sp",
    )
    assert tuples(conformed(CUSTOMERS, row).valid, *CUSTOMERS.columns[2:]) == [
        ("01037", "Vila Xoré-açu", "SP")
    ]


def test_unparseable_weight_does_not_reject_product():
    rows = [
        make_raw_row(product_id="p1", product_weight_g="225"),
        make_raw_row(product_id="p2", product_weight_g="?"),
    ]
    assert tuples(
        conformed(PRODUCTS, *rows).valid, "product_id", "product_weight_g"
    ) == [("p1", 225), ("p2", None)]


def test_geolocation_averages_coordinates_from_latest_snapshot():
    def make_location(loaded: str, lat: float | None, city: str | None) -> dict:
        return make_raw_row(
            loaded,
            geolocation_zip_code_prefix="01037",
            geolocation_lat=lat,
            geolocation_city=city,
        )

    latest_rows = [
        make_location("2024-02-01", -23.0, None),
        make_location("2024-02-01", -24.0, "RIO"),
        make_location("2024-02-01", None, None),
    ]
    current_df = conformed(
        GEOLOCATION, make_location("2024-01-01", 5.0, "old"), *latest_rows
    ).current()
    assert tuples(
        current_df, "geolocation_lat", "geolocation_lng", "geolocation_city"
    ) == [(-23.5, None, "Rio")]


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_conformed_types_match_output_schema(source):
    batch = conformed(source)
    assert (
        dict(batch.typed.dtypes)
        == dict(batch.current().dtypes)
        == conformed_types(source.raw_types, batch.contract)
    )


def test_source_missing_declared_column_raises():
    with pytest.raises(ValueError, match="customer_id"):
        ConformedData(
            raw(ORDERS, []).drop("customer_id"), load_contract("silver", "fact_orders")
        )


def test_rejects_each_invalid_row_with_first_violated_rule():
    null_key_row = make_order(None, order_purchase_timestamp=None)
    batch = conformed(
        ORDERS,
        null_key_row,
        null_key_row,
        make_order("o1", order_purchase_timestamp="n/a"),
        make_order(""),
    )

    reasons = tuples(
        batch.rejected,
        REASON_COLUMN,
        "_raw_order_purchase_timestamp",
        f"{REJECTED_AT_COLUMN} IS NOT NULL",
    )
    assert reasons == [("order_id_null", None, True)] * 2 + [
        ("purchase_ts_unparseable", "n/a", True)
    ]
    assert values(batch.valid, "order_id") == [""]
    assert REASON_COLUMN not in batch.valid.columns


def test_null_condition_does_not_reject_row_and_reason_allows_arbitrary_text():
    rules = (HardRule("isn't cheap", "freight_value > 5"),)
    batch = conformed(
        ITEMS,
        item("o1", freight_value=None),
        item("o2", freight_value="6"),
        hard_rules=rules,
    )
    assert tuples(batch.judged, "order_id", REASON_COLUMN) == [
        ("o1", None),
        ("o2", "isn't cheap"),
    ]
    assert values(batch.valid, "order_id") == ["o1"]


def test_rejects_no_rows_without_hard_rules():
    batch = conformed(ORDERS, make_order(None), hard_rules=())
    assert (batch.valid.count(), batch.rejected.count()) == (1, 0)


def test_current_keeps_latest_valid_row_by_ingestion_time_file_and_raw_values():
    batch = conformed(
        ITEMS,
        item("by time", loaded="2024-01-01", price="2"),
        item("by time", loaded="2024-01-02", price="1", number="01"),
        item("by time", loaded="2024-01-03", price="broken"),
        item("by file", source_file="b.csv", price="1"),
        item("by file", source_file="a.csv", price="2"),
        item("by text", price="10"),
        item("by text", price="9"),
    )
    current_df = batch.current(count_as="versions")
    assert tuples(current_df, "order_id", "price", "versions") == [
        ("by file", 1, 2),
        ("by text", 9, 2),
        ("by time", 1, 2),
    ]


@pytest.mark.parametrize(
    ("source", "columns"),
    [
        (ORDERS, ["order_status"]),
        (ORDERS, ["days_to_delivery"]),
        (ITEMS, ["order_item_id"]),
        (ITEMS, ["seller_id"]),
    ],
)
def test_column_pruning_does_not_change_current_values(
    spark, awkward_archive, source, columns
):
    archive = Archive(spark, awkward_archive)
    assert_same_rows(
        archive.silver(source, *columns), archive.silver(source).select(*columns)
    )


def test_prunes_unused_columns_and_pushes_down_rule_predicates(spark, awkward_archive):
    plan = get_physical_plan(
        Archive(spark, awkward_archive).silver(REVIEWS, "review_score"), "formatted"
    )
    assert "review_comment_message" not in plan
    assert "IsNotNull(review_id)" in plan


def test_latest_per_key_groups_null_keys_and_sorts_nulls_first():
    rows = [
        (None, 1, "a"),
        (None, 2, None),
        ("k", None, "z"),
        ("k", 1, None),
        ("k", 1, "b"),
    ]
    latest_df = latest_per_key(
        create_df(rows, "k string, t int, v string").repartition(3),
        ["k"],
        ["t"],
        count_as="n",
    )
    assert tuples(latest_df) == [(None, 2, None, 2), ("k", 1, "b", 3)]
