"""Tests for parsing data contracts and rejecting invalid ones that would silently skip intended checks."""

from __future__ import annotations

from pathlib import Path

import pytest
import yaml

from assaylake.contracts import (
    ContractError,
    list_contracts,
    load_contract,
    parse_contract,
    read_contract,
)
from assaylake.marts.catalog import MARTS, build_mart
from assaylake.operators.conform import ConformedData
from assaylake.quality.checks import build_test
from assaylake.quality.evaluate import evaluate
from assaylake.sources.feeds import ORDERS, SOURCES
from assaylake.sources.literals import create_empty_df
from assaylake.tables import Archive
from tests.support.frames import tuples
from tests.support.rows import make_order, raw

SAMPLE_CHECK = {
    "id": "id_present",
    "kind": "not_null",
    "column": "id",
    "severity": "critical",
    "rationale": "Joins need it.",
}
MINIMAL_CONTRACT = {
    "version": 1,
    "layer": "silver",
    "table": "t",
    "owner": "us",
    "columns": [{"name": "id", "type": "long"}],
}

EXPECTATION_LAYOUT = """
version: 1
metadata: {catalog_schema: silver, table: fact_orders, owner: us, cadence: hourly, natural_key: [order_id]}
schema:
  - {name: order_id, type: string, nullable: false}
  - {name: order_status, type: string}
  - {name: order_purchase_timestamp, type: timestamp}
  - {name: order_delivered_customer_date, type: timestamp}
  - {name: days_to_delivery, type: int}
  - {name: _silver_processed_ts, type: timestamp}
quality:
  hard_rules:
    - {reason: no_id, condition: order_id IS NULL}
  expectations:
    - id: fast
      severity: warning
      rationale: Customers expect it.
      type: ExpectColumnValuesToBeBetween
      kwargs: {column: days_to_delivery, max_value: 3, mostly: 0.5}
    - id: in_order
      severity: critical
      rationale: Time runs forward.
      type: ExpectColumnPairValuesAToBeGreaterThanB
      kwargs:
        {column_A: order_delivered_customer_date, column_B: order_purchase_timestamp,
         ignore_row_if: either_value_is_missing}
"""


def omit_key(document: dict, name: str) -> dict:
    return {key: value for key, value in document.items() if key != name}


def test_every_source_has_contract_with_key_and_hard_rules():
    contracts = list_contracts("silver")
    assert {contract.table for contract in contracts} == {
        source.silver_table for source in SOURCES
    }
    assert all(contract.key and contract.hard_rules for contract in contracts)


def test_every_mart_has_contract_with_matching_schema(spark, empty_archive):
    contracts = list_contracts("gold")
    assert {contract.table for contract in contracts} == set(MARTS)
    for contract in contracts:
        mart_df = build_mart(contract.table, Archive(spark, empty_archive))
        assert mart_df.dtypes == create_empty_df(spark, contract.schema).dtypes


@pytest.mark.parametrize("layer", ["silver", "gold", "partner", "amendments"])
def test_every_bundled_check_builds_and_has_rationale(layer):
    for check in (
        check for contract in list_contracts(layer) for check in contract.checks
    ):
        assert build_test(check) and check.rationale.strip()


def test_contract_derives_asset_and_suite_names():
    contract = parse_contract(
        MINIMAL_CONTRACT | {"checks": [SAMPLE_CHECK | {"mostly": 0.9}]}
    )
    assert (contract.asset, contract.suite_name) == ("silver.t", "silver_t_suite")
    assert (contract.checks[0].mostly, contract.checks[0].arguments) == (
        0.9,
        {"column": "id"},
    )


@pytest.mark.parametrize(
    ("document", "complaint"),
    [
        (MINIMAL_CONTRACT | {"version": 2}, "version must be 1"),
        (omit_key(MINIMAL_CONTRACT, "owner"), "owner"),
        (MINIMAL_CONTRACT | {"columns": []}, "no columns"),
        (
            MINIMAL_CONTRACT | {"columns": MINIMAL_CONTRACT["columns"] * 2},
            "declared twice",
        ),
        (
            MINIMAL_CONTRACT
            | {"columns": [{"name": "id", "type": "string", "case": "camel"}]},
            "unknown case",
        ),
        (MINIMAL_CONTRACT | {"key": ["other"]}, "not declared"),
        (MINIMAL_CONTRACT | {"hard_rule": []}, "hard_rule"),
        (MINIMAL_CONTRACT | {"hard_rules": [{"reason": "no_id"}]}, "condition"),
        (
            MINIMAL_CONTRACT | {"checks": [SAMPLE_CHECK | {"severity": "fatal"}]},
            "unknown severity",
        ),
        (
            MINIMAL_CONTRACT | {"checks": [SAMPLE_CHECK | {"mostly": 99}]},
            "between 0 and 1",
        ),
        (
            MINIMAL_CONTRACT | {"checks": [omit_key(SAMPLE_CHECK, "rationale")]},
            "rationale",
        ),
        (MINIMAL_CONTRACT | {"checks": [SAMPLE_CHECK, SAMPLE_CHECK]}, "declared twice"),
    ],
)
def test_invalid_contract_raises_error_with_file_path(
    tmp_path: Path, document, complaint
):
    path = tmp_path / "faulty.yml"
    path.write_text(yaml.safe_dump(document))
    with pytest.raises(ContractError, match=f"faulty.yml.*{complaint}"):
        read_contract(path)


def test_missing_contract_raises():
    with pytest.raises(FileNotFoundError):
        load_contract("silver", "fact_returns")


def test_amendment_appends_rules_to_base_contract():
    base = load_contract("silver", "fact_orders")
    amended = load_contract("amendments", "orders_in_time_order")
    assert amended.hard_rules[:4] == base.hard_rules
    assert [rule.reason for rule in amended.hard_rules[4:]] == [
        "approved_before_purchase",
        "delivered_before_purchase",
    ]
    assert (amended.asset, amended.columns, amended.checks) == (
        base.asset,
        base.columns,
        base.checks,
    )


def test_expectation_layout_contract_supports_loading_and_quality_checks(
    tmp_path: Path,
):
    path = tmp_path / "fact_orders.yml"
    path.write_text(EXPECTATION_LAYOUT)
    contract = read_contract(path)
    rows = [
        make_order(
            order_status="DELIVERED", order_delivered_customer_date="2024-01-05"
        ),
        make_order("o2"),
        make_order(None),
    ]

    silver_df = ConformedData(raw(ORDERS, rows), contract).current()

    assert tuples(silver_df, "order_status", "days_to_delivery") == [
        ("created", None),
        ("delivered", 4),
    ]
    check_results = [
        (result.evaluated, result.success)
        for result in evaluate(silver_df, contract).checks
    ]
    assert check_results == [(1, False), (1, True)]
