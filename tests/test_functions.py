"""Test scalar column expressions. The malformed values in these tests are synthetic."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_seconds

from assaylake.functions.columns import literal, to_money, safe_divide, total
from assaylake.functions.geo import great_circle_km
from assaylake.functions.parsing import MONEY_TYPE, parse_as
from assaylake.functions.text import normalize_name
from assaylake.functions.times import (
    utc_ntz_to_timestamp,
    timestamp_to_utc_ntz,
    hours_between,
    month_label,
    period_start,
)
from tests.support.frames import parse_timestamp, create_df, tuples

PARSE_CASES = {
    "int": {
        "01": 1,
        " +2\t": 2,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.9": None,
        "": None,
        "٣": None,
    },
    MONEY_TYPE: {
        "58.90": Decimal("58.90"),
        " 58.905 ": Decimal("58.91"),
        "-7.005": Decimal("-7.01"),
        ".5": Decimal("0.50"),
        "99999999.995": None,
        "12,90": None,
        "NaN": None,
        "٣": None,
    },
    "timestamp": {
        "2024-03-10 02:30:00": parse_timestamp("2024-03-10 02:30:00"),
        " 2024-06-05T10:00:00.5\n": parse_timestamp("2024-06-05 10:00:00.5"),
        "2024-06-05": parse_timestamp("2024-06-05"),
        "2024-02-30 10:00:00": None,
        "2024-06-05 24:00:00": None,
        "2024": None,
        "now": None,
    },
    "date": {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, "2024-02": None},
}


def evaluate_expression(
    expression: Column, inputs: list, data_type: str = "string"
) -> dict:
    """Evaluate an expression over the `value` column and return a mapping from each input to its result."""
    return dict(
        create_df([(value,) for value in inputs], f"value {data_type}")
        .select("value", expression)
        .collect()
    )


@pytest.mark.parametrize("declared", PARSE_CASES)
def test_parse_as_returns_declared_type_or_null(declared):
    expected = PARSE_CASES[declared] | {None: None}
    assert (
        evaluate_expression(parse_as(col("value"), declared), list(expected))
        == expected
    )


def test_normalize_name_ignores_case_accents_and_extra_whitespace():
    variants = ["São Paulo", "SAO PAULO", " sa\u0303o   paulo "]
    normalized = evaluate_expression(
        normalize_name("value"), [*variants, "Sao-Paulo", "й", "и"]
    )
    assert {normalized[name] for name in variants} == {"sao paulo"}
    assert len(set(normalized.values())) == 4


def test_timestamp_arithmetic_ignores_session_time_zone_dst():
    new_york_dst_gap = parse_timestamp("2024-03-10 02:30:00.000001")
    result_df = create_df([(new_york_dst_gap,)], "time timestamp_ntz").select(
        hours_between(literal(parse_timestamp("2024-03-09 02:30:00.000001")), "time"),
        timestamp_to_utc_ntz(utc_ntz_to_timestamp("time")),
        unix_seconds(utc_ntz_to_timestamp("time")),
    )
    assert tuples(result_df) == [
        (
            24.0,
            new_york_dst_gap,
            int(new_york_dst_gap.replace(tzinfo=dt.UTC).timestamp()),
        )
    ]


def test_period_start_truncates_to_monday_or_first_of_month():
    sunday = parse_timestamp("2024-03-10 23:59:59")
    periods = struct(
        period_start("value", "week"),
        period_start("value", "month"),
        month_label("value"),
    )
    assert evaluate_expression(periods, [sunday], "timestamp_ntz")[sunday] == (
        dt.date(2024, 3, 4),
        dt.date(2024, 3, 1),
        "2024-03",
    )
    with pytest.raises(ValueError, match="fortnight"):
        period_start("value", "fortnight")


def test_empty_sum_is_zero_and_division_by_zero_is_null():
    sums_df = create_df([(3,)], "n int").agg(
        total("n", where=col("n") > 5).alias("none"), to_money(F.sum("n"))
    )
    assert tuples(sums_df.withColumn("share", safe_divide("none", "none"))) == [
        (0, Decimal("3.00"), None)
    ]


def test_great_circle_distance():
    coords_df = create_df(
        [(0.0, 0.0, 0.0, 90.0), (-23.5, -46.6, -23.5, -46.6)],
        "a double, b double, c double, d double",
    )
    distances = tuples(coords_df.select(great_circle_km("a", "b", "c", "d")))
    assert distances == [(0.0,), (pytest.approx(6371 * math.pi / 2),)]
