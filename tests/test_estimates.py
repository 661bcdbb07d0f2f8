"""Test approximate and sampling queries against exact results."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from assaylake.definitions import expand
from assaylake.reports import queries
from assaylake.reports.sketches import JOIN_COLUMNS
from tests.support.archives import create_duckdb_views
from tests.support.frames import tuples
from tests.support.geometry import assert_near_geometric_median


def run_exact_query(archive: str, sql: str) -> list[tuple]:
    return create_duckdb_views(archive).execute(expand(sql)).fetchall()


def test_delivery_percentile_rank_error_is_within_half_a_percent(spark, filled_archive):
    sql = """
        WITH @archive
        SELECT coalesce(strftime(week, '%Y-%m-%d'), 'all'), list(hours ORDER BY hours)
        FROM (SELECT date_trunc('week', order_purchase_timestamp) AS week,
                     epoch(order_delivered_customer_date - order_purchase_timestamp) / 3600 AS hours
              FROM silver_orders WHERE hours IS NOT NULL)
        GROUP BY ROLLUP (week)"""
    durations = dict(run_exact_query(filled_archive, sql))

    actual = tuples(queries.approx_delivery_percentiles(spark, filled_archive))

    assert {period: count for period, count, *_ in actual} == {
        period: len(hours) for period, hours in durations.items()
    }
    for period, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            lower_bound = durations[period][
                max(math.floor((quantile - 0.005) * count) - 1, 0)
            ]
            upper_bound = durations[period][
                min(math.ceil((quantile + 0.005) * count), count - 1)
            ]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_approx_distinct_key_counts_are_within_five_percent(spark, filled_archive):
    sql = """
        SELECT name, coalesce(strftime(ingestion_ts, '%Y-%m'), 'all'), count(value), count(DISTINCT value)
        FROM raw_order_items UNPIVOT INCLUDE NULLS (value FOR name IN (order_id, product_id, seller_id))
        GROUP BY name, ROLLUP (strftime(ingestion_ts, '%Y-%m'))
        ORDER BY 1, 2"""
    expected = [
        (*row, pytest.approx(distinct, rel=0.05))
        for *row, distinct in run_exact_query(filled_archive, sql)
    ]
    assert tuples(queries.approx_distinct_keys(spark, filled_archive)) == expected


def test_hot_keys_include_all_above_one_percent_and_none_below_half_a_percent(
    spark, filled_archive
):
    hot_keys = queries.approx_hot_keys(spark, filled_archive).collect()
    for source, columns in JOIN_COLUMNS.items():
        for column in columns:
            counts = Counter(
                value
                for (value,) in run_exact_query(
                    filled_archive, f"SELECT {column} FROM {source.raw_table}"
                )
            )
            del counts[None]
            reported = {
                row.key_value: row for row in hot_keys if row.column_name == column
            }
            assert {
                value for value in counts if counts[value] >= 0.01 * counts.total()
            } <= reported.keys()
            for value, row in reported.items():
                assert (
                    row.value_rows == counts.total()
                    and counts[value] >= 0.005 * counts.total()
                )
                assert row.approx_rows == pytest.approx(
                    counts[value], abs=0.005 * counts.total()
                )


def test_robust_centres_are_geometric_medians_of_the_latest_samples(
    spark, filled_archive
):
    sql = """
        SELECT prefix, list([lat, lng])
        FROM (FROM raw_geolocation AS samples(prefix, lat, lng)
              QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY prefix))
        WHERE prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
        GROUP BY ALL"""
    samples = dict(run_exact_query(filled_archive, sql))

    centres = queries.geolocation_robust_centres(spark, filled_archive).collect()

    assert {row.zip_prefix: row.points for row in centres} == {
        prefix: len(points) for prefix, points in samples.items()
    }
    for row in centres:
        assert_near_geometric_median(
            (row.centre_lat, row.centre_lng), np.array(samples[row.zip_prefix])
        )


def test_audit_sample_draws_up_to_twenty_rejected_rows_per_feed_and_reason(
    spark, filled_archive
):
    table_suffixes = {
        "orders": "orders",
        "order_items": "items",
        "order_payments": "payments",
        "order_reviews": "reviews",
    }
    sql = "WITH @archive " + " UNION ALL ".join(
        f"SELECT '{feed}', reason, order_id, ingestion_ts, source_file FROM typed_{suffix} WHERE reason IS NOT NULL"
        for feed, suffix in table_suffixes.items()
    )
    rejected_rows = run_exact_query(filled_archive, sql)
    stratum_sizes = Counter(row[:2] for row in rejected_rows)

    sample = tuples(queries.quarantine_audit_sample(spark, filled_archive))

    expected = [
        (*stratum, index + 1, size)
        for stratum, size in sorted(stratum_sizes.items())
        for index in range(min(size, 20))
    ]
    assert [row[:4] for row in sample] == expected
    assert Counter(row[:2] + row[4:] for row in sample) <= Counter(rejected_rows)
