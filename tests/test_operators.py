"""Tests comparing the large-group operators with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, when, xxhash64, zeroifnull

from assaylake.operators.components import connected_components
from assaylake.operators.frames import lookup_join
from assaylake.operators.frequent import approx_top_values
from assaylake.operators.geometric_median import geometric_medians
from assaylake.operators.quantiles import percentile, value_counts, with_ranks
from assaylake.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from assaylake.operators.sampling import sample_per_stratum
from tests.support.frames import assert_same_rows, create_df, tuples
from tests.support.geometry import assert_near_geometric_median
from tests.support.plans import get_physical_plan, settings


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("block_steps", [1, 10, 1000])
def test_running_aggregates_match_window_functions(block_steps, descending):
    rng = random.Random(1)
    keys = ["large"] * 60 + [f"small {i % 20}" for i in range(60)]
    rows = [(key, step, rng.choice([None, -3, 1, 8])) for step, key in enumerate(keys)]
    df = create_df(rows, "key string, step int, n int")
    block = floor(col("step") / block_steps)
    aggregates = {
        "sum": running_sum("n"),
        "max": running_max("n"),
        "min": running_min("n"),
    }

    actual_df = with_running_aggregates(
        df,
        ["key"],
        ["step"],
        block,
        aggregates,
        totals={"all": "n"},
        descending=descending,
    )

    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy(
        desc("step") if descending else "step"
    ).rowsBetween(Window.unboundedPreceding, -1)
    running_columns = [
        zeroifnull(F.sum("n").over(preceding_window)),
        F.max("n").over(preceding_window),
        F.min("n").over(preceding_window),
    ]
    expected_df = df.select("step", *running_columns, F.sum("n").over(key_window))
    assert_same_rows(actual_df.select("step", *aggregates, "all"), expected_df)


def test_approx_top_values_finds_heavy_hitters_with_few_counters(spark):
    value = (
        when(col("id") % 3 == 0, -1)
        .when(col("id") % 30 == 1, -2)
        .when(col("id") % 30 != 2, col("id"))
    )
    df = spark.range(90_000, numPartitions=5).select(value.alias("value"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = tuples(
            approx_top_values(df, "value", places=2, counters=1000),
            "value",
            "rows",
            "all_rows",
        )
    tolerance = 3.5 / 1000 * 87_000
    assert actual == [
        (-2, pytest.approx(3_000, abs=tolerance), 87_000),
        (-1, pytest.approx(30_000, abs=tolerance), 87_000),
    ]
    assert approx_top_values(
        df.filter("value = -3"), "value", places=2, counters=1000
    ).isEmpty()


def test_percentiles_are_exact():
    rng = random.Random(2)
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 12) for _ in range(300)],
        "tied": [float(rng.randint(-2, 2)) for _ in range(101)],
        "single": [5.0],
    }
    quantiles = (0, 0.07, 0.5, 0.95, 1)
    df = create_df(
        [(key, value) for key, group in groups.items() for value in group],
        "key string, value double",
    )
    actual_df = (
        with_ranks(value_counts(df, ["key"]), "key")
        .groupBy("key")
        .agg(*map(percentile, quantiles))
    )
    assert_same_rows(
        actual_df,
        [
            (key, *np.quantile(group, quantiles).tolist())
            for key, group in groups.items()
        ],
    )


def test_lookup_join_lets_aqe_split_skewed_partition(spark):
    """Check skew handling with an aggregation before and after the join. Thresholds are scaled to the test data."""
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    skewed_df = spark.range(30_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("payload")
    )
    lookup_df = (
        spark.range(1000)
        .groupBy(col("id").alias("key"))
        .agg(count("*").alias("weight"))
    )
    with settings(spark, skew_conf):
        result_df = (
            lookup_join(skewed_df, lookup_df, "key")
            .groupBy("key")
            .agg(F.sum("weight").alias("rows"), F.max("payload"))
        )
        assert sum(row["rows"] for row in result_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(result_df)


def test_connected_components_handles_long_chains_and_hubs():
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(300, 400)),
        (7000, 7000),
        (5, None),
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]

    component_by_node = {
        node: {node} for edge in edges for node in edge if node is not None
    }
    for a, b in (edge for edge in edges if None not in edge):
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]

    assert_same_rows(
        connected_components(create_df(edges * 2, "a int, b int")), expected
    )


def test_geometric_medians_are_within_tolerance():
    rng = np.random.default_rng(4)
    groups = {
        "one point": np.array([[3.0, 4.0]]),
        "copies": np.array([[1.0, 1.0]] * 50),
        "on a line": np.array([[0.0, 0.0], [1.0, 1.0], [50.0, 50.0], [90.0, 90.0]]),
        "on a heavy point": np.vstack([np.zeros((40, 2)), rng.normal(5, 1, (39, 2))]),
        "triangle": np.array([[-80.0, -170.0], [80.0, -170.0], [0.0, 170.0]]),
        "with strays": np.vstack(
            [rng.normal(-23, 0.01, (3000, 2)), rng.uniform(-90, 90, (300, 2))]
        ),
    }
    points = [
        (key, *point) for key, group in groups.items() for point in group.tolist()
    ]

    medians = geometric_medians(
        create_df(points, "key string, x double, y double")
    ).collect()

    assert {row.key: row.points for row in medians} == {
        key: len(group) for key, group in groups.items()
    }
    for row in medians:
        assert_near_geometric_median((row.x, row.y), groups[row.key])


def test_sample_is_capped_at_stratum_size_and_independent_of_row_order():
    rows = [("large", i % 30) for i in range(90)] + [
        ("small", None),
        ("small", None),
        ("small", 1),
    ]
    sample = tuples(
        sample_per_stratum(create_df(rows, "stratum string, n int"), ["stratum"], 5)
    )

    ranks = sorted((stratum, rank, size) for stratum, _, rank, size in sample)
    assert ranks == [("large", k, 90) for k in range(1, 6)] + [
        ("small", k, 3) for k in range(1, 4)
    ]
    assert Counter(row[:2] for row in sample) <= Counter(rows)
    reordered_df = create_df(reversed(rows), "stratum string, n int").repartition(5)
    assert tuples(sample_per_stratum(reordered_df, ["stratum"], 5)) == sample


def test_sampling_is_uniform_with_duplicate_rows():
    names = ["copy"] * 6 + ["a", "b", "c", "d"]
    df = create_df(
        [(stratum, name) for stratum in range(1000) for name in names],
        "stratum int, name string",
    )
    sample_counts = dict(
        sample_per_stratum(df, ["stratum"], 3).groupBy("name").count().collect()
    )
    assert sample_counts == pytest.approx(
        {"copy": 1800, "a": 300, "b": 300, "c": 300, "d": 300}, abs=75
    )
