"""Tests for Parquet table writes: batch appends, swaps and upserts."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from assaylake.operators.merge import (
    PERIOD_COLUMN,
    DuplicateKeyError,
    incoming,
    overwrite_table,
    stored,
    upsert,
)
from assaylake.operators.sieve import apply_bloom_filter
from assaylake.sources.table import Table
from tests.support.frames import create_df, tuples, values
from tests.support.plans import get_physical_plan, settings
from tests.support.rows import data_files

JANUARY, FEBRUARY, MARCH = (dt.date(2024, month, 1) for month in (1, 2, 3))
STOCK_SCHEMA = "shop string, sku int, units int, day date"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def merge(table):
    def merge_rows(*rows: tuple, schema: str = STOCK_SCHEMA, **options: object) -> None:
        upsert(table, create_df(rows, schema), ["shop", "sku"], col("day"), **options)

    return merge_rows


def test_upsert_inserts_new_keys_and_replaces_matched_rows(table, merge):
    merge(("a", 1, 10, FEBRUARY), ("a", 2, 20, FEBRUARY))
    merge_second_batch = partial(merge, ("a", 1, None, JANUARY), ("b", 1, 30, MARCH))
    merge_second_batch()
    merge_second_batch()
    expected = [("a", 1, None, FEBRUARY), ("a", 2, 20, FEBRUARY), ("b", 1, 30, MARCH)]
    assert tuples(table.read(), "shop", "sku", "units", PERIOD_COLUMN) == expected


def test_update_can_reference_source_target_and_source_only_columns(table, merge):
    merge(("a", 1, 10, FEBRUARY), ("a", 2, 20, FEBRUARY))
    merge(
        ("a", 1, 1, JANUARY, 100),
        ("a", 2, 2, MARCH, 200),
        ("a", 3, 3, MARCH, 300),
        schema=f"{STOCK_SCHEMA}, bonus int",
        update_if=incoming("day") > stored("day"),
        updates={"units": stored("units") + incoming("bonus")},
    )
    assert tuples(table.read(), "sku", "units", "day") == [
        (1, 10, FEBRUARY),
        (2, 220, MARCH),
        (3, 3, MARCH),
    ]
    assert "bonus" not in table.read().columns


def test_upsert_matches_keys_across_integer_types(table, merge):
    merge(("a", 1, 10, JANUARY), schema=STOCK_SCHEMA.replace("sku int", "sku long"))
    merge(("a", 1, 11, JANUARY))
    assert values(table.read(), "units") == [11]


def test_upsert_never_matches_null_keys_and_keeps_rows_with_null_dates(table, merge):
    merge(("a", None, 1, None))
    merge(("a", None, 2, None), ("a", None, 3, JANUARY))
    assert values(table.read(), "units") == [1, 2, 3]


def test_empty_batch_does_not_create_or_modify_table(table, merge):
    merge()
    assert not table.exists()
    merge(("a", 1, 10, JANUARY))
    merge()
    assert values(table.read(), "units") == [10]


def test_retry_after_interrupted_partition_swap_loses_no_rows(table, merge):
    """Simulate an interrupted Spark commit: the February partition is deleted and its replacement is still staged."""
    merge(("a", 1, 10, JANUARY))
    staged_df = create_df(
        [("a", 2, 20, FEBRUARY), ("a", 3, 31, FEBRUARY)], STOCK_SCHEMA
    )
    staged_df.write.parquet(f"{table.path}/.spark-staging-1/{PERIOD_COLUMN}={FEBRUARY}")

    merge(("a", 3, 31, FEBRUARY))

    assert values(table.read(), "units") == [10, 20, 31]


def test_upsert_raises_on_duplicate_keys(table):
    with pytest.raises(DuplicateKeyError, match="'sku': 1"):
        upsert(
            table,
            create_df([("a", 1, 1, JANUARY), ("a", 1, 2, JANUARY)], STOCK_SCHEMA),
            ["shop", "sku"],
            col("day"),
        )


def test_upsert_does_not_rewrite_unaffected_partitions(table):
    merge = partial(upsert, table, keys=["shop", "sku"], period=col("day"))
    merge(create_df([("a", 1, 1, JANUARY), ("a", 2, 2, FEBRUARY)], STOCK_SCHEMA))
    files_before = data_files(table.path)
    merge(create_df([("a", 2, 3, JANUARY), ("a", 3, 4, MARCH)], STOCK_SCHEMA))
    assert {
        path.partition("/")[0] for path in files_before & data_files(table.path)
    } == {f"{PERIOD_COLUMN}={JANUARY}"}


def test_partition_is_not_rewritten_when_no_row_meets_update_condition(table, merge):
    merge(("a", 1, 10, JANUARY), ("a", 2, 20, FEBRUARY))
    files_before = data_files(table.path)
    has_more_units = incoming("units") > stored("units")
    merge(("a", 1, 9, MARCH), ("a", 2, 19, MARCH), update_if=has_more_units)
    assert data_files(table.path) == files_before
    merge(("a", 1, 9, MARCH), ("a", 2, 21, MARCH), update_if=has_more_units)
    assert {
        path.partition("/")[0] for path in files_before & data_files(table.path)
    } == {f"{PERIOD_COLUMN}={JANUARY}"}


@pytest.mark.parametrize(("words", "most_passing"), [(2**20, 1_001), (200, 3_000)])
def test_bloom_filter_does_not_shuffle_target_keys_with_auto_broadcast_disabled(
    spark, words, most_passing
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = apply_bloom_filter(
            spark.range(100_000), spark.range(0, 100_000, 100), ["id"], words
        )
        candidate_ids = set(values(filtered_df, "id"))
        _, target_side_plan = (
            get_physical_plan(filtered_df)
            .partition("Range (0, 100000, step=1,")[0]
            .split("BroadcastHashJoin")
        )
    assert (
        candidate_ids >= set(range(0, 100_000, 100))
        and len(candidate_ids) <= most_passing
    )
    assert "Exchange" not in target_side_plan


def test_overwrite_clears_stale_partitions_and_preserves_data_on_failure(table, merge):
    merge(("a", 1, 10, JANUARY), ("a", 2, 20, FEBRUARY))
    new_df = create_df([("a", 3, 30, FEBRUARY)], STOCK_SCHEMA)
    with pytest.raises(Exception, match="out of order"):
        overwrite_table(
            table,
            new_df.repartition(2).withColumn(
                "units", raise_error("out of order").cast("int")
            ),
            new_df.day,
        )
    assert values(table.read(), "units") == [10, 20]
    overwrite_table(table, new_df, new_df.day)
    assert values(table.read(), "units") == [30]


def test_retried_batch_overwrites_previous_attempt(table):
    table.append_batch(create_df([(1,), (1,)], "n int"), 0)
    table.append_batch(create_df([(2,)], "n int"), 1)
    table.append_batch(create_df([(3,)], "n int"), 1)
    assert values(table.read(), "n") == [1, 1, 3]


def test_swap_replaces_rows_and_schema_even_with_empty_dataframe(table):
    table.swap(create_df([(1,), (2,)], "n int"))
    assert tuples(table.swap(table.read().select(F.sum("n").alias("sum")))) == [(3,)]
    table.swap(create_df([], "name string"))
    assert (table.read().columns, table.read().count()) == (["name"], 0)


def test_failed_swap_preserves_existing_rows(spark, table):
    table.swap(create_df([(1,)], "n int"))
    with pytest.raises(Exception, match="out of order"):
        table.swap(
            spark.range(1).select(raise_error("out of order").cast("int").alias("n"))
        )
    assert tuples(table.read()) == [(1,)]


def test_table_with_schema_reads_as_empty_before_first_write(spark, tmp_path):
    unwritten_table = Table(spark, str(tmp_path / "unwritten"), "n int")
    assert (
        unwritten_table.exists(),
        unwritten_table.read().dtypes,
        unwritten_table.read().count(),
    ) == (False, [("n", "int")], 0)
