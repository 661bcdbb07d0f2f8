"""Test how much data the jobs shuffle and write. All rows are synthetic."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from assaylake.loading.exports import landing_file_writer, restore_export
from assaylake.loading.inspection import count_catalog_rows
from assaylake.loading.replay import count_landed_rows, replay
from assaylake.loading.silver import SilverLoader
from assaylake.marts import inputs
from assaylake.marts.catalog import MARTS, build_mart, prepare_mart_inputs
from assaylake.operators.dedupe import latest_per_key
from assaylake.operators.merge import upsert
from assaylake.operators.sieve import split_duplicate_candidates
from assaylake.plans.queries import run_guarded_marts
from assaylake.quality.evaluate import evaluate
from assaylake.quality.queries import gate_business_marts
from assaylake.session import run_concurrently, session_defaults
from assaylake.sources import files
from assaylake.sources.csv_files import (
    CSV_FILE_SCHEMA,
    CsvLayout,
    group_files_by_layout,
    read_csv,
)
from assaylake.sources.feeds import EVENT_FEEDS, ITEMS, ORDERS
from assaylake.tables import Archive
from tests.support.archives import write_archive
from tests.support.frames import assert_same_rows, parse_timestamp, create_df, tuples
from tests.support.plans import settings
from tests.support.rows import (
    data_files,
    item,
    make_order,
    raw,
    make_raw_row,
    write_file,
)
from tests.support.traffic import (
    ID_BYTES,
    make_long_id,
    measure_input_rows,
    measure_shuffle_bytes,
    measure_shuffle_rows,
)

ROW_COUNT = 2_000
ID_COLUMN_BYTES = ROW_COUNT * ID_BYTES
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_order_items(**overrides: str) -> list[dict]:
    ids = [
        {
            column: make_long_id(n, column)
            for column in ("order_id", "product_id", "seller_id")
        }
        for n in range(ROW_COUNT)
    ]
    return [item(**item_ids, **overrides) for item_ids in ids]


def test_initial_load_shuffles_only_rows_with_duplicate_keys(spark, lake):
    batch = raw(
        ITEMS,
        [
            *generate_order_items(),
            *generate_order_items(loaded="2024-02-01", price="11")[:10],
        ],
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: SilverLoader(lake, ITEMS)(batch, 0))
        < ID_COLUMN_BYTES / 4
    )
    assert tuples(lake.silver(ITEMS).groupBy("price").count()) == [
        (10, ROW_COUNT - 10),
        (11, 10),
    ]


def test_initial_load_runs_duplicate_detection_once(spark, lake):
    batch = raw(ITEMS, [item("o0"), *(item(f"o{n}") for n in range(ROW_COUNT))])
    assert (
        ROW_COUNT
        <= measure_shuffle_rows(spark, lambda: SilverLoader(lake, ITEMS)(batch, 0))
        < 1.1 * ROW_COUNT
    )


def test_incremental_batch_shuffles_once_per_filter_join_and_write(spark, lake):
    loader = SilverLoader(lake, ITEMS)
    batch = raw(ITEMS, (item(f"o{n}", loaded="2024-02-01") for n in range(ROW_COUNT)))
    loader(raw(ITEMS, [item("o0"), item("untouched")]), 0)
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            ROW_COUNT
            <= measure_shuffle_rows(spark, lambda: loader(batch, 1))
            < 4.1 * ROW_COUNT
        )
    assert lake.silver(ITEMS).count() == ROW_COUNT + 1


def test_merge_pre_aggregates_hot_key_versions_before_shuffle(spark, lake):
    loader = SilverLoader(lake, ITEMS)
    batch = raw(ITEMS, (item(price=f"{n:04d}") for n in range(ROW_COUNT)))
    loader(raw(ITEMS, [item(loaded="2023-12-01")]), 0)
    assert measure_shuffle_rows(spark, lambda: loader(batch.coalesce(4), 1)) < 50
    assert tuples(lake.silver(ITEMS), "price") == [(ROW_COUNT - 1,)]


@pytest.mark.parametrize("words", [1, 2**20])
def test_duplicate_candidates_include_all_duplicates_for_any_filter_size(words):
    duplicates = [(None,), *((n,) for n in range(20))] * 2
    df = create_df([*duplicates, *((n,) for n in range(20, 200))], "k int")
    unique_rows, candidate_rows = map(
        tuples, split_duplicate_candidates(df, ["k"], words)
    )
    assert unique_rows and not set(unique_rows) & set(duplicates)
    assert_same_rows(unique_rows + candidate_rows, df)


def test_duplicate_prefilter_does_not_change_latest_per_key_result(
    spark, awkward_archive
):
    args = (
        Archive(spark, awkward_archive).raw(ITEMS),
        ["order_id", "order_item_id"],
        ["ingestion_ts"],
        "n",
    )
    prefiltered_df = latest_per_key(*args, sifted=True)
    baseline_df = latest_per_key(*args)
    assert prefiltered_df.dtypes == baseline_df.dtypes
    assert_same_rows(prefiltered_df, baseline_df)


def test_tables_are_written_with_zstandard(spark, lake):
    table = lake.table("gold", "numbers")
    table.append_batch(spark.range(3), 0)
    assert {path.split(".")[-2] for path in data_files(table.path)} == {"zstd"}


def test_restored_export_is_gzipped_and_matches_archive(spark, lake, awkward_archive):
    archive = Archive(spark, awkward_archive)
    folder = lake.export_folder(ORDERS)
    restore_export(archive, lake, ORDERS)
    assert {path.suffix for path in Path(folder).glob("part-*")} == {".gz"}
    restored_df = read_csv(spark, folder, ORDERS, keep_empty_text=True)
    assert_same_rows(restored_df.select(*ORDERS.raw_types), archive.raw(ORDERS))


def test_session_defaults_keep_explicit_config_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "assaylake.example"
    with settings(spark, {explicit_key: "3"}), session_defaults(
        spark, {explicit_key: "5", unset_key: "7"}
    ):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("3", "7")
    assert spark.conf.get(unset_key, None) is None


def write_shop_archive(folder: Path) -> str:
    items = generate_order_items()
    return write_archive(
        folder,
        raw_order_items=items,
        raw_orders=[make_order(row["order_id"]) for row in items],
        raw_products=[make_raw_row(product_id=row["product_id"]) for row in items[:10]],
        raw_sellers=[make_raw_row(seller_id=row["seller_id"]) for row in items[:10]],
        raw_customers=[make_raw_row(customer_id="c1")],
    )


def test_marts_validated_together_share_silver_inputs(spark, tmp_path):
    archive = write_shop_archive(tmp_path)
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            measure_shuffle_bytes(spark, lambda: gate_business_marts(spark, archive))
            < 22 * ID_COLUMN_BYTES
        )


def test_staged_silver_and_numeric_ids_do_not_change_mart_results(
    spark, awkward_archive
):
    archive = Archive(spark, awkward_archive)
    mart_inputs = prepare_mart_inputs(inputs.StagedSilver(archive), list(MARTS))
    assert mart_inputs["shipping_lanes"].ids == {"order_id", "customer_id", "seller_id"}
    run_concurrently(
        spark,
        lambda name: assert_same_rows(
            build_mart(name, mart_inputs[name]), build_mart(name, archive)
        ),
        MARTS,
    )


def test_ids_remain_strings_on_hash_collision_across_tables(
    spark, tmp_path, monkeypatch
):
    archive = Archive(
        spark,
        write_archive(
            tmp_path, raw_orders=[make_order("o1")], raw_order_items=[item("o2")]
        ),
    )
    monkeypatch.setattr(inputs, "_number", length)
    assert prepare_mart_inputs(archive, ["category_revenue", "review_ratings"])[
        "category_revenue"
    ].ids == {"product_id"}


def test_gate_does_not_shuffle_keys_when_they_are_unique(spark, lake):
    df = lake.conformed(ITEMS, raw(ITEMS, generate_order_items())).typed
    assert (
        measure_shuffle_bytes(spark, lambda: evaluate(df, lake.contract(ITEMS)))
        < ID_COLUMN_BYTES / 4
    )


@pytest.mark.parametrize("ids", [["o1", "o2"], ["o1", "o2", "o2"]])
def test_hash_collisions_are_not_reported_as_duplicate_keys(lake, monkeypatch, ids):
    df = lake.conformed(ITEMS, raw(ITEMS, map(item, ids))).typed
    expected = evaluate(df, lake.contract(ITEMS))
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    assert evaluate(df, lake.contract(ITEMS)) == expected


def test_gold_job_does_not_shuffle_long_ids_for_every_mart(spark, tmp_path):
    archive = write_shop_archive(tmp_path)
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            measure_shuffle_bytes(spark, lambda: run_guarded_marts(spark, archive))
            < 22 * ID_COLUMN_BYTES
        )


def test_count_catalog_rows_scans_only_changed_tables(spark, lake):
    count_cache, row_counts = {}, []
    lake.table("bronze", "orders").append(spark.range(ROW_COUNT))
    lake.register_tables()
    assert tuples(count_catalog_rows(lake, count_cache)) == [
        ("bronze.orders", ROW_COUNT)
    ]

    lake.table("gold", "totals").swap(spark.range(7))
    lake.register_tables()
    assert (
        7
        <= measure_input_rows(
            spark,
            lambda: row_counts.extend(tuples(count_catalog_rows(lake, count_cache))),
        )
        < 10
    )
    assert row_counts == [("bronze.orders", ROW_COUNT), ("gold.totals", 7)]


def test_count_catalog_rows_reflects_changes_and_includes_null_and_duplicate_rows(
    spark, lake
):
    count_cache = {}
    table = lake.table("gold", "totals")
    name = lake.sql_name("gold", "totals")
    lake.create_namespaces()
    assert tuples(count_catalog_rows(lake, count_cache)) == []
    table.swap(create_df([(1,)], "n int"))
    lake.register_tables()
    for rows in ([(None,)], [], [(None,), (1,), (1,)]):
        table.swap(create_df(rows, "n int"))
        assert tuples(count_catalog_rows(lake, count_cache)) == (
            [("gold.totals", len(rows))] if rows else []
        )

    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{table.location}` WHERE n = 1"
    )
    assert tuples(count_catalog_rows(lake, count_cache)) == [("gold.totals", 2)]
    spark.sql(f"DROP VIEW {name}")
    assert tuples(count_catalog_rows(lake, count_cache)) == []


def test_reading_mounted_file_headers_avoids_per_file_jvm_calls(spark, tmp_path):
    for index in range(300):
        write_file(tmp_path / f"{index} %20.csv", "a,b", "1,2")
    paths = files.list_data_files(spark, str(tmp_path))
    gateway = spark.sparkContext._gateway._gateway_client
    with patch.object(gateway, "send_command", wraps=gateway.send_command) as send_spy:
        assert group_files_by_layout(spark, paths) == {CsvLayout(("a", "b")): paths}
    assert sum(call.args[0].startswith("c\n") for call in send_spy.call_args_list) < 100


def test_restored_files_match_across_file_systems_and_omit_checksums_when_mounted(
    tmp_path,
):
    names = ["a/b c.csv", "é+%20#?.csv", "[x]{y}=:*'\"\\^.csv"]
    rows = [
        (name, parse_timestamp("2024-01-01 10:00:00.5"), text)
        for name, text in zip(names, ["a\r\né", "a\n1\n", ""])
    ]
    writer = landing_file_writer(create_df(rows, CSV_FILE_SCHEMA))
    writer.save(str(tmp_path / "mounted"))
    with patch.object(files, "mounted_path", return_value=None):
        writer.save(str(tmp_path / "remote"))

    def read_files(folder: Path, pattern: str) -> list[tuple[Path, bytes]]:
        return sorted(
            (path.parent.relative_to(folder), path.read_bytes())
            for path in folder.glob(f"*/*/{pattern}")
        )

    assert len(read_files(tmp_path / "mounted", "*")) == 3
    assert read_files(tmp_path / "mounted", "*") == read_files(
        tmp_path / "remote", "part-*"
    )


def test_upsert_excludes_unmatched_target_rows_from_join(spark, lake):
    table = lake.table("silver", "stock")

    def upsert_batch(row_count: int, units: int) -> None:
        batch = create_df(
            [(make_long_id(n), units) for n in range(row_count)],
            "sku string, units int",
        )
        upsert(table, batch, ["sku"], lit(parse_timestamp("2024-01-01").date()))

    upsert_batch(ROW_COUNT, units=1)
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            measure_shuffle_bytes(spark, lambda: upsert_batch(5, units=2))
            < 1.5 * ID_COLUMN_BYTES
        )
    assert tuples(table.read().groupBy("units").count()) == [(1, ROW_COUNT - 5), (2, 5)]


def test_replay_shuffles_items_only_to_assign_dates_and_writes_gzip(
    spark, lake, tmp_path_factory
):
    archive = Archive(spark, write_shop_archive(tmp_path_factory.mktemp("shop")))
    runs = []
    for feed in EVENT_FEEDS:
        restore_export(archive, lake, feed)
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            measure_shuffle_bytes(spark, lambda: runs.append(replay(lake)))
            < 7 * ID_COLUMN_BYTES
        )
    assert runs[0].rows_written == {
        "orders": ROW_COUNT,
        "order_items": ROW_COUNT,
        "order_payments": 0,
        "order_reviews": 0,
    }
    assert tuples(count_landed_rows(lake, runs[0]), "feed", "row_count") == [
        ("order_items", ROW_COUNT),
        ("orders", ROW_COUNT),
    ]
    assert {path.suffix for path in Path(lake.landing).rglob("part-*")} == {".gz"}
