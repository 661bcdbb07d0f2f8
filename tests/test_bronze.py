"""Tests for CSV ingestion into the bronze layer. All input files are synthetic."""

from __future__ import annotations

import gzip
import os
from pathlib import Path

import pytest

from assaylake.lakehouse import Lakehouse
from assaylake.loading.bronze import LOAD_FILE, LOAD_TS, refresh_dimension
from assaylake.loading.evolving import EvolvingBronzeLoader
from assaylake.sources.csv_files import CSV_FILE_SCHEMA
from assaylake.sources.feeds import EVENT_FEEDS, PAYMENTS, SELLERS
from assaylake.streaming.ingest import stream_to_bronze, stream_to_silver
from tests.support.frames import parse_timestamp, create_df, tuples, values
from tests.support.rows import data_files, header, write_file


def write_landing_file(lake: Lakehouse, name: str, *lines: str) -> str:
    path = f"{lake.landing_folder(PAYMENTS)}/{name}"
    write_file(path, *lines)
    return path


def load_evolving(lake: Lakehouse, guard_types: bool = False) -> EvolvingBronzeLoader:
    stream_to_bronze(lake, PAYMENTS, guard_types=guard_types)
    return EvolvingBronzeLoader(lake, PAYMENTS.name)


def test_checkpoint_path_is_unique_per_layer_and_feed(lake):
    checkpoints = {
        lake.checkpoint(layer, feed.name)
        for layer in ("bronze", "silver")
        for feed in EVENT_FEEDS
    }
    assert len(checkpoints) == 8 and all(
        path.startswith(lake.root) for path in checkpoints
    )


def test_ingests_each_landing_file_once_regardless_of_nesting_or_age(lake):
    stream_to_bronze(lake, PAYMENTS)
    write_landing_file(
        lake,
        "batch_0000/a.csv",
        header(PAYMENTS),
        "o1,01, BOLETO ,,9",
        "o1,01, BOLETO ,,9",
    )
    stream_to_bronze(lake, PAYMENTS)
    restored_path = write_landing_file(
        lake, "restored/batch_0001/b.csv", header(PAYMENTS), "o2,1,voucher,1,n/a"
    )
    os.utime(restored_path, (0, 0))
    stream_to_bronze(lake, PAYMENTS)
    stream_to_bronze(lake, PAYMENTS)

    bronze_df = lake.table("bronze", PAYMENTS.name).read()
    assert tuples(
        bronze_df,
        *PAYMENTS.columns,
        f"right({LOAD_FILE}, 5)",
        f"{LOAD_TS} >= ingestion_ts",
    ) == [
        ("o1", "01", " BOLETO ", None, "9", "a.csv", True),
        ("o1", "01", " BOLETO ", None, "9", "a.csv", True),
        ("o2", "1", "voucher", "1", "n/a", "b.csv", True),
    ]


def test_maps_columns_by_file_header_regardless_of_order_length_or_file_name(lake):
    write_landing_file(lake, "a.csv", header(PAYMENTS), "o1,1,boleto,1,9")
    stream_to_bronze(lake, PAYMENTS)
    write_landing_file(
        lake,
        "b [copy] {1}+%20*.csv",
        ",".join(reversed(PAYMENTS.columns)),
        "8,1,boleto,1,o2",
    )
    write_landing_file(
        lake, "c.csv", "", f'"{"long " * 400}\nname",payment_value,order_id', "x,7,o3"
    )
    write_landing_file(lake, "empty.csv")
    Path(write_landing_file(lake, "d.csv.gz")).write_bytes(
        gzip.compress('\ufeff"order_id",payment_value\no4,6'.encode())
    )
    stream_to_bronze(lake, PAYMENTS)
    loaded_rows = tuples(lake.raw(PAYMENTS), "order_id", "payment_value")
    assert loaded_rows == [("o1", "9"), ("o2", "8"), ("o3", "7"), ("o4", "6")]


def test_preserves_quoted_newlines_with_lf_and_crlf_line_endings(lake):
    multiline = "a\r\nb\nc\rd"
    for name, suffix in {"unix.csv": "", "windows.csv": "\r"}.items():
        write_landing_file(
            lake,
            name,
            header(PAYMENTS) + suffix,
            f'o1,1,"{multiline}",1,9{suffix}',
            suffix,
            f'o2,1,x,1,"{multiline}"{suffix}',
        )
        write_file(
            f"{lake.export_folder(SELLERS)}/{name}",
            header(SELLERS) + suffix,
            f's1,1,"{multiline}",sp{suffix}',
        )
    stream_to_bronze(lake, PAYMENTS)
    refresh_dimension(lake, "seller")
    assert (
        tuples(lake.raw(PAYMENTS), "payment_type", "payment_value")
        == [(multiline, "9")] * 2 + [("x", multiline)] * 2
    )
    assert (
        tuples(lake.raw(SELLERS), "seller_city", "seller_state")
        == [(multiline, "sp")] * 2
    )


@pytest.mark.parametrize("run_in_between", [False, True])
def test_latest_file_takes_precedence_regardless_of_batch_boundaries(
    lake, run_in_between
):
    os.utime(
        write_landing_file(lake, "part-9.csv", header(PAYMENTS), "o1,1,boleto,1,9"),
        (1000, 1000),
    )
    if run_in_between:
        stream_to_bronze(lake, PAYMENTS)
    os.utime(
        write_landing_file(lake, "part-10.csv", header(PAYMENTS), "o1,1,boleto,1,10"),
        (2000, 2000),
    )
    stream_to_bronze(lake, PAYMENTS)
    stream_to_silver(lake, PAYMENTS)
    assert values(lake.silver(PAYMENTS), "payment_value") == [10]


def test_schema_evolution_adds_columns_without_rewriting_files(lake):
    write_landing_file(lake, "a.csv", "order_id,payment_value", "o1,007")
    initial_files = data_files(load_evolving(lake).table().path)
    write_landing_file(lake, "b.csv", "currency code,order_id,ORDER_ID", "BRL,o2,other")
    bronze_table = load_evolving(lake).table()

    columns = ("order_id", "payment_value", "currency_code", "ORDER_ID_")
    assert tuples(bronze_table.read(), *columns) == [
        ("o1", "007", None, None),
        ("o2", None, "BRL", "other"),
    ]
    assert initial_files < data_files(bronze_table.path)


def test_reports_and_skips_file_incompatible_with_inferred_type(lake):
    write_landing_file(lake, "a.csv", "order_id,payment_value", "o1,9.50")
    load_evolving(lake, guard_types=True)
    write_landing_file(lake, "b.csv", "order_id,payment_value", "o2,nine", "o3,9")
    write_landing_file(lake, "c.csv", "order_id,payment_value,note", "o4,9,new")
    loader = load_evolving(lake, guard_types=True)

    assert [column.type for column in loader.columns()] == [
        "string",
        None,
        None,
        None,
        "decimal",
        "string",
    ]
    assert values(loader.table().read(), "order_id") == ["o1", "o4"]
    violations = tuples(
        loader.breaks.read(), "right(file_path, 5)", "column_name", "example"
    )
    assert violations == [("b.csv", "payment_value", "nine")]


def test_whole_file_batch_retry_preserves_data_files_for_downstream_streams(lake):
    loader = EvolvingBronzeLoader(lake, PAYMENTS.name)
    batch_df = create_df(
        [("a.csv", parse_timestamp("2024-01-01"), "order_id\no1\n")], CSV_FILE_SCHEMA
    )
    loader.load_texts(batch_df, 0)
    initial_files = data_files(loader.table().path)
    loader.load_texts(batch_df, 0)
    assert data_files(loader.table().path) == initial_files


def test_snapshot_overwrites_dimension_rows_and_schema(lake):
    snapshot_path = f"{lake.export_folder(SELLERS)}/sellers.csv"
    write_file(snapshot_path, f"{header(SELLERS)},rating", "old,01000,x,sp,5")
    refresh_dimension(lake, "seller")
    write_file(snapshot_path, header(SELLERS), 's1,01037,"são\npaulo",sp', ",,,")
    refresh_dimension(lake, "seller")
    rows_before_rerun = tuples(lake.raw(SELLERS))
    refresh_dimension(lake, "seller")

    assert tuples(lake.raw(SELLERS)) == rows_before_rerun
    assert [row[:4] for row in rows_before_rerun] == [
        (None,) * 4,
        ("s1", "01037", "são\npaulo", "sp"),
    ]
    assert "rating" not in lake.table("bronze", "seller").read().columns
    with pytest.raises(ValueError, match="warehouse"):
        refresh_dimension(lake, "warehouse")


def test_corrupt_snapshot_leaves_existing_rows_unchanged(lake):
    write_file(f"{lake.export_folder(SELLERS)}/a.csv", header(SELLERS), "s1,01000,x,sp")
    refresh_dimension(lake, "seller")
    gzip_bytes = gzip.compress(
        "\n".join([header(SELLERS), *(f"s{n},1,x,sp" for n in range(50_000))]).encode()
    )
    Path(lake.export_folder(SELLERS), "cut off.csv.gz").write_bytes(gzip_bytes[:-2000])
    with pytest.raises(Exception, match="cut%20off"):
        refresh_dimension(lake, "seller")
    assert values(lake.raw(SELLERS), "seller_id") == ["s1"]
