"""Tests for splitting exports into landing batches, using synthetic export files."""

from __future__ import annotations

import datetime as dt

import pytest

from assaylake.lakehouse import Lakehouse
from assaylake.loading.replay import count_landed_rows, replay
from assaylake.sources.csv_files import read_csv
from assaylake.sources.feeds import ITEMS, ORDERS, PAYMENTS, REVIEWS
from assaylake.streaming.ingest import stream_to_bronze
from tests.support.frames import tuples
from tests.support.rows import data_files, header, write_file

EXPORT_LINES = {
    ORDERS: [
        "kite,ana,created,2023-05-02 07:41:00,,,,",
        "kite,ana,shipped,2023-05-03 07:41:00,,,,",
        "lamp,rui,invoiced,2023-05-20 22:15:00,,,,",
        "undated,bia,created,n/a,,,,",
    ],
    ITEMS: [
        "kite,01,k,s,,37.45,4.20",
        "lamp,1,l,s,,oops,",
        "undated,1,k,,,5,",
        "orphan,1,k,,,5,",
        ",1,k,,,5,",
    ],
    PAYMENTS: ["kite,1,voucher,3,41.65", "kite,1,voucher,3,41.65"],
    REVIEWS: [
        'praise,kite,5,,"bom, ""muito""\nbom",2023-05-15,',
        "stray,unknown,4,,,2023-05-26 00:00:00,",
    ],
}


@pytest.fixture
def exported(lake: Lakehouse) -> Lakehouse:
    for feed, lines in EXPORT_LINES.items():
        write_file(f"{lake.export_folder(feed)}/export.csv", header(feed), *lines)
    return lake


def test_replay_aligns_batch_windows_across_feeds_and_preserves_raw_values(exported):
    run = replay(exported)

    assert run.day_zero == dt.date(2023, 5, 2)
    assert run.rows_written == {
        "orders": 3,
        "order_items": 2,
        "order_payments": 2,
        "order_reviews": 2,
    }
    assert tuples(
        count_landed_rows(exported, run),
        "feed",
        "batch_id",
        "day(window_start)",
        "row_count",
    ) == [
        ("order_items", 0, 2, 1),
        ("order_items", 2, 16, 1),
        ("order_payments", 0, 2, 2),
        ("order_reviews", 1, 9, 1),
        ("order_reviews", 3, 23, 1),
        ("orders", 0, 2, 2),
        ("orders", 2, 16, 1),
    ]
    batch_dirs = {
        path.partition("/")[0] for path in data_files(exported.landing_folder(ORDERS))
    }
    assert batch_dirs == {"batch=0000", "batch=0002"}
    first_review_df = read_csv(
        exported.spark, f"{exported.landing_folder(REVIEWS)}/batch=0001", REVIEWS
    )
    rows = tuples(first_review_df, *REVIEWS.columns)
    assert rows == [
        ("praise", "kite", "5", None, 'bom, "muito"\nbom', "2023-05-15", None)
    ]


def test_replay_skips_already_landed_feed_unless_forced(exported):
    landing_dir = exported.landing_folder(ITEMS)
    assert replay(exported, ["order_items"], window_days=30).rows_written == {
        "order_items": 2
    }
    original_files = data_files(landing_dir)

    assert replay(exported, ["order_items"], window_days=30).rows_written == {
        "order_items": 0
    }
    assert data_files(landing_dir) == original_files

    replay(exported, ["order_items"], window_days=30, force=True)
    assert (
        len(data_files(landing_dir)) == 1 and data_files(landing_dir) != original_files
    )
    assert not data_files(exported.landing_folder(ORDERS))


def test_forced_replay_with_different_window_does_not_duplicate_rows(exported):
    replay(exported, ["orders"])
    run = replay(exported, ["orders"], window_days=30, force=True)
    assert tuples(count_landed_rows(exported, run), "batch_id", "row_count") == [(0, 3)]
    stream_to_bronze(exported, ORDERS)
    assert exported.raw(ORDERS).count() == 3


def test_replay_supports_external_paths_and_custom_export_names(spark, tmp_path):
    write_file(
        tmp_path / "downloads" / "all orders.csv", header(ORDERS), *EXPORT_LINES[ORDERS]
    )
    paths = {"exports": str(tmp_path / "downloads"), "landing": str(tmp_path / "inbox")}
    lake = Lakehouse(
        spark,
        str(tmp_path / "lake"),
        export_names={"orders": "all orders.csv"},
        **paths,
    )
    assert replay(lake, ["orders"]).rows_written == {"orders": 3}
    assert (
        data_files(str(tmp_path / "inbox" / "orders"))
        and not (tmp_path / "lake").exists()
    )
    with pytest.raises(FileNotFoundError, match="order_items"):
        replay(lake)


def test_replay_rejects_unknown_feeds_and_zero_day_windows(lake):
    with pytest.raises(ValueError, match="returns"):
        replay(lake, ["returns"])
    with pytest.raises(ValueError, match="window_days"):
        replay(lake, window_days=0)
