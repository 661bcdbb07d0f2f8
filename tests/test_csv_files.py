"""Test CSV file parsing against Python's csv module. All file contents, including malformed records, are synthetic."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies

from assaylake.definitions import expand
from assaylake.loading.queries import quarantine_misquoted_reviews
from assaylake.operators.csv_records import parse_records
from assaylake.plans.queries import run_events_new_columns
from assaylake.reports.landing import EXPECTED_HEADERS
from assaylake.reports.queries import landing_header_drift
from assaylake.sources.csv_files import CSV_FILE_SCHEMA, csv_writer, read_csv
from assaylake.sources.feeds import CATEGORIES, PAYMENTS, REVIEWS
from assaylake.streaming.queries import (
    bronze_evolve_schema,
    bronze_ingest_review_files,
    bronze_type_breaks,
)
from tests.support.archives import EDGE_CASE_STRINGS, create_duckdb_views, write_archive
from tests.support.frames import assert_same_rows, parse_timestamp, create_df, tuples
from tests.support.rows import header, raw, make_raw_row, write_file

EDGE_CASE_CELLS = strategies.text('",\r\n\\ x😀', max_size=6)


def parse_feed_files(
    archive: str, feed: str
) -> list[tuple[str, list[str], list[dict]]]:
    """Return (path, header, records) for each file of a feed in landing order, omitting empty cells."""
    query = "SELECT file_path, csv_text FROM landing_files WHERE feed = ? ORDER BY landed_at, file_path"
    parsed = []
    for path, text in create_duckdb_views(archive).execute(query, [feed]).fetchall():
        names, *records = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        parsed.append(
            (
                path,
                names,
                [
                    {name: cell for name, cell in zip(names, cells) if cell}
                    for cells in records
                ],
            )
        )
    return parsed


def is_parseable(cell: str, data_type: str) -> bool:
    text = cell.strip(" \t\r\n")
    if data_type == "int":
        return (
            bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2**31) <= int(text) < 2**31
        )
    if data_type == "decimal":
        is_number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
        return bool(is_number) and abs(Decimal(text)) < Decimal("99999999.995")
    if data_type == "timestamp":
        try:
            return bool(
                re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?", text)
                and parse_timestamp(text)
            )
        except ValueError:
            return False
    return True


@pytest.mark.parametrize("empty_text", [None, ""])
def test_csv_round_trip_preserves_strings(spark, tmp_path, empty_text):
    texts = [*EDGE_CASE_STRINGS, "\0", "nul\0inside", "\u2028"]
    rows = [
        make_raw_row(product_category_name=text, product_category_name_english="next")
        for text in texts
    ]
    csv_writer(raw(CATEGORIES, rows)).save(str(tmp_path / "export"))

    result_df = read_csv(
        spark, str(tmp_path / "export"), CATEGORIES, keep_empty_text=empty_text == ""
    )

    expected = [
        (
            empty_text if text == "" else text,
            "next",
            parse_timestamp("2024-01-01"),
            "a.csv",
        )
        for text in texts
    ]
    assert_same_rows(result_df.select(*CATEGORIES.raw_types), expected)


def test_read_csv_raises_on_missing_source_column(spark, tmp_path):
    write_file(tmp_path / "categories.csv", "product_category_name", "brinquedos")
    with pytest.raises(ValueError, match="product_category_name_english"):
        read_csv(spark, str(tmp_path / "categories.csv"), CATEGORIES)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    records=strategies.lists(
        strategies.tuples(EDGE_CASE_CELLS, EDGE_CASE_CELLS), min_size=20, max_size=60
    ),
    quoting=strategies.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ending=strategies.sampled_from(["\n", "\r\n"]),
)
def test_parse_records_round_trips_csv_writer_output(records, quoting, ending):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=ending).writerows(
        [("a", "b"), *records]
    )
    parsed_df = parse_records(
        create_df(
            [("f.csv", parse_timestamp("2024-01-01"), buffer.getvalue())],
            CSV_FILE_SCHEMA,
        ),
        {"a": "a", "b": "b"},
    )
    assert_same_rows(
        parsed_df.select("a", "b"), [(a or None, b or None) for a, b in records]
    )


def test_parse_records_preserves_very_long_cell():
    message = 'a "quoted", long\nline ' * 20_000
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["message", "after"], [message, "end"]])
    files_df = create_df(
        [("f.csv", parse_timestamp("2024-01-01"), buffer.getvalue())], CSV_FILE_SCHEMA
    )
    assert tuples(
        parse_records(files_df, {"message": "m", "after": "a"}), "m", "a"
    ) == [(message, "end")]


@pytest.mark.parametrize(
    ("query", "feed"),
    [(bronze_ingest_review_files, REVIEWS), (bronze_evolve_schema, PAYMENTS)],
)
def test_bronze_ingests_all_records_and_maps_columns_by_name(
    spark, filled_archive, query, feed
):
    bronze_df = query(spark, filled_archive)
    expected = [
        (path, *map(record.get, bronze_df.columns[1:]))
        for path, _, records in parse_feed_files(filled_archive, feed.name)
        for record in records
    ]
    assert expected
    assert_same_rows(bronze_df, expected)


def test_event_job_handles_schema_evolution_from_csv_files_to_silver(
    spark, filled_archive, tmp_path
):
    landed_at = dict(
        create_duckdb_views(filled_archive)
        .execute("SELECT file_path, landed_at FROM landing_files")
        .fetchall()
    )
    tables, load_stats = {}, {}
    for feed in (PAYMENTS, REVIEWS):
        for path, _, records in parse_feed_files(filled_archive, feed.name):
            metadata = {"ingestion_ts": landed_at[path], "source_file": path}
            tables.setdefault(feed.raw_table, []).extend(
                record | metadata for record in records
            )
            extra_fields = [
                name
                for record in records
                for name in record
                if name not in feed.columns
            ]
            load_stats[path] = (
                feed.name,
                len(records),
                len(extra_fields),
                ",".join(sorted(set(extra_fields))),
            )
    metrics_sql = """WITH @archive
        SELECT source_file, count(reason), count(amount), coalesce(sum(amount), 0)
        FROM (SELECT source_file, reason, NULL AS amount FROM typed_payments
              UNION ALL SELECT source_file, reason, NULL FROM typed_reviews
              UNION ALL SELECT source_file, NULL, payment_value FROM silver_payments
              UNION ALL SELECT source_file, NULL, review_score FROM silver_reviews)
        GROUP BY ALL"""
    metrics = (
        create_duckdb_views(write_archive(tmp_path, **tables))
        .execute(expand(metrics_sql))
        .fetchall()
    )
    expected = [(path, *load_stats[path], *rest) for path, *rest in metrics]
    assert any(row[3] for row in expected)
    assert_same_rows(run_events_new_columns(spark, filled_archive), expected)


def test_type_breaks_report_cells_incompatible_with_first_inferred_type(
    spark, filled_archive
):
    expected = []
    for feed in (PAYMENTS, REVIEWS):
        initial_types = {}
        for path, names, records in parse_feed_files(filled_archive, feed.name):
            columns = {
                name: cells
                for name in names
                if (cells := [record[name] for record in records if name in record])
            }
            for name, cells in columns.items():
                dtypes = ("int", "decimal", "timestamp", "string")
                inferred_type = next(
                    dtype
                    for dtype in dtypes
                    if all(is_parseable(cell, dtype) for cell in cells)
                )
                initial_types.setdefault(name, inferred_type)
                if invalid_cells := [
                    cell
                    for cell in cells
                    if not is_parseable(cell, initial_types[name])
                ]:
                    expected.append(
                        (
                            path,
                            name,
                            initial_types[name],
                            inferred_type,
                            len(invalid_cells),
                            min(invalid_cells),
                        )
                    )
    assert expected
    assert_same_rows(bronze_type_breaks(spark, filled_archive), expected)


def test_header_drift_lists_added_missing_and_moved_columns(spark, filled_archive):
    expected = []
    for feed, expected_header in EXPECTED_HEADERS.items():
        expected_pos = {
            name: position for position, name in enumerate(expected_header, 1)
        }
        for path, names, _ in parse_feed_files(filled_archive, feed):
            actual_pos = {name: position for position, name in enumerate(names, 1)}
            for name in (
                name
                for name in expected_pos | actual_pos
                if actual_pos and expected_pos.get(name) != actual_pos.get(name)
            ):
                drift = (
                    "added"
                    if name not in expected_pos
                    else "missing" if name not in actual_pos else "moved"
                )
                expected.append(
                    (path, name, drift, expected_pos.get(name), actual_pos.get(name))
                )
    assert expected
    assert_same_rows(landing_header_drift(spark, filled_archive), expected)


def test_unbalanced_quote_quarantines_only_the_malformed_record(spark, tmp_path):
    times = "2024-01-15 00:00:00,2024-01-16 00:00:00"
    lines = [
        header(REVIEWS),
        f'before,o1,5,,"bom, ""muito"" bom\nmesmo",{times}',
        f'torn,o2,1,,"tela de 5" quebrada, ruim\nnunca mais, adeus",{times}',
        f'inches,o3,4,,tela de 5" boa,{times}',
        f'unclosed,o4,2,,"sem fim, nada,{times}',
        f'after,o5,3,,"ok, sim",{times}',
    ]
    legacy_file = {
        "feed": "order_reviews_legacy",
        "file_path": "f.csv",
        "landed_at": parse_timestamp("2024-02-01"),
    }
    archive = write_archive(
        tmp_path, landing_files=[legacy_file | {"csv_text": "\n".join(lines)}]
    )

    assert tuples(
        quarantine_misquoted_reviews(spark, archive),
        "destination",
        "review_id",
        "quarantine_reason",
    ) == [
        ("quarantine", "nunca mais", "review_score_unparseable"),
        ("quarantine", "torn", "record_misaligned"),
        ("quarantine", "unclosed", "record_misaligned"),
        ("silver", "after", None),
        ("silver", "before", None),
        ("silver", "inches", None),
    ]


def test_silver_keeps_valid_legacy_records_and_excludes_malformed_ones(
    spark, typical_archive
):
    cell = r"""(?:"(?:[^"]|"")*"|[^",\r\n]*)"""
    record_pattern = re.compile(
        rf"^(\w{{32}}),\w{{32}},\d,{cell},{cell},[^,\r\n]*,[^,\r\n]*\r?$", re.MULTILINE
    )
    texts = (
        create_duckdb_views(typical_archive)
        .sql("SELECT csv_text FROM landing_files WHERE feed LIKE '%legacy'")
        .fetchall()
    )
    valid_ids = Counter(
        review_id for (text,) in texts for review_id in record_pattern.findall(text)
    )
    all_ids = Counter(
        review_id
        for (text,) in texts
        for review_id in re.findall(r"(?m)^(\w{32}),", text)
    )

    rows = quarantine_misquoted_reviews(spark, typical_archive).collect()
    accepted = [row for row in rows if row.destination == "silver"]
    rejected_ids = Counter(
        row.review_id for row in rows if row.quarantine_reason == "record_misaligned"
    )
    assert not [
        row
        for row in accepted
        if row.review_creation_date is None and row.review_answer_timestamp is None
    ]
    assert (
        set(valid_ids) <= {row.review_id for row in accepted}
        and rejected_ids
        and rejected_ids <= all_ids - valid_ids
    )
