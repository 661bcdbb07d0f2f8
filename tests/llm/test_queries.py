"""Run every corpus query on empty tables and on tables with nulls and duplicates in every column."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from assaylake.llm import queries
from assaylake.session import run_concurrently
from tests.support.frames import create_arrow_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, held_out string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string, text string",
}
EDGE_CASE_ROWS = {
    "documents": [
        (None, None, None, None),
        (1, None, "en", "x"),
        (2, "", None, "x"),
        (2, "", None, "x"),
    ],
    "labels": [
        (None, 0, 1),
        (1, None, None),
        (2, 0, 1),
        (2, 1, 0),
        (3, 1, 0),
        (4, 1, 0),
    ],
    "benchmark": [(None, None), (1, "")],
    "pages": [
        (None, None, None, None),
        (1, "http://a/1", None, "x"),
        (2, "a/2", "", "x"),
        (2, "a/2", "", "x"),
    ],
}
QUERIES = [
    queries.sampled_segmentations,
    queries.benchmark_contamination,
    queries.deduplicated_lines,
    queries.stored_token_ids,
    queries.quality_verdicts,
    queries.deduplicated_substrings,
    queries.near_copy_groups,
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.page_main_texts,
]


@pytest.mark.parametrize(
    "rows", [{}, EDGE_CASE_ROWS], ids=["empty", "without any text"]
)
def test_every_query_preserves_row_count(spark, tmp_path: Path, rows):
    for table, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows.get(table, ()), schema),
            tmp_path / f"{table}.parquet",
        )
    row_counts = run_concurrently(
        spark, lambda query: len(query(spark, str(tmp_path)).collect()), QUERIES
    )
    assert row_counts == [len(rows.get("documents", ()))] * len(QUERIES)
