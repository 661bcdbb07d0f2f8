from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from assaylake.session import stage
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import assert_same_rows, create_df, tuples
from tests.support.traffic import make_long_id, measure_shuffle_bytes

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"


def write_tables(folder: Path, rows: list[tuple], benchmark_items: list[tuple]) -> str:
    documents = [
        (doc_id, text, "xx" if doc_id else None, len(text) if text else None)
        for doc_id, text in rows
    ]
    create_corpus_df(documents, DOCUMENTS_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    create_df(benchmark_items, "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    footer = "\n".join(generate_text(seed, 8) for seed in range(50, 53))
    benchmark_item = generate_text(60, 25)
    rows = [
        (1, f"{generate_text(1, 40)}\n{footer}"),
        (2, f"{generate_text(2, 40)}\n{footer}"),
        (3, footer),
        (4, "12345 !!!"),
        (5, generate_text(5, 400)),
        (6, generate_text(5, 400).upper()),
        (7, f"{generate_text(7, 40)} {benchmark_item} {generate_text(8, 40)}"),
    ]
    folder = write_tables(
        tmp_path, rows + make_edge_case_rows(), [(1, benchmark_item), (None, None)]
    )
    docs = input_docs = spark.read.parquet(f"{folder}/documents.parquet")

    dropped_ids = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = {row.doc_id for row in docs.collect()}, stage(
            transform(spark, docs, folder)
        )
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(input_ids - {row.doc_id for row in docs.collect()})
    assert dropped_ids == [{4, 900, 901, 902}, {3}, {6}, {7}]

    output_rows = docs.collect()
    assert [(row.text, row.n_chars) for row in output_rows if row.doc_id == 2] == [
        (generate_text(2, 40), len(generate_text(2, 40)))
    ]
    assert {row.lang for row in output_rows} == {"xx"}
    assert_extra_columns_preserved(output_rows)
    encoded_rows = corpus_pipeline.encode_pieces(spark, docs, folder).collect()
    assert len(encoded_rows) == 3 * len(output_rows) and all(
        row.round_trip for row in encoded_rows
    )


def test_long_duplicate_line_is_kept_only_in_first_document(spark, tmp_path):
    shared_line = generate_text(70, 51)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 80)}\n{shared_line}\n{generate_text(doc_id + 10, 80)}",
        )
        for doc_id in (1, 2, 3)
    ]
    folder = write_tables(tmp_path, rows, [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, folder))
    deduplicated_rows = [
        (doc_id, text.replace(f"{shared_line}\n", "")) for doc_id, text in rows[1:]
    ]
    assert tuples(docs, "doc_id", "text") == [rows[0], *deduplicated_rows]


def test_drop_repeated_lines_shuffles_each_text_once(spark, like_a_cluster):
    # Use synthetic texts long enough that shuffle compression cannot hide a second copy.
    bodies = [
        " ".join(make_long_id(word_index, f"{doc_id}-") for word_index in range(200))
        for doc_id in range(10)
    ]
    texts = [f"{body}\na\nb\nc" for body in bodies]
    docs = create_df(
        [(doc_id, text, "xx", None) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    expected = [
        (doc_id, text, "xx", len(text))
        for doc_id, text in enumerate([texts[0], *bodies[1:]])
    ]

    def run_line_dedup() -> None:
        assert_same_rows(corpus_pipeline.drop_repeated_lines(spark, docs, ""), expected)

    assert (
        0.5 < measure_shuffle_bytes(spark, run_line_dedup) / sum(map(len, texts)) < 1.2
    )


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
