from __future__ import annotations

import random
from itertools import product

import pytest

from assaylake.llm.line_dedup import remove_repeated_lines
from assaylake.llm.queries import deduplicated_lines
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    with_doc_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import assert_same_rows, tuples


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int, min_words: int = 51
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start, size in product(
            range(len(nonblank_indices)), range(1, min_lines + 1)
        ):
            run_indices = nonblank_indices[start : start + size]
            run = tuple(lines[index] for index in run_indices)
            if len(run) < size or (
                size < min_lines and len(" ".join(run).split()) < min_words
            ):
                continue
            if run in seen:
                removed_indices.update(range(run_indices[0], run_indices[-1] + 1))
            seen.add(run)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        results.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return results


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_removes_only_later_occurrences_of_duplicate_runs(like_a_cluster, min_lines):
    rng = random.Random(min_lines)
    rows = with_doc_ids(
        "\n".join(rng.choices(["", *"abcde"], k=rng.randint(0, 30))) for _ in range(80)
    )
    result = remove_repeated_lines(create_corpus_df(rows), min_lines)
    assert_same_rows(
        result.select("doc_id", "text", "n_removed_lines"),
        brute_force_line_dedup(rows, min_lines),
    )


@pytest.mark.parametrize(
    "line_words", [(51,), (25, 26), (50, 1), (1, 60), (60, 1), (50,), (25, 25)], ids=str
)
def test_removes_duplicate_one_or_two_line_passages_over_50_words(line_words):
    passage = "\n".join(
        generate_text(seed, n_words) for seed, n_words in enumerate(line_words)
    )
    texts = [f"a\n{passage}\nb", f"c\n{passage}\nd", passage]
    expected = [texts[0], "c\nd", ""] if sum(line_words) > 50 else texts
    assert tuples(
        remove_repeated_lines(create_corpus_df(with_doc_ids(texts))), "doc_id", "text"
    ) == with_doc_ids(expected)


def test_merges_runs_matched_by_word_and_line_thresholds(like_a_cluster):
    rng = random.Random(1)
    lines = [
        "",
        *(
            generate_text(n_words, n_words)
            for n_words in (1, 2, 3, 25, 26, 49, 50, 51, 70)
        ),
    ]
    rows = with_doc_ids(
        "\n".join(rng.choices(lines, k=rng.randint(0, 20))) for _ in range(80)
    )
    result = remove_repeated_lines(create_corpus_df(rows))
    assert_same_rows(
        result.select("doc_id", "text", "n_removed_lines"),
        brute_force_line_dedup(rows, 3),
    )


def test_query_matches_brute_force(spark, typical_archive, typical_rows):
    rows = [(row["doc_id"], row["text"]) for row in typical_rows("documents")]
    assert_same_rows(
        deduplicated_lines(spark, typical_archive).drop("removed_runs"),
        brute_force_line_dedup(rows, 3),
    )


def test_matches_are_extended_to_maximal_runs():
    result = remove_repeated_lines(
        create_corpus_df(
            with_doc_ids(["a\nb\nc\nd\ne\nf", "x\nb\nc\n\nd\ne\ny\na\nb\nc"])
        )
    )
    assert tuples(result, "doc_id", "text", "removed_runs")[1] == (
        1,
        "x\ny",
        [(1, 5), (7, 9)],
    )


def test_edge_case_rows_are_unchanged():
    rows = remove_repeated_lines(create_corpus_df(make_edge_case_rows())).collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], make_edge_case_rows())
    assert_extra_columns_preserved(rows, "removed_runs")


def test_null_id_sorts_first_and_duplicate_rows_count_as_one_document():
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc\nd"), (2, "x\ny\nz"), (2, "x\ny\nz")]
    assert tuples(remove_repeated_lines(create_corpus_df(rows)), "doc_id", "text") == [
        rows[0],
        (1, "d"),
        *rows[2:],
    ]


def test_empty_table_returns_no_rows():
    assert remove_repeated_lines(create_corpus_df([])).collect() == []
