from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm.queries import deduplicated_substrings
from assaylake.llm.substring_dedup import remove_repeated_substrings
from assaylake.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.support import (
    create_corpus_df,
    with_doc_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import create_arrow_table, assert_same_rows
from tests.support.plans import get_physical_plan


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_by_doc for window_hash in hashes
    )
    results = []
    for (doc_id, _), text, hashes in zip(rows, texts, hashes_by_doc):
        removal_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hashes):
            if hash_counts[window_hash] > 1:
                removal_mask[start : start + length] = True
        spans = [run.span() for run in re.finditer(b"\x01+", removal_mask.tobytes())]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~removal_mask].tobytes(),
            )
        )
    return results


def brute_force_annotate_repeats(
    rows: list[tuple], length: int, n_words: int
) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    word_spans = [
        [word.span() for word in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
        for text in texts
    ]
    passage_spans = [
        [
            (first[0], last[1])
            for first, last in zip(doc_words, doc_words[n_words - 1 :])
        ]
        for doc_words in word_spans
    ]
    hash_counts = Counter(
        hash(text[start:stop])
        for text, doc_passages in zip(texts, passage_spans)
        for start, stop in doc_passages
    )
    results = []
    for (doc_id, size, spans, retained_bytes), text, doc_passages in zip(
        brute_force_substring_dedup(rows, length), texts, passage_spans
    ):
        repeat_mask = np.zeros(size, bool)
        for start, stop in spans + [
            (start, stop)
            for start, stop in doc_passages
            if hash_counts[hash(text[start:stop])] > 1
        ]:
            repeat_mask[start:stop] = True
        results.append(
            (
                doc_id,
                size,
                spans,
                retained_bytes,
                [run.span() for run in re.finditer(b"\x01+", repeat_mask.tobytes())],
            )
        )
    return results


def assert_valid_suffix_and_lcp_arrays(symbols: list[int]) -> None:
    text = bytes([*symbols, 0])
    suffixes = suffix_array(np.frombuffer(text, np.uint8))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    predecessors, lcp = permuted_lcp(np.frombuffer(text, np.uint8), suffixes)
    assert lcp.tolist() == [
        len(commonprefix([text[start:-1], text[prev_start:]]))
        for start, prev_start in enumerate(predecessors)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_and_lcp_arrays_for_short_texts(symbols):
    assert_valid_suffix_and_lcp_arrays(symbols)


@pytest.mark.parametrize(
    "symbols",
    [[1] * 900, [1, 2] * 500, random.Random(1).choices([1, 2, 2, 2, 5], k=6000)],
)
def test_suffix_and_lcp_arrays_for_texts_with_large_buckets(symbols):
    assert_valid_suffix_and_lcp_arrays(symbols)


@pytest.mark.parametrize(
    ("length", "max_anchor_segments"), [(1, 1000), (12, 1000), (12, 3), (30, 0)]
)
def test_removal_matches_brute_force_regardless_of_sharding(
    like_a_cluster, length, max_anchor_segments
):
    rng = random.Random(length)
    parts = [generate_text(seed, rng.randint(1, 9), "aé") for seed in range(12)] + [
        "ab" * 20
    ]
    rows = with_doc_ids(
        generate_text(seed, 3).join(rng.choices(parts, k=rng.randint(0, 4)))
        for seed in range(150)
    )
    rows += [
        (200, "q" * length),
        (201, "r" * (length + 1)),
        (202, ("stu" * length)[: length + 3]),
    ]
    result = remove_repeated_substrings(
        create_corpus_df(rows),
        length,
        shard_bytes=500,
        max_anchor_segments=max_anchor_segments,
    )
    assert_same_rows(result, brute_force_substring_dedup(rows, length))


def test_handles_edge_case_rows_and_substrings_at_length_threshold():
    below_threshold = generate_text(1, 200)[:399]
    at_threshold = generate_text(2, 200)[:400]
    rows = make_edge_case_rows() + with_doc_ids(
        [
            f"<{below_threshold}>",
            f"[{below_threshold}]",
            at_threshold,
            f"({at_threshold})",
        ]
    )
    assert_same_rows(
        remove_repeated_substrings(create_corpus_df(rows)),
        brute_force_substring_dedup(rows, 400),
    )


def test_finds_repeated_substring_across_block_boundary():
    text = generate_text(1, 220_000)
    rows = with_doc_ids([text, text[2**20 - 300 : 2**20 + 500]])
    spans = {
        row.doc_id: row.spans
        for row in remove_repeated_substrings(create_corpus_df(rows)).collect()
    }
    assert spans == {0: [(2**20 - 300, 2**20 + 500)], 1: [(0, 800)]}


@pytest.mark.parametrize(
    ("length", "n_words", "max_anchor_segments"),
    [(12, 1, 1000), (40, 6, 1000), (40, 4, 3), (90, 7, 0)],
)
def test_repeats_match_brute_force_regardless_of_sharding(
    like_a_cluster, length, n_words, max_anchor_segments
):
    rng = random.Random(n_words)
    parts = [generate_text(seed, rng.randint(1, 12), "aé") for seed in range(12)] + [
        "a b " * 9,
        " ",
        "\n",
        "\t ",
        "\x1f",
    ]
    rows = with_doc_ids(
        generate_text(seed, seed % 3).join(rng.choices(parts, k=rng.randint(0, 5)))
        for seed in range(200)
    )
    rows += [(200, "q " * n_words), (201, "r " * (n_words + 1)), *make_edge_case_rows()]
    result = remove_repeated_substrings(
        create_corpus_df(rows),
        length,
        passage_words=n_words,
        shard_bytes=5000,
        max_anchor_segments=max_anchor_segments,
    )
    assert_same_rows(result, brute_force_annotate_repeats(rows, length, n_words))


def test_finds_repeated_passage_across_block_boundary():
    passage = generate_text(2, 51)
    rows = with_doc_ids(
        [
            f"{generate_text(1, 220_000)[: 2**20 - 100]} {passage} {generate_text(3, 200)}",
            passage,
        ]
    )
    repeats = {
        row.doc_id: row.repeats
        for row in remove_repeated_substrings(
            create_corpus_df(rows), passage_words=51
        ).collect()
    }
    assert repeats == {
        0: [(2**20 - 99, 2**20 - 99 + len(passage))],
        1: [(0, len(passage))],
    }


def test_query_counts_repeated_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    passage = generate_text(1, 51)
    short_passage = generate_text(2, 50)
    texts = [
        f"{generate_text(3, 90)} {passage} {generate_text(4, 90)}",
        f"{generate_text(5, 90)}\n{passage}",
        passage,
    ]
    texts += [
        f"x. {short_passage} zx",
        f"y. {short_passage} zy",
        f"{passage}z",
        generate_text(6, 300),
        None,
    ]
    pq.write_table(
        create_arrow_table(with_doc_ids(texts), "doc_id long, text string"),
        tmp_path / "documents.parquet",
    )
    result = deduplicated_substrings(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated"
    )
    assert_same_rows(
        result,
        [
            (doc_id, 0, len(passage) if doc_id < 3 else 0)
            for doc_id in range(len(texts))
        ],
    )


def test_empty_table_returns_no_rows():
    assert remove_repeated_substrings(create_corpus_df([])).collect() == []


@pytest.mark.usefixtures("like_a_cluster")
def test_query_matches_brute_force_and_shuffles_corpus_once(
    spark, typical_archive, typical_rows
):
    rows = [(row["doc_id"], row["text"]) for row in typical_rows("documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            sum(stop - start for start, stop in repeats),
        )
        for doc_id, size, spans, retained_bytes, repeats in brute_force_annotate_repeats(
            rows, 400, 51
        )
    ]
    result = deduplicated_substrings(spark, typical_archive)
    assert_same_rows(result, expected)
    assert re.search(
        r"ReusedExchange \[doc#\d+, bytes.*REPARTITION_BY_COL",
        get_physical_plan(result),
    )
    assert "hashpartitioning(cast(doc" not in get_physical_plan(result)
