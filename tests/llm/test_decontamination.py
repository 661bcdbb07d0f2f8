from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import arrays_overlap, col, lit

from assaylake.llm.decontamination import (
    MIN_WINDOWS_BY_SIZE,
    find_benchmark_matches,
    fingerprint_windows,
    flag_contamination,
    hamming_blocking_keys,
)
from assaylake.llm.queries import benchmark_contamination
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    with_doc_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import assert_same_rows, create_df, tuples

ITEMS_SCHEMA = "item_id long, text string"


def test_fingerprint_is_bitwise_majority_of_hashes():
    rng = random.Random(1)
    windows = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)]
        for size in MIN_WINDOWS_BY_SIZE
        for _ in range(5)
    ]
    for window_index, fingerprint in fingerprint_windows(
        create_df(enumerate(windows), "n int, window array<long>")
    ).collect():
        hashes = windows[window_index]
        assert all(
            fingerprint >> bit & 1
            == (2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
            for bit in range(64)
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_fingerprints_within_radius_share_blocking_key(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    pairs = [
        (
            value - 2**63,
            (value ^ sum(1 << bit for bit in rng.sample(range(64), radius))) - 2**63,
        )
        for value in fingerprints
    ]
    index_keys = hamming_blocking_keys(col("a"), lit(11), radius)
    probe_keys = hamming_blocking_keys(col("b"), lit(11))
    assert (
        create_df(pairs, "a long, b long")
        .filter(~arrays_overlap(index_keys, probe_keys))
        .isEmpty()
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 10**6])
def test_matches_items_of_any_length_at_any_offset(like_a_cluster, max_broadcast_rows):
    items = [
        (length, generate_text(length, length))
        for length in [*range(5, 40), 47, 48, 60, 61, 77, 78, 200]
    ]
    cases = [(length, text, offset) for length, text in items for offset in range(17)]
    docs = with_doc_ids(
        f"{generate_text(-1, offset, 'xyz')} {text.upper()}, {generate_text(-2, offset % 3, 'xyz')}"
        for _, text, offset in cases
    )
    matches_df = find_benchmark_matches(
        create_corpus_df(docs),
        create_corpus_df(items, ITEMS_SCHEMA),
        max_broadcast_rows=max_broadcast_rows,
    )
    expected = [
        (doc_id, length, 1.0, offset)
        for doc_id, (length, _, offset) in enumerate(cases)
    ]
    assert tuples(matches_df, "doc.id", "item_id", "similarity", "start") == expected


def test_item_shorter_than_shingle_requires_full_match():
    items = [(1, "a"), (2, "b c"), (3, "d e f"), (4, "g h i j")]
    docs = [
        *((doc_id, f"x {text} y") for doc_id, text in items),
        (5, "c b d e x f g h i"),
        (6, "G, h i j"),
    ]
    matches_df = find_benchmark_matches(
        create_corpus_df(docs), create_df(items, ITEMS_SCHEMA)
    )
    expected = [*((item_id, item_id, 1.0, 1) for item_id, _ in items), (6, 4, 1.0, 0)]
    assert tuples(matches_df, "doc.id", "item_id", "similarity", "start") == expected


def test_edited_item_with_one_window_within_radius_matches_at_any_offset():
    item = generate_text(1, 78).split()
    # This synthetic edit leaves only the first of the item's 16 windows unchanged.
    edited = " ".join([*item[:63], "other", *item[64:]])
    docs = with_doc_ids(
        f"{generate_text(-1, offset, 'xyz')} {edited}" for offset in range(17)
    )
    matches_df = find_benchmark_matches(
        create_corpus_df(docs), create_df([(1, " ".join(item))], ITEMS_SCHEMA), radius=0
    )
    assert tuples(matches_df, "doc.id", "start") == [
        (offset, offset) for offset in range(17)
    ]


def test_candidates_are_verified_by_weighted_jaccard_similarity():
    words = generate_text(1, 60).split()
    template = generate_text(2, 10).split()
    item = template + words
    other_item = template + generate_text(3, 60).split()
    edited = [*item[:-1], "other"]
    swapped = [item[index ^ 1] for index in range(len(item))]
    docs = with_doc_ids(
        map(
            " ".join,
            [
                ["before", *edited, "after"],
                swapped,
                item[:35],
                template + generate_text(4, 60).split(),
            ],
        )
    )

    def get_shingles(tokens: list[str]) -> set[tuple[str, ...]]:
        return set(zip(*(tokens[offset:] for offset in range(5))))

    def sum_idf_weights(shingles: set) -> float:
        doc_freq = Counter([*get_shingles(item), *get_shingles(other_item)])
        return sum(math.log1p(2 / max(doc_freq[shingle], 1)) for shingle in shingles)

    (match,) = find_benchmark_matches(
        create_corpus_df(docs),
        create_df(with_doc_ids(map(" ".join, [item, other_item])), ITEMS_SCHEMA),
    ).collect()
    similarity = sum_idf_weights(
        get_shingles(item) & get_shingles(edited)
    ) / sum_idf_weights(get_shingles(item) | get_shingles(edited))
    assert (match.doc.id, match.item_id, match.similarity) == (
        0,
        0,
        pytest.approx(similarity, abs=1e-6),
    )


def test_handles_edge_case_rows_and_items():
    items = [
        (None, generate_text(905, 20)),
        (1, generate_text(908, 30)),
        (1, generate_text(908, 30)),
        (2, None),
        (3, ""),
        (4, generate_text(906, 4)),
    ]
    rows = flag_contamination(
        create_corpus_df(make_edge_case_rows()), create_corpus_df(items, ITEMS_SCHEMA)
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    flagged = [(row.doc_id, str(row.item_ids)) for row in rows if row.contaminated]
    assert_same_rows(
        flagged, [(905, "[None]"), (905, "[None]"), (None, "[1]"), (906, "[4]")]
    )
    assert all(
        (row.similarity, row.item_ids) == (0, [])
        for row in rows
        if not row.contaminated
    )
    assert_extra_columns_preserved(rows, "similarity")


def test_empty_tables_produce_no_matches():
    assert tuples(
        flag_contamination(
            create_corpus_df([(1, generate_text(1, 50))]), create_df([], ITEMS_SCHEMA)
        ),
        "contaminated",
    ) == [(False,)]
    assert (
        flag_contamination(
            create_corpus_df([]), create_df([(1, generate_text(1, 50))], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_finds_exactly_the_embedded_items(spark, typical_archive, typical_rows):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = {
        item["item_id"]: normalize(item["text"]) for item in typical_rows("benchmark")
    }
    texts = {doc["doc_id"]: normalize(doc["text"]) for doc in typical_rows("documents")}
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids
        for row in benchmark_contamination(spark, typical_archive).collect()
    } == expected
