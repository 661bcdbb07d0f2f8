from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from assaylake.llm.queries import near_copy_groups
from assaylake.llm.simhash_dedup import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_by_simhash,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    with_doc_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import assert_same_rows, create_df, tuples


def compute_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bits_by_position = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bits_by_position),
        2,
    )


def find_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def brute_force_simhash_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 3)
    )

    def get_component_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, value in fingerprints
                if doc_id is not None and value in components[fingerprint]
            ),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(0, 100), (1, 100), (3, 4), (3, 1000), (4, 7)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    like_a_cluster, distance, tile_size
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(500):
        bits = rng.sample(
            rng.choice([range(64), range(20), range(50, 64)]), rng.randint(1, 5)
        )
        fingerprints.append(
            rng.choice(fingerprints[:40]) ^ sum(1 << bit for bit in bits)
        )
    signed = {value - 2**63 for value in fingerprints}
    edges = tuples(
        build_fingerprint_edges(
            create_df(zip(signed), "fingerprint long"), distance, tile_size
        )
    )
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_near_duplicate_pairs(signed, distance)
    )


def test_dense_cluster_is_not_expanded_into_all_pairs():
    assert (
        build_fingerprint_edges(
            create_df(zip(range(512)), "fingerprint long"), 3, 1024
        ).count()
        < 5 * 512
    )


def test_clusters_of_edge_case_rows_and_near_duplicates_match_brute_force(
    like_a_cluster,
):
    texts = [
        f"{generate_text(seed % 3, 300)} {generate_text(seed, seed % 5)}"
        for seed in range(30)
    ] + ["One", "one\ttwo", "ONE TWO"]
    rows = with_doc_ids(texts) + make_edge_case_rows()
    clustered_rows = cluster_by_simhash(create_corpus_df(rows)).collect()
    assert_same_rows(
        [
            (r.doc_id, f"{r.fingerprint % 2**64:016x}", r.component_id)
            for r in clustered_rows
        ],
        brute_force_simhash_dedup(rows),
    )
    assert_extra_columns_preserved(clustered_rows, "fingerprint")


def test_query_matches_brute_force(spark, typical_archive, typical_rows):
    rows = [(row["doc_id"], row["text"]) for row in typical_rows("documents")]
    assert_same_rows(
        near_copy_groups(spark, typical_archive), brute_force_simhash_dedup(rows)
    )


def test_keeps_exactly_one_row_per_cluster():
    deduplicated_rows = drop_near_duplicates(
        create_corpus_df(make_edge_case_rows())
    ).collect()
    assert_same_rows(
        [(row.doc_id,) for row in deduplicated_rows],
        zip([None, -7, 900, 903, 904, 905, 906, 906]),
    )
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_table_returns_no_rows():
    assert cluster_by_simhash(create_corpus_df([])).collect() == []
