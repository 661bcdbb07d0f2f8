"""Cluster near-duplicates by SimHash (Charikar, 2002), using deletion-variant signatures (Zhang et al., 2013).

When split into `max_distance // 2 + 1` segments, two fingerprints within the Hamming distance have a segment that
differs in at most one bit. These segments are twice as wide as exact-match segments, and far more selective. Each is
indexed with one bit at a time as a wildcard, an equi-join on these signatures produces candidate segment pairs, and
the fingerprints for each pair are verified.

Fingerprints are deduplicated first. A signature represents at most two segment values, so the join has no hot keys.
Fingerprints that share a segment value are split into tiles that are verified in parallel, and each task emits only a
spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from assaylake.llm.documents import join_doc_results, doc_key, unpack_row
from assaylake.llm.tasks import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    ship_library,
)
from assaylake.operators.components import connected_components
from assaylake.operators.frames import lookup_join
from assaylake.session import stage

SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_COMPARISON_BATCH_SIZE = 2**20


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 1024,
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest `doc_id` in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. `tile_size` only affects parallelism.
    All rows are preserved. Null or blank text has fingerprint 0 and is clustered normally. Null ids are ignored when
    choosing `component_id`, which is null only if every id in the component is null.
    """
    members = _assign_components(docs, shingle_words, max_distance, tile_size)
    return join_doc_results(
        docs,
        members.select("doc", "fingerprint", col("leader.id").alias("component_id")),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_simhash` cluster. If that id repeats, keep only one row."""
    representatives = (
        _assign_components(docs, shingle_words, max_distance, tile_size)
        .filter("doc = leader")
        .select("doc")
    )
    rows = docs.select(doc_key(), struct("*").alias("row")).join(
        representatives, "doc", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(xxhash64(to_json("row")))
    )
    return unpack_row(rows.withColumn("copy", row_number).filter("copy = 1"))


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority vote over the XXH64 hashes of the text's shingles.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than `shingle_words` forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    votes = np.zeros(64, np.int64)
    while hashes := [
        xxh64_intdigest(shingle, SEED)
        for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    distinct = fingerprints.select("fingerprint").distinct()
    segments = distinct.select(
        "fingerprint",
        posexplode(_fingerprint_segments(max_distance // 2 + 1)).alias(
            "segment", "value"
        ),
    )
    value_counts = stage(
        segments.groupBy("segment", "value")
        .count()
        .withColumn("tiles", ceil(col("count") / tile_size))
    )
    tile = pmod(xxhash64("fingerprint"), "tiles").alias("tile")
    tiles = lookup_join(segments, value_counts, "segment", "value").groupBy(
        "segment", "value", tile
    )
    tiles = stage(tiles.agg(collect_list("fingerprint").alias("members")))

    # Wildcards are encoded as 0, so a value is its own signature for each of its 0 bits and is indexed only once.
    base_signatures = value_counts.select(
        "segment",
        col("value").alias("signature"),
        col("tiles").alias("signature_tiles"),
    )
    variants = value_counts.select(
        "segment", "value", "tiles", explode(_wildcard_signatures()).alias("signature")
    )
    candidate_pairs = variants.join(base_signatures, ["segment", "signature"])

    def explode_tile_ids(n_tiles: Column) -> Column:
        return explode(sequence(lit(0), n_tiles - 1)).alias("tile")

    left_tiles = lookup_join(
        candidate_pairs.select("*", explode_tile_ids(col("tiles"))),
        tiles,
        "segment",
        "value",
        "tile",
        how="inner",
    )
    n_right_tiles = when(col("value") == col("signature"), col("tile") + 1).otherwise(
        col("signature_tiles")
    )
    probes = left_tiles.select(
        "segment",
        col("signature").alias("value"),
        col("members").alias("others"),
        explode_tile_ids(n_right_tiles),
    )
    tile_pairs = lookup_join(probes, tiles, "segment", "value", "tile", how="inner")
    ship_library(fingerprints.sparkSession)
    return tile_pairs.select("members", "others").mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "a long, b long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each distinct `doc` with its `fingerprint` and `leader`, the key of its component's representative."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    ship_library(docs.sparkSession)
    fingerprints = stage(
        docs.select(
            doc_key(), simhash_udf(col("text").cast("binary")).alias("fingerprint")
        ).distinct()
    )
    roots = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, tile_size)
    )
    members = lookup_join(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    representatives = members.groupBy("root").agg(
        min_by("doc", struct(isnull("doc.id"), "doc")).alias("leader")
    )
    return lookup_join(members, representatives, "root")


def _fingerprint_segments(n_segments: int) -> Column:
    bit_offsets = [64 * segment // n_segments for segment in range(n_segments + 1)]
    masks = [
        int(np.uint64(2**high - 2**low).view(np.int64))
        for low, high in pairwise(bit_offsets)
    ]
    return array(
        *(col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )


def _wildcard_signatures() -> Column:
    """Return each variant of `value` with one set bit cleared, plus `value` itself if several fingerprints share it."""
    value = col("value")
    cleared = expr("transform(sequence(0, 63), bit -> value & ~shiftleft(1L, bit))")
    variants = array_remove(cleared, value)
    return when(col("count") > 1, array_append(variants, value)).otherwise(variants)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's `members` and `others` by Hamming distance in bounded chunks, yielding edges for matches."""
    for batch in batches:
        members, others = (
            batch[name].flatten().to_numpy() for name in ("members", "others")
        )
        row_indices = pc.list_parent_indices(batch["members"]).to_numpy()
        sizes = pc.list_value_length(batch["others"]).to_numpy()
        starts = lengths_to_offsets(sizes)[row_indices]
        counts = sizes[row_indices]
        chunk_offsets = [
            *run_starts(np.cumsum(counts) // _COMPARISON_BATCH_SIZE),
            len(members),
        ]
        for chunk in map(slice, chunk_offsets, chunk_offsets[1:]):
            left = np.repeat(members[chunk], counts[chunk])
            right = others[concat_ranges(starts[chunk], counts[chunk])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(_build_star_edges(left[is_match], right[is_match])),
                names=["a", "b"],
            )


def _build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(root[root] != root):
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]
