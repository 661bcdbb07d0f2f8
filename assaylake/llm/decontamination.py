"""Detect benchmark items in documents using SimHash over item-sized sliding windows.

1. Each item is assigned a window size slightly shorter than the item. A document is scanned with a stride of one word,
   using the window sizes of the items it shares a shingle with. Its similarity to all other items is 0.
2. A window's fingerprint is the bitwise majority of its word hashes. Items are fingerprinted at every offset.
3. Fingerprints are split into four blocks. Within Hamming distance r, some block differs in at most r // 4 bits, and
   the items' blocks are indexed with all such variants (Norouzi, Punjani and Fleet, 2012). An equi-join therefore
   finds every fingerprint within the radius.
4. Each hit gives a candidate start position. The item-length span at that position is verified against the item
   using the exact weighted Jaccard similarity of their word shingles.

Only DataFrame expressions are used. As long as the index can be broadcast, windows are never shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    min_by,
    sha2,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from assaylake.llm.documents import (
    join_doc_results,
    doc_key,
    normalized_words,
    bind_once,
    inclusive_range,
    shingles,
)
from assaylake.operators.frames import lookup_join
from assaylake.session import stage

# Minimum windows per item for each window size, in words. More windows raise the chance that one survives an edit.
# Sizes are odd to avoid ties in the bitwise majority, and grow by about a quarter.
MIN_WINDOWS_BY_SIZE = {
    1: 1,
    3: 1,
    5: 2,
    7: 2,
    11: 3,
    15: 4,
    19: 5,
    25: 7,
    31: 8,
    39: 10,
    49: 13,
    63: 16,
}
# Benchmark-derived tables are broadcast up to this many fixed-width rows; larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000

_BLOCKS, _BLOCK_BITS = 4, 16


def flag_contamination(
    docs_df: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add `contaminated`, the matching `item_ids` and their highest `similarity` (0 if none) to each document.

    All rows are preserved, and duplicate rows get the same result. `options` are passed to `find_benchmark_matches`.
    """
    matches_by_doc = find_benchmark_matches(docs_df, benchmark, **options).groupBy(
        "doc"
    )
    item_ids = array_sort(collect_set(struct("item_id")))["item_id"]
    annotated_df = join_doc_results(
        docs_df,
        matches_by_doc.agg(
            item_ids.alias("item_ids"), F.max("similarity").alias("similarity")
        ),
    )
    return annotated_df.withColumns(
        {
            "item_ids": coalesce("item_ids", array()),
            "similarity": zeroifnull("similarity"),
            "contaminated": isnotnull("similarity"),
        }
    )


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 7,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each matching (`doc`, `item_id`) pair with its highest `similarity` and the `start` of that match.

    `benchmark` must have `item_id` and `text` columns. Matching ignores case and punctuation. `start` is a 0-based word
    offset, and ties resolve to the earliest one. Verbatim copies are always detected. An edited copy is detected if one
    of its windows is within Hamming distance `radius`. Shingles shared by many items are down-weighted, so a common
    question template contributes little to the similarity.

    An item shorter than `shingle_words` words is a single shingle. Texts without words and empty tables produce no
    matches. Null ids are treated as regular ids, and duplicate rows count once.
    """

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str
    ) -> DataFrame:
        lookup_df = stage(lookup_df)
        if lookup_df.count() <= max_broadcast_rows:
            return df.join(broadcast(lookup_df), list(join_keys), how)
        return lookup_join(df, lookup_df, *join_keys, how=how)

    distinct_items_df = benchmark.select(
        "item_id", normalized_words("text").alias("words")
    ).distinct()
    items_df = stage(
        distinct_items_df.filter(F.size("words") > 0).withColumn(
            "item", xxhash64("item_id", "words")
        )
    )
    shingle_length = least(F.size("words"), lit(shingle_words)).alias("length")
    item_counts_by_length = dict(items_df.groupBy(shingle_length).count().collect())
    n_items = sum(item_counts_by_length.values())

    shingle_lengths = explode(
        lit(sorted(item_counts_by_length)).cast("array<int>")
    ).alias("length")
    doc_keys_df = _explode_shingle_keys(
        docs_df.select(doc_key(), _hash_words(normalized_words("text"))).select(
            "*", shingle_lengths
        ),
        "doc",
    )
    item_keys_df = _explode_shingle_keys(
        items_df.select(
            _window_size(F.size("words")), _hash_words(items_df.words), shingle_length
        ),
        "size",
    )
    shared_keys_df = join_lookup(
        doc_keys_df, item_keys_df.distinct(), "key", how="inner"
    )
    window_sizes_df = stage(
        shared_keys_df.groupBy("doc").agg(collect_set("size").alias("sizes"))
    )
    candidate_docs_df = stage(
        docs_df.select(doc_key(), "text")
        .dropDuplicates(["doc"])
        .join(window_sizes_df, "doc")
    )

    block_matches_df = join_lookup(
        _build_probes(candidate_docs_df),
        _build_benchmark_index(items_df, radius),
        "block",
        how="inner",
    )
    within_radius_df = block_matches_df.filter(
        bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint"))) <= radius
    )
    location = struct(
        "item", "item_words", (col("position") - col("offset")).alias("start")
    )
    locations_df = within_radius_df.groupBy("doc").agg(
        collect_set(location).alias("places")
    )

    item_shingles_df = (
        _explode_shingle_digests(items_df, shingle_words)
        .groupBy("item", "item_id", "shingle")
        .count()
    )
    item_frequency_df = item_shingles_df.groupBy("shingle").agg(
        F.count("*").alias("items")
    )
    idf_weight = log1p(n_items / coalesce("items", lit(1))).cast("decimal(8,6)")
    item_weights = lookup_join(item_shingles_df, item_frequency_df, "shingle").groupBy(
        "item", "item_id"
    )
    item_weights = item_weights.agg(
        F.sum(idf_weight * col("count")).alias("item_weight")
    )

    span_shingles_df = join_lookup(
        _explode_shingle_digests(
            _extract_candidate_spans(candidate_docs_df, stage(locations_df)),
            shingle_words,
        ),
        item_frequency_df,
        "shingle",
        how="left",
    )
    span_shingles_df = join_lookup(
        span_shingles_df,
        item_shingles_df.drop("item_id"),
        "item",
        "shingle",
        how="left",
    )
    # Shingles absent from the item need no grouping key of their own, so they are pre-aggregated before the shuffle.
    span_keys = ("doc", "item", "start", "stop")
    shared_shingle = when(isnotnull("count"), col("shingle"))
    shingle_counts_df = span_shingles_df.groupBy(
        *span_keys, shared_shingle, "items", "count"
    ).agg(F.count("*").alias("times"))
    overlaps_df = shingle_counts_df.groupBy(*span_keys).agg(
        F.sum(idf_weight * col("times")).alias("own_weight"),
        F.sum(idf_weight * least("times", zeroifnull("count"))).alias("shared_weight"),
    )
    union_weight = col("own_weight") + col("item_weight") - col("shared_weight")
    similarity = col("shared_weight").cast("double") / union_weight.cast("double")
    verified_df = join_lookup(overlaps_df, item_weights, "item", how="inner").filter(
        similarity >= min_similarity
    )
    return verified_df.groupBy("doc", "item_id").agg(
        F.max(similarity).alias("similarity"),
        min_by("start", struct(-similarity, "start")).alias("start"),
    )


def fingerprint_windows(windows_df: DataFrame) -> DataFrame:
    """Replace `window`, an odd-length array of up to 63 hashes, with its bitwise-majority `fingerprint`.

    All 64 bits are counted in parallel by a tree of full adders, one projection per level, which Spark compiles to
    plain integer operations. Short windows are padded with equal numbers of all-ones and all-zeros values, so the
    majority is always the most significant bit of a count over 63 inputs.
    """
    passthrough_cols = [name for name in windows_df.columns if name != "window"]
    bit_planes = [
        [
            coalesce(get("window", index), lit(-(index % 2)).cast("long"))
            for index in range(max(MIN_WINDOWS_BY_SIZE))
        ]
    ]
    while any(len(plane) > 1 for plane in bit_planes):
        reduced_planes = _carry_save_add(bit_planes)
        names_by_plane = [
            [f"bits_{power}_{index}" for index in range(len(plane))]
            for power, plane in enumerate(reduced_planes)
        ]
        level_cols = [
            bits.alias(name)
            for plane, names in zip(reduced_planes, names_by_plane)
            for bits, name in zip(plane, names)
        ]
        windows_df = windows_df.select(*passthrough_cols, *level_cols)
        bit_planes = [[col(name) for name in names] for names in names_by_plane]
    return windows_df.select(*passthrough_cols, bit_planes[-1][0].alias("fingerprint"))


def _carry_save_add(bit_planes: list[list[Column]]) -> list[list[Column]]:
    """Reduce every three values in a bit plane to a sum in that plane and a carry in the next."""
    reduced_planes: list[list[Column]] = [[] for _ in range(len(bit_planes) + 1)]
    for power, plane in enumerate(bit_planes):
        for a, b, c in zip(plane[::3], plane[1::3], plane[2::3]):
            reduced_planes[power].append(a.bitwiseXOR(b).bitwiseXOR(c))
            reduced_planes[power + 1].append(
                a.bitwiseAND(b).bitwiseOR(a.bitwiseXOR(b).bitwiseAND(c))
            )
        reduced_planes[power] += plane[len(plane) // 3 * 3 :]
    return [plane for plane in reduced_planes if plane]


def hamming_blocking_keys(
    fingerprint: Column, window_size: Column, radius: int = 0
) -> Column:
    """Build a window's join keys. Keys expanded by `radius` match a base key of any fingerprint within that radius."""

    def block_key(block: int) -> Column:
        bits = shiftrightunsigned(fingerprint, block * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        return shiftleft(window_size * _BLOCKS + block, _BLOCK_BITS).bitwiseOR(bits)

    base_keys = array(*map(block_key, range(_BLOCKS)))
    if radius < _BLOCKS:
        return base_keys
    bit_flips = (
        bits
        for count in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    masks = lit([sum(1 << bit for bit in bits) for bits in bit_flips])
    return flatten(
        transform(
            base_keys, lambda key: transform(masks, lambda mask: key.bitwiseXOR(mask))
        )
    )


def _window_size(n_words: Column) -> Column:
    return greatest(
        *(
            when(n_words >= size + min_windows - 1, size)
            for size, min_windows in MIN_WINDOWS_BY_SIZE.items()
        )
    ).alias("size")


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word)).alias("hashes")


def _explode_shingle_keys(df: DataFrame, passthrough_col: str) -> DataFrame:
    """Return `passthrough_col` and a 64-bit `key` for every `length` consecutive elements of `hashes`."""
    starts_df = df.withColumn(
        "start", explode(inclusive_range(1, F.size("hashes") - col("length") + 1))
    )
    return starts_df.select(
        passthrough_col,
        xxhash64(F.slice("hashes", col("start"), col("length"))).alias("key"),
    )


def _build_benchmark_index(items_df: DataFrame, radius: int) -> DataFrame:
    n_words = F.size("words")
    hashed_df = items_df.select(
        "item",
        n_words.alias("item_words"),
        _window_size(n_words),
        _hash_words(items_df.words),
    )
    offsets_df = hashed_df.select(
        "*",
        explode(inclusive_range(0, col("item_words") - col("size"))).alias("offset"),
    )
    windows_df = offsets_df.withColumn(
        "window", F.slice("hashes", col("offset") + 1, col("size"))
    ).drop("hashes")
    blocking_keys = explode(
        hamming_blocking_keys(col("fingerprint"), col("size"), radius)
    )
    return fingerprint_windows(windows_df).select(
        blocking_keys.alias("block"),
        col("fingerprint").alias("item_fingerprint"),
        "item",
        "item_words",
        "offset",
    )


def _build_probes(candidate_docs_df: DataFrame) -> DataFrame:
    hashed_df = candidate_docs_df.select(
        "doc", "sizes", _hash_words(normalized_words("text"))
    ).withColumn("size", explode("sizes"))
    starts = inclusive_range(0, F.size("hashes") - col("size"))
    windows_df = hashed_df.select("*", explode(starts).alias("position")).select(
        "doc",
        "size",
        "position",
        F.slice("hashes", col("position") + 1, col("size")).alias("window"),
    )
    blocking_keys = explode(hamming_blocking_keys(col("fingerprint"), col("size")))
    return fingerprint_windows(windows_df).select(
        "doc", "position", "fingerprint", blocking_keys.alias("block")
    )


def _extract_candidate_spans(
    candidate_docs_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Extract the `words` from `start` to `stop` at each candidate location, clipped to the document bounds."""

    def extract_span(words: Column, location: Column) -> Column:
        start = greatest(location["start"], lit(0))
        stop = location["start"] + location["item_words"]
        span_words = F.slice(words, start + 1, stop - start)
        return struct(
            location["item"].alias("item"),
            start.alias("start"),
            stop.alias("stop"),
            span_words.alias("words"),
        )

    spans = bind_once(
        normalized_words("text"),
        lambda words: transform(
            "places", lambda location: extract_span(words, location)
        ),
    )
    return candidate_docs_df.join(locations_df, "doc").select("doc", inline(spans))


def _explode_shingle_digests(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode `words` into one row per `shingle`, hashed with SHA-256 for a fixed width regardless of word length."""
    single_shingle = when(
        F.size("words") < shingle_words, array(array_join("words", " "))
    )
    all_shingles = single_shingle.otherwise(shingles(col("words"), shingle_words))
    exploded_df = df.withColumn("shingle", explode(all_shingles)).drop("words")
    return exploded_df.withColumn("shingle", unhex(sha2("shingle", 256)))
