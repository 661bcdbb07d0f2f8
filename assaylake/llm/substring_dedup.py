"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using one suffix array per shard.

Data is sharded by content, so equal substrings always land in the same shard:

1. The *anchor* of a substring is its minimizer: the smallest hash among its byte n-grams. Adjacent substrings usually
   share an anchor and are grouped into a *segment*. This pass emits only positions and digests, not text.
2. A segment with a unique anchor cannot contain a duplicate and is filtered out. Identical segments are sent once with
   a count, so heavy duplication does not inflate a shard. If every segment of an anchor has a copy, all their
   substrings are duplicates and none of them is sent.
3. Segments are partitioned into shards by anchor. Each shard's suffix array and longest common prefix (LCP) array
   identify its duplicate substrings.
4. The matches are joined back to every occurrence of each segment and removed from the documents.

A skewed anchor with too many distinct segments for one shard, such as one at the boundary of common boilerplate, is
resolved exactly by counting its substrings with a Spark aggregation instead.

A duplicate *passage* of many words may be too short to remove. To report these too, the anchor is chosen only from a
substring's first `passage_words` words. Equal passages then also land in the same shard, where they are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    every,
    explode,
    get,
    inline,
    length,
    lit,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from assaylake.llm.documents import doc_key, bind_once, inclusive_range
from assaylake.llm.suffix_array import permuted_lcp, suffix_array
from assaylake.llm.tasks import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    rebatch,
    run_starts,
    ship_library,
)
from assaylake.operators.frames import lookup_join
from assaylake.session import stage

_SEGMENT_KEY_COLUMNS = ("anchor", "digest")
_POSITION_COLUMNS = ("start", "size", "n_starts", "mid_word")
_SEGMENT_DTYPE = np.dtype(
    [(name, "u8") for name in _SEGMENT_KEY_COLUMNS]
    + [(name, "i4") for name in (*_POSITION_COLUMNS, "weight")]
)
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_MATCHES_DDL = f"anchor long, digest long, cut boolean, spans {_SPANS_TYPE}"
_MAX_BATCH_BYTES = 2**20
# In a shard's text, 0 is the end sentinel, 1 separates segments, and byte values are shifted up by 2.
_SEPARATOR, _FIRST_BYTE = 1, 2


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    passage_words: int | None = None,
    shard_bytes: int = 2**19,
    max_anchor_segments: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Duplicates are detected on the
    original input and all occurrences are removed, including overlapping ones and those within one document. Each
    output row has `doc_id`, `n_bytes`, the merged removed `spans` (`start` inclusive, `stop` exclusive), and the `kept`
    bytes, which are binary because a span boundary may fall inside a multi-byte character.

    Setting `passage_words` adds a `repeats` column and leaves the others unchanged. It holds the merged byte spans that
    are either removed or part of an exactly duplicated passage of that many whole words, split on ASCII whitespace.

    Null text is treated as empty. Each row is a separate document regardless of id, so duplicate rows match each other.
    Other columns are ignored. `shard_bytes` and `max_anchor_segments` bound task memory without affecting the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    ship_library(docs.sparkSession)
    texts = docs.select(
        doc_key(), coalesce("text", lit("")).cast("binary").alias("bytes")
    )
    key_type = texts.schema["doc"].dataType.simpleString()
    segment_schema = f"doc {key_type}, anchor long, digest long, start int, size int, n_starts int, mid_word int, weight int"
    segments = stage(
        texts.mapInArrow(
            lambda batches: _segment_batches(batches, min_bytes, passage_words),
            segment_schema,
        )
    )

    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 1")
    )
    occurrences = stage(
        lookup_join(
            segments.drop("weight"),
            repeated_anchors.select("anchor"),
            "anchor",
            how="left_semi",
        )
    )
    first_occurrence = F.min(struct("doc", *_POSITION_COLUMNS)).alias("example")
    distinct_segments = occurrences.groupBy(*_SEGMENT_KEY_COLUMNS).agg(
        count("*").alias("copies"), first_occurrence
    )
    distinct_segments = stage(
        distinct_segments.select(*_SEGMENT_KEY_COLUMNS, "copies", "example.*")
    )
    all_duplicated = every((col("copies") > 1) & (col("size") >= min_bytes))
    strategy = (
        when(all_duplicated, "copied")
        .when(count("*") > max_anchor_segments, "crowded")
        .otherwise("sharded")
    )
    candidates = stage(
        lookup_join(
            distinct_segments,
            distinct_segments.groupBy("anchor").agg(strategy.alias("way")),
            "anchor",
        )
    )
    duplicated, skewed, sharded = (
        candidates.filter(col("way") == name)
        for name in ("copied", "crowded", "sharded")
    )

    # Shuffle the corpus once, and reuse it for both fetching segments and removing spans.
    texts = texts.repartition("doc")
    shards = (
        _fetch_segment_bytes(texts, sharded)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    matches = shards.mapInArrow(
        lambda batches: _search_batches(batches, min_bytes, passage_words, shard_bytes),
        _MATCHES_DDL,
    )
    full_span = array(struct(lit(0).alias("start"), col("size").alias("stop"))).alias(
        "spans"
    )
    unsharded_matches = duplicated.select(*_SEGMENT_KEY_COLUMNS, full_span).unionByName(
        _aggregate_duplicate_strings(texts, skewed, min_bytes)
    )
    matches = matches.unionByName(unsharded_matches.withColumn("cut", lit(True)))
    if passage_words:
        passage_matches = _aggregate_duplicate_passages(
            texts, skewed, min_bytes, passage_words
        )
        matches = matches.unionByName(passage_matches.withColumn("cut", lit(False)))

    doc_matches = lookup_join(
        occurrences.withColumnRenamed("start", "origin"),
        matches,
        *_SEGMENT_KEY_COLUMNS,
        how="inner",
    )
    span = struct(
        *((col("origin") + col(bound)).alias(bound) for bound in ("start", "stop"))
    )
    removed_spans, passage_spans = (
        collect_set(when(condition, span)) for condition in (col("cut"), ~col("cut"))
    )
    spans = doc_matches.select("doc", "origin", "cut", inline("spans"))
    spans = spans.groupBy("doc").agg(
        removed_spans.alias("spans"), passage_spans.alias("passages")
    )
    texts_with_spans = texts.join(spans, "doc", "left").select(
        col("doc.id").alias("doc_id"), "bytes", "spans", "passages"
    )
    id_type = texts_with_spans.schema["doc_id"].dataType.simpleString()
    output_schema = f"doc_id {id_type}, n_bytes long, spans {_SPANS_TYPE}, kept binary, repeats {_SPANS_TYPE}"
    deduplicated = texts_with_spans.mapInArrow(_remove_spans, output_schema)
    return deduplicated if passage_words else deduplicated.drop("repeats")


def _hash_windows(block: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` bytes by combining the hashes of windows that double in size."""
    hashes, current_width = block.astype(np.uint64), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = _mix_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    return mixed


def _range_minima(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return the minimum of `values[i : i + widths[i]]` for each i, using two overlapping power-of-two windows."""
    minima = np.empty(len(widths), values.dtype)
    min_width = int(widths.min())
    max_width = int(widths.max())
    current_width = 1
    while current_width <= max_width:
        if 2 * current_width > min_width:
            indices = np.flatnonzero(
                (widths >= current_width) & (widths < 2 * current_width)
            )
            minima[indices] = np.minimum(
                values[indices], values[indices + widths[indices] - current_width]
            )
        values = np.minimum(values[:-current_width], values[current_width:])
        current_width *= 2
    return minima


def _words(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each word."""
    in_word = np.zeros(len(block) + 2, bool)
    in_word[1:-1] = (block != 0x20) & ((block < 0x09) | (block > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def _prefix_lengths(
    block: np.ndarray, min_bytes: int, passage_words: int | None
) -> np.ndarray:
    """Return, per offset, the shortest prefix length that reaches `min_bytes` or overlaps `passage_words` words.

    Trailing offsets without enough remaining text are omitted.
    """
    lengths = np.full(len(block), min_bytes)
    n_starts = max(len(block) - min_bytes + 1, 0)
    if passage_words:
        starts, stops = _words(block)
        last_word_starts = starts[passage_words - 1 :]
        prefix_ends = np.repeat(
            last_word_starts + 1, np.diff(stops[: len(last_word_starts)], prepend=0)
        )
        lengths[: len(prefix_ends)] = (prefix_ends - np.arange(len(prefix_ends))).clip(
            1, min_bytes
        )
        n_starts = max(n_starts, len(prefix_ends))
    return lengths[:n_starts]


def _segment_text(
    text: bytes, min_bytes: int, passage_words: int | None
) -> Iterator[tuple[int, ...]]:
    """Yield a text's segments as `_SEGMENT_DTYPE` tuples, with weight 2 if substrings may repeat within the segment.

    The number of start offsets per segment is capped so that every prefix contains the last n-gram of the first prefix.
    If any two substrings in the segment are equal, that n-gram must therefore repeat.
    """
    ngram_size = max(min_bytes // 4, 1)
    if passage_words:
        # Even a passage of one-letter words needs several candidate n-grams, or adjacent substrings won't share anchors.
        ngram_size = min(ngram_size, passage_words * 3 // 2)
    for block_start in range(0, len(text), _MAX_BATCH_BYTES):
        block = np.frombuffer(text, np.uint8)[
            block_start : block_start + _MAX_BATCH_BYTES + min_bytes - 1
        ]
        ngram_counts = _prefix_lengths(block, min_bytes, passage_words)[
            :_MAX_BATCH_BYTES
        ] - (ngram_size - 1)
        if not len(ngram_counts):
            continue
        anchors = _range_minima(_hash_windows(block, ngram_size), ngram_counts)
        run_offsets = run_starts(anchors)
        starts = (run_offsets + block_start).tolist()
        for anchor, start, stop in zip(
            anchors[run_offsets].tolist(),
            starts,
            [*starts[1:], block_start + len(anchors)],
        ):
            while start < stop:
                n_ngrams = ngram_counts.item(start - block_start)
                n_starts = min(n_ngrams, stop - start)
                segment = text[start : start + n_starts + min_bytes - 1]
                mid_word = start > 0 and not text[start - 1 : start].isspace()
                digest = xxh3_64_intdigest(segment, 2 * n_starts + mid_word)
                weight = (
                    1
                    if segment.find(
                        segment[n_ngrams - 1 : n_ngrams - 1 + ngram_size], n_ngrams
                    )
                    < 0
                    else 2
                )
                yield anchor, digest, start, len(segment), n_starts, mid_word, weight
                start += n_starts


def _segment_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int, passage_words: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "bytes", _MAX_BATCH_BYTES):
        texts = batch["bytes"].to_pylist()
        segments_per_doc = [
            np.fromiter(_segment_text(text, min_bytes, passage_words), _SEGMENT_DTYPE)
            for text in texts
        ]
        rows = np.concatenate(segments_per_doc)
        columns = {
            name: (
                rows[name].view(np.int64)
                if name in _SEGMENT_KEY_COLUMNS
                else rows[name]
            )
            for name in rows.dtype.names
        }
        doc_indices = np.repeat(
            np.arange(len(batch)), [len(segments) for segments in segments_per_doc]
        )
        yield pa.record_batch({"doc": batch["doc"].take(doc_indices), **columns})


def _fetch_segment_bytes(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Join segments to their source documents and extract the `bytes` of each."""

    def add_bytes(text: Column, segment: Column) -> Column:
        return segment.withField(
            "bytes", substring(text, segment["start"] + 1, segment["size"])
        )

    segments_per_doc = segments.groupBy("doc").agg(
        collect_list(struct(*_SEGMENT_KEY_COLUMNS, "copies", *_POSITION_COLUMNS)).alias(
            "wanted"
        )
    )
    segments_with_bytes = bind_once(
        col("bytes"),
        lambda text: transform("wanted", lambda segment: add_bytes(text, segment)),
    )
    return (
        texts.join(segments_per_doc, "doc")
        .select(inline(segments_with_bytes))
        .drop("start", "size")
    )


def _search_batches(
    batches: Iterable[pa.RecordBatch],
    min_bytes: int,
    passage_words: int | None,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches, shard_bytes):
        yield _search_shard(shard, min_bytes)
        if passage_words:
            yield _find_duplicate_passages(shard, min_bytes, passage_words)


def _shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[dict]]:
    """Pack segments sorted by anchor into shards of about `shard_bytes`, never splitting an anchor across shards."""
    rows = (row for batch in batches for row in batch.to_pylist())
    shard, size = [], 0
    for _, segments in groupby(rows, itemgetter("anchor")):
        for segment in segments:
            shard.append(segment)
            size += len(segment["bytes"])
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _search_shard(shard: list[dict], min_bytes: int) -> pa.RecordBatch:
    """Return the spans covered by duplicate substrings in each segment of a shard.

    A substring is a duplicate if it matches an adjacent suffix array entry or its segment has multiple copies.
    """
    sizes = np.array([len(segment["bytes"]) + 1 for segment in shard])
    offsets = lengths_to_offsets(sizes)
    text = np.frombuffer(
        b"".join(segment["bytes"] + b" " for segment in shard), np.uint8
    ) + np.uint16(_FIRST_BYTE)
    text[offsets[1:] - 1] = _SEPARATOR
    text[-1] = 0

    suffixes = suffix_array(text)
    predecessors, lcp = permuted_lcp(text, suffixes)
    match_starts = np.flatnonzero(lcp >= min_bytes)
    is_duplicate = np.repeat([segment["copies"] > 1 for segment in shard], sizes)
    is_duplicate[match_starts] = is_duplicate[predecessors[match_starts]] = True
    is_duplicate &= np.arange(len(text)) + min_bytes < np.repeat(offsets[1:], sizes)

    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(offsets, starts, side="right") - 1
    return _build_match_batch(
        shard,
        segment_indices,
        starts - offsets[segment_indices],
        stops - offsets[segment_indices] + min_bytes - 1,
        cut=True,
    )


def _extract_passages(
    segments: list[dict], min_bytes: int, n_words: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Extract passages shorter than `min_bytes` that begin within a segment's first `n_starts` bytes.

    Return each passage's segment index, offset within that segment, and bytes.
    """
    text = b" ".join(segment["bytes"] for segment in segments)
    offsets = lengths_to_offsets([len(segment["bytes"]) + 1 for segment in segments])
    lower_bounds, upper_bounds = (
        offsets[:-1] + [segment[name] for segment in segments]
        for name in ("mid_word", "n_starts")
    )
    starts, stops = _words(np.frombuffer(text, np.uint8))
    stops = stops[n_words - 1 :]
    starts = starts[: len(stops)]
    segment_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_valid = (starts >= lower_bounds[segment_indices]) & (
        starts < upper_bounds[segment_indices]
    )
    is_valid &= stops < np.minimum(starts + min_bytes, offsets[segment_indices + 1])
    passages = [
        text[start:stop]
        for start, stop in zip(starts[is_valid].tolist(), stops[is_valid].tolist())
    ]
    return (
        segment_indices[is_valid],
        (starts - offsets[segment_indices])[is_valid],
        passages,
    )


def _find_duplicate_passages(
    shard: list[dict], min_bytes: int, n_words: int
) -> pa.RecordBatch:
    """Return the spans covered by duplicate passages in each segment of a shard."""
    segment_indices, starts, passages = _extract_passages(shard, min_bytes, n_words)
    stops = starts + np.fromiter(map(len, passages), np.int64)
    passage_counts = Counter(passages)
    is_duplicate = np.array([segment["copies"] > 1 for segment in shard])[
        segment_indices
    ]
    is_duplicate |= np.array(
        [passage_counts[passage] > 1 for passage in passages], bool
    )
    segment_indices = segment_indices[is_duplicate]
    starts = starts[is_duplicate]
    stops = stops[is_duplicate]
    is_boundary = np.ones(len(segment_indices) + 1, bool)
    is_boundary[1:-1] = (segment_indices[1:] != segment_indices[:-1]) | (
        starts[1:] > stops[:-1]
    )
    return _build_match_batch(
        shard,
        segment_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        stops[is_boundary[1:]],
        cut=False,
    )


def _build_match_batch(
    shard: list[dict],
    segment_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    *,
    cut: bool,
) -> pa.RecordBatch:
    group_starts = run_starts(segment_indices)
    keys = {
        name: pa.array(
            [shard[index][name] for index in segment_indices[group_starts]], pa.int64()
        )
        for name in _SEGMENT_KEY_COLUMNS
    }
    spans = _build_span_lists(
        np.append(group_starts, len(segment_indices)), starts, stops
    )
    return pa.record_batch(
        {**keys, "cut": np.full(len(group_starts), cut), "spans": spans}
    )


def _aggregate_duplicate_strings(
    texts: DataFrame, segments: DataFrame, min_bytes: int
) -> DataFrame:
    """Find the same spans as `_search_shard`, using an aggregation that is unaffected by anchor skew.

    A unique substring keeps its position through the aggregation, so the counts need no join back to individual
    substrings: every position in a segment that is not unique is a duplicate.
    """
    starts = _fetch_segment_bytes(texts, segments).select(
        "*", explode(inclusive_range(0, length("bytes") - min_bytes)).alias("start")
    )
    by_substring = starts.groupBy(
        "anchor", xxhash64(substring("bytes", col("start") + 1, lit(min_bytes)))
    )
    substring_counts = by_substring.agg(
        F.sum("copies").alias("places"),
        *(F.min(name).alias(name) for name in ("digest", "start")),
    )
    unique_starts = (
        substring_counts.filter("places = 1")
        .groupBy(*_SEGMENT_KEY_COLUMNS)
        .agg(collect_list("start").alias("unique"))
    )
    duplicate_starts = array_except(
        inclusive_range(0, col("size") - min_bytes), coalesce("unique", array())
    )

    def build_spans(sorted_starts: Column) -> Column:
        first_starts = F.filter(
            sorted_starts,
            lambda start, index: ~get(sorted_starts, index - 1).eqNullSafe(start - 1),
        )
        last_starts = F.filter(
            sorted_starts,
            lambda start, index: ~get(sorted_starts, index + 1).eqNullSafe(start + 1),
        )
        stops = transform(last_starts, lambda start: start + min_bytes)
        return zip_with(
            first_starts,
            stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    return segments.join(unique_starts, list(_SEGMENT_KEY_COLUMNS), "left").select(
        *_SEGMENT_KEY_COLUMNS, bind_once(duplicate_starts, build_spans).alias("spans")
    )


def _aggregate_duplicate_passages(
    texts: DataFrame, segments: DataFrame, min_bytes: int, n_words: int
) -> DataFrame:
    """Find duplicate passages in `segments`, using the same kind of aggregation as `_aggregate_duplicate_strings`."""

    def hash_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "bytes", _MAX_BATCH_BYTES):
            segment_indices, starts, passages = _extract_passages(
                batch.to_pylist(), min_bytes, n_words
            )
            starts = starts.astype(np.int32)
            stops = starts + np.fromiter(map(len, passages), np.int32)
            hashes = np.fromiter(map(xxh3_64_intdigest, passages), np.uint64).view(
                np.int64
            )
            columns = {
                name: batch[name].take(segment_indices)
                for name in (*_SEGMENT_KEY_COLUMNS, "copies")
            }
            yield pa.record_batch(
                {**columns, "start": starts, "stop": stops, "hash": hashes}
            )

    schema = "anchor long, digest long, copies long, start int, stop int, hash long"
    passage_hashes = (
        _fetch_segment_bytes(texts, segments)
        .repartition(*_SEGMENT_KEY_COLUMNS)
        .mapInArrow(hash_passages, schema)
    )
    position_aggs = (F.min(name).alias(name) for name in ("digest", "start"))
    unique_passages = (
        passage_hashes.groupBy("anchor", "hash")
        .agg(F.sum("copies").alias("places"), *position_aggs)
        .filter("places = 1")
    )
    duplicate_passages = passage_hashes.join(
        unique_passages, [*_SEGMENT_KEY_COLUMNS, "start"], "left_anti"
    )
    return duplicate_passages.groupBy(*_SEGMENT_KEY_COLUMNS).agg(
        collect_list(struct("start", "stop")).alias("spans")
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "bytes", _MAX_BATCH_BYTES):
        texts = batch["bytes"].to_pylist()
        removed_spans, passage_spans = (
            [spans or [] for spans in batch[name].to_pylist()]
            for name in ("spans", "passages")
        )
        removed_bounds = [_merge_spans(spans) for spans in removed_spans]
        retained_bounds = (
            [0, *bounds, len(text)] for text, bounds in zip(texts, removed_bounds)
        )
        retained_bytes = [
            b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
            for text, bounds in zip(texts, retained_bounds)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": _boundaries_to_spans(removed_bounds),
            "kept": pa.array(retained_bytes, pa.binary()),
            "repeats": _boundaries_to_spans(
                [
                    _merge_spans(spans + passages)
                    for spans, passages in zip(removed_spans, passage_spans)
                ]
            ),
        }
        yield pa.record_batch(columns)


def _merge_spans(spans: Iterable[dict[str, int]]) -> list[int]:
    """Merge overlapping or adjacent spans into a flat list of alternating start and stop offsets."""
    boundaries: list[int] = []
    for start, stop in sorted(map(itemgetter("start", "stop"), spans)):
        if boundaries and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], stop)
        else:
            boundaries += start, stop
    return boundaries


def _boundaries_to_spans(boundaries_per_doc: list[list[int]]) -> pa.ListArray:
    flattened = np.array(
        [boundary for boundaries in boundaries_per_doc for boundary in boundaries],
        np.int64,
    )
    return _build_span_lists(
        lengths_to_offsets([len(boundaries) // 2 for boundaries in boundaries_per_doc]),
        flattened[::2],
        flattened[1::2],
    )


def _build_span_lists(
    offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(offsets, spans)
