"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009) and permuted longest common prefix (PLCP) arrays
(Kärkkäinen, Manzini and Puglisi, 2009), computed for one shard within a single task.

A text is an array of non-negative integers terminated by a unique 0 sentinel.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from assaylake.llm.tasks import lengths_to_offsets, concat_ranges, run_starts

# At or above this many suffixes per symbol, vectorizing over each bucket with NumPy is faster than a per-suffix loop.
_BUCKET_SIZE_THRESHOLD = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, in linear time."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms)

    initial_order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    ranks = _rank_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms) - 1)[sorted_lms]
    )
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[suffix_array(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text position, the preceding suffix in sorted order and the length of their common prefix.

    When both suffixes are preceded by the same symbol, the length is one less than at the previous position. Only the
    remaining (irreducible) positions are compared directly.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    previous_symbols = np.roll(text, 1)
    starts = np.flatnonzero(previous_symbols != previous_symbols[predecessors])
    positions = starts
    predecessor_positions = predecessors[starts]
    match_ends = np.arange(len(text))
    while len(starts):
        matching = np.flatnonzero(text[positions] == text[predecessor_positions])
        starts = starts[matching]
        positions = positions[matching] + 1
        predecessor_positions = predecessor_positions[matching] + 1
        match_ends[starts] = positions
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols has the type of its last position."""
    starts = run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive leftmost S-type (LMS) positions, given their sorted `order`."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[same_length]
    mismatches = (
        text[concat_ranges(starts[same_length], sizes)]
        != text[concat_ranges(starts[same_length + 1], sizes)]
    )
    is_new_rank = np.ones(len(order) - 1, bool)
    is_new_rank[same_length] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(sizes)[:-1]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(is_new_rank)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes left to right from the sorted LMS `seeds`, then S-type suffixes right to left."""
    sizes = np.bincount(text)
    # For position i, the bucket of suffix i - 1 in the L-type (larger) or S-type (smaller) pass; 0 in the other pass.
    larger_bucket = np.roll(text * ~is_s_type, 1)
    smaller_bucket = np.roll(text * is_s_type, 1)
    induce = (
        _induce_by_bucket
        if len(text) >= _BUCKET_SIZE_THRESHOLD * len(sizes)
        else _induce_by_suffix
    )
    return induce(
        sizes,
        seeds,
        np.bincount(text[seeds], minlength=len(sizes)),
        larger_bucket,
        smaller_bucket,
    )


def _induce_by_suffix(
    sizes: np.ndarray,
    seeds: np.ndarray,
    seed_counts: np.ndarray,
    larger_bucket: np.ndarray,
    smaller_bucket: np.ndarray,
) -> np.ndarray:
    bucket_offsets = lengths_to_offsets(sizes)
    initial_order = np.zeros(bucket_offsets[-1], np.int64)
    initial_order[concat_ranges(bucket_offsets[1:] - seed_counts, seed_counts)] = seeds
    order = initial_order.tolist()

    def sweep(
        suffixes: Iterable[int], buckets: memoryview, next_slot: list[int], step: int
    ) -> None:
        for suffix in suffixes:
            if bucket := buckets[suffix]:
                order[next_slot[bucket]] = suffix - 1
                next_slot[bucket] += step

    sweep(order, memoryview(larger_bucket), bucket_offsets[:-1].tolist(), 1)
    sweep(
        reversed(order),
        memoryview(smaller_bucket),
        (bucket_offsets[1:] - 1).tolist(),
        -1,
    )
    return np.fromiter(order, np.int64, len(order))


def _induce_by_bucket(
    sizes: np.ndarray,
    seeds: np.ndarray,
    seed_counts: np.ndarray,
    larger_bucket: np.ndarray,
    smaller_bucket: np.ndarray,
) -> np.ndarray:
    symbols = np.flatnonzero(sizes).tolist()
    seed_offsets = lengths_to_offsets(seed_counts)
    l_suffixes = _sweep_buckets(
        {
            symbol: seeds[seed_offsets[symbol] : seed_offsets[symbol + 1]]
            for symbol in symbols
        },
        larger_bucket,
    )
    s_suffixes = _sweep_buckets(
        {symbol: l_suffixes[symbol][::-1] for symbol in reversed(symbols)},
        smaller_bucket,
    )
    parts = (
        part
        for symbol in symbols
        for part in (l_suffixes[symbol], s_suffixes[symbol][::-1])
    )
    return np.concatenate([seeds[:1], *parts])


def _sweep_buckets(
    seeds: dict[int, np.ndarray], buckets: np.ndarray
) -> dict[int, np.ndarray]:
    """Scan buckets in the key order of `seeds` and return each bucket's induced suffixes in scan order.

    Within a bucket, induced suffixes are processed before the seeds.
    """
    induced: dict[int, list[np.ndarray]] = {
        symbol: [np.empty(0, np.int64)] for symbol in seeds
    }

    def induce_from(suffixes: np.ndarray) -> None:
        suffixes = suffixes[np.flatnonzero(buckets[suffixes])]
        targets = buckets[suffixes]
        order = np.argsort(targets, kind="stable")
        preceding = suffixes[order] - 1
        targets = targets[order]
        starts = run_starts(targets).tolist()
        for target, start, stop in zip(
            targets[starts].tolist(), starts, [*starts[1:], len(targets)]
        ):
            induced[target].append(preceding[start:stop])

    for symbol, bucket_seeds in seeds.items():
        n_processed = 1
        while pending := induced[symbol][n_processed:]:
            n_processed += len(pending)
            induce_from(np.concatenate(pending))
        induce_from(bucket_seeds)
    return {symbol: np.concatenate(parts) for symbol, parts in induced.items()}
