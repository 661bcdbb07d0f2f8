"""Re-Pair grammar compression (Larsson and Moffat, 1999) of one shard of token ids, with random access."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from assaylake.llm.tasks import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)


@dataclass(frozen=True)
class Grammar:
    """A compressed shard. Terminals map to ids in `alphabet`; nonterminals, numbered after them, to pairs in `rules`.

    `lengths` holds the expanded length of each rule, and `sequence` is the shard's compressed symbol sequence.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_count: int = 4, min_gain: float = 0.02) -> Grammar:
        """Build a grammar by repeatedly replacing pairs that occur at least `min_count` times.

        Stops when a pass shrinks the sequence by a fraction below `min_gain`. Each pass replaces every pair that is
        more frequent than both pairs it overlaps, since most-frequent-first order would also replace it before either
        of them. Storing a rule costs as much as four symbols.
        """
        is_used = np.bincount(ids) > 0
        sequence = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
        lengths = np.ones(is_used.sum(), np.int64)
        rules = [np.empty((0, 2), np.int64)]
        while len(sequence) > 1:
            positions, rule_indices, pairs = _find_replaceable_pairs(
                sequence, len(lengths), min_count
            )
            gain = len(positions) / len(sequence)
            sequence[positions] = len(lengths) + rule_indices
            sequence = np.delete(sequence, positions + 1)
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            if not len(positions) or gain < min_gain:
                break
        return cls(
            np.flatnonzero(is_used),
            np.concatenate(rules),
            lengths[is_used.sum() :],
            sequence,
        )

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in `[start, stop)`, using expanded lengths to skip symbols outside the range."""
        start = max(start, 0)
        stop = len(self) if stop is None else min(stop, len(self))
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = (
            np.searchsorted(self._offsets, [start, stop - 1], side="right") - 1
        )
        symbols = self.sequence[first : last + 1]

        # Expand each distinct symbol once, then copy the expansion to every occurrence.
        distinct = np.flatnonzero(np.bincount(symbols))
        expansion_offsets = np.zeros(len(self._sizes), np.int64)
        expansion_offsets[distinct] = lengths_to_offsets(self._sizes[distinct])[:-1]
        ids = self._spell(distinct)[
            concat_ranges(expansion_offsets[symbols], self._sizes[symbols])
        ]
        return ids[start - self._offsets[first] : stop - self._offsets[first]]

    def _spell(self, symbols: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(self._sizes[symbols])
        ids = np.empty(offsets[-1], np.uint32)
        positions = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            ids[positions[is_terminal]] = self.alphabet[symbols[is_terminal]]
            left, right = self.rules[
                symbols[~is_terminal] - len(self.alphabet)
            ].T.astype(np.int64)
            positions = positions[~is_terminal]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self._sizes[left]])
        return ids

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._sizes[self.sequence])


def _find_replaceable_pairs(
    sequence: np.ndarray, n_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping pairs to replace, the rule index for each, and the new rules.

    Overlaps are resolved using approximate counts per hash bucket. The remaining candidates are then counted exactly.
    """
    keys = sequence[:-1].astype(np.int64) * n_symbols + sequence[1:]
    bucket_bits = len(keys).bit_length()
    buckets = (
        keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - bucket_bits)
    ).view(np.int64)
    padded_priority = np.concatenate(
        ([0], np.bincount(buckets)[buckets] << bucket_bits | buckets, [0])
    )

    # In a run of identical symbols a pair overlaps itself, so skip every second occurrence.
    repeats = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    run_offsets = run_starts(repeats - np.arange(len(repeats)))
    index_in_run = np.arange(len(repeats)) - np.repeat(
        run_offsets, np.diff(run_offsets, append=len(repeats))
    )
    padded_priority[repeats[index_in_run % 2 == 0] + 1] = 0

    priority = padded_priority[1:-1]
    positions = np.flatnonzero(
        (priority >= min_count << bucket_bits)
        & (priority > padded_priority[:-2])
        & (priority > padded_priority[2:])
    )
    candidates = pa.array(keys[positions]).dictionary_encode()
    key_indices = candidates.indices.to_numpy()
    distinct_keys = candidates.dictionary.to_numpy()
    is_frequent = np.bincount(key_indices) >= min_count
    should_replace = is_frequent[key_indices]
    pairs = np.stack(np.divmod(distinct_keys[is_frequent], n_symbols), axis=1)
    return (
        positions[should_replace],
        (np.cumsum(is_frequent) - 1)[key_indices[should_replace]],
        pairs,
    )
