"""Batch text encoding with the `tokenizers` library, caching token ids per word where possible."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from assaylake.llm.tasks import (
    byte_lengths,
    split_bytes,
    concat_bytes,
    lengths_to_offsets,
    split_words,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_TEXT = 100
# Delimits words that are encoded in one call; chosen because it rarely appears in real text.
_SEPARATOR = "\x01"
# Matches punctuation after a Latin letter. Splitting there greatly reduces the number of distinct words.
_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,:;!?])"
_PROBE_TEXT = " It's  one,\n\nTWO?!\tthree... 4.5 a.m: b;c \x01 é. "


class Encoder:
    """Tokenizer wrapper that encodes and caches individual words when the tokenizer allows it.

    This requires a tokenizer that drops whitespace and splits on punctuation, which is checked with a probe text. Other
    tokenizers fall back to encoding whole texts. Token ids are stored as `TOKEN_ID_DTYPE` bytes.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._divider = concat_bytes(self._each([_SEPARATOR])).view(TOKEN_ID_DTYPE)
        self._by_word = len(self._divider) == 1 and self._word_by_word(
            pa.array([_PROBE_TEXT])
        ) == self._each([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts produce no tokens."""
        encoded = (
            self._word_by_word(texts)
            if self._by_word
            else self._each(texts.fill_null("").to_pylist())
        )
        return (
            concat_bytes(encoded).view(TOKEN_ID_DTYPE),
            byte_lengths(encoded) // TOKEN_ID_DTYPE.itemsize,
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        def split_and_encode(words: pa.Array) -> pa.Array:
            return _encode_by_distinct_words(
                pc.replace_substring_regex(
                    words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
                ),
                self._recall,
            )

        return _encode_by_distinct_words(texts, split_and_encode)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for `words` from the cache, encoding and caching any misses.

        The lookup builds its hash table on `words` rather than on the cached words, because the much smaller table
        fits in the CPU cache.
        """
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words, self._ids = (
                self._words[: _WORD_CACHE_SIZE // 2],
                self._ids[: _WORD_CACHE_SIZE // 2],
            )
        words = words.cast(pa.large_string())
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()

        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays([self._ids, self._together(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _together(self, uncached_words: pa.Array) -> pa.Array:
        """Encode words in delimited batches for speed, falling back to one at a time if any contains the separator."""
        words = uncached_words.to_numpy(zero_copy_only=False).tolist()
        texts = [
            f" {_SEPARATOR} ".join([*group, ""])
            for group in batched(words, _WORDS_PER_TEXT)
        ]
        ids = concat_bytes(self._each(texts)).view(TOKEN_ID_DTYPE)
        separator_indices = np.flatnonzero(ids == self._divider)
        if len(separator_indices) != len(words):
            return self._each(words)
        return split_bytes(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(separator_indices)))
            * TOKEN_ID_DTYPE.itemsize,
        )

    def _each(self, texts: list[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.large_binary(),
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


def _encode_by_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the encoded bytes of each text's words."""
    words, word_indices, text_indices = split_words(texts)
    encoded_words = encode(words).take(word_indices)
    offsets = lengths_to_offsets(byte_lengths(encoded_words))[
        np.searchsorted(text_indices, np.arange(len(texts) + 1))
    ]
    return split_bytes(concat_bytes(encoded_words), offsets)
