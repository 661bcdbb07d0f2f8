"""Bloom filters for pre-filtering a large table by a batch's keys before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from assaylake.functions.columns import quoted
from assaylake.session import materialize

# Maximum filter size in 64-bit words. With five million keys, the false positive rate is about 1 in 120.
BLOOM_FILTER_WORDS = 2**20

_BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return all rows of `df` whose keys are in `batch_df`, plus some false positives.

    Uses a broadcast Bloom filter that stores all bits for a key in one word. The filter has at most `num_words` rows
    regardless of batch size; a larger batch only raises the false positive rate.
    """
    return split_by_batch(df, batch_df, keys, num_words)[1]


def split_by_batch(
    df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys are definitely not in `batch_df` and rows that pass the Bloom filter."""
    # Cast the keys first, since equal values of different types hash differently.
    batch_key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    return _split_by_bloom_filter(
        df, xxhash64(*keys), batch_df.select(batch_key_hash.alias("_digest")), num_words
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], num_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Rows that are certainly alone with their keys, and the rest: all rows of repeated keys, and a few others.

    Null equals null. Only the keys' hashes are shuffled, and those that repeat make a filter like that of `sift`.
    """
    key_hash = xxhash64(*map(quoted, keys))
    duplicate_hashes_df = (
        df.groupBy(key_hash.alias("_digest")).count().filter(col("count") > 1)
    )
    return _split_by_bloom_filter(df, key_hash, duplicate_hashes_df, num_words)


def _split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes_df: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Test `key_hash` against a Bloom filter of `_digest` in `hashes_df`, returning (non-matches, possible matches).

    The filter is materialized eagerly. Spark would otherwise rebuild it for each output and for every action on it.
    """
    word_index = pmod("_digest", lit(num_words)).alias("_word")
    bloom_df = broadcast(
        materialize(
            hashes_df.groupBy(word_index).agg(
                bit_or(_bit_mask(col("_digest"))).alias("_bits")
            )
        )
    )
    mask = _bit_mask(key_hash)
    might_contain = (col("_word") == pmod(key_hash, lit(num_words))) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(bloom_df, might_contain, "left_anti"), df.join(
        bloom_df, might_contain, "left_semi"
    )


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftrightunsigned(key_hash, 58 - 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(_BITS_PER_KEY)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), map(_bit_at, positions))


def _bit_at(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place)
