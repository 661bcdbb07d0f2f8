"""Reproducible stratified sampling with a fixed sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    least,
    lit,
    ln,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from assaylake.session import materialize


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per stratum without replacement, adding `sample_no` and the stratum size `stratum_rows`.

    Each row gets an exponential random draw, and the rows with the smallest draws are selected. Draws are derived from
    a content hash, so they do not depend on row order or partitioning. Spark also applies the limit before the
    shuffle, so only each task's top rows reach a stratum's window.
    """
    distinct_df = materialize(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    )
    stratum_sizes_df = distinct_df.groupBy(*strata).agg(
        F.sum("_copies").alias("stratum_rows")
    )
    draws = _smallest_exponential_draws(col("_hash"), col("_copies"), size)
    sampled_df = (
        distinct_df.withColumn(
            "_hash", xxhash64(lit(seed), to_json(struct(*df.columns)))
        )
        .withColumn("_wait", explode(draws))
        .withColumn(
            "sample_no",
            row_number().over(
                Window.partitionBy(*strata).orderBy("_wait", *df.columns)
            ),
        )
        .filter(col("sample_no") <= size)
    )
    return sampled_df.select(*df.columns, "sample_no").join(
        stratum_sizes_df, list(strata)
    )


def _smallest_exponential_draws(
    row_hash: Column, num_copies: Column, count: int
) -> Column:
    """Return the `count` smallest of `num_copies` independent exponential draws, one per occurrence of a row.

    These order statistics are generated directly, since the gap before the k-th of n is exponentially distributed
    with rate n - k + 1 (Renyi, 1953).
    """

    def add_gap(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(row_hash, k), 11) + 1) / float(2**53)
        return acc - ln(uniform) / (num_copies - k + 1)

    ranks = sequence(lit(1), least(num_copies, lit(count)))
    return transform(
        ranks, lambda rank: aggregate(sequence(lit(1), rank), lit(0.0), add_gap)
    )
