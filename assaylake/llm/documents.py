"""Document join keys and column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from assaylake.operators.frames import lookup_join


def doc_key() -> Column:
    """Build the `doc` join key, a struct of the document's `id` and a `digest` of its text.

    Unlike the id alone, this key is null-safe in joins and distinguishes different texts with the same id. Keys sort
    by id, nulls first. Rows with the same id and text share a key.
    """
    # Stored keys are read back with nullable fields. A nullability mismatch would add a cast and a shuffle to joins.
    doc_id = when(isnotnull("doc_id"), col("doc_id"))
    digest = when(isnotnull("text"), xxhash64("text"))
    return struct(doc_id.alias("id"), digest.alias("digest")).alias("doc")


def join_doc_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join `results_df` onto `docs_df` by the `doc` key. Unmatched documents get null result columns."""
    packed_df = docs_df.select(doc_key(), struct("*").alias("row"))
    return unpack_row(
        lookup_join(packed_df, results_df, "doc"),
        *(name for name in results_df.columns if name != "doc"),
    )


def with_struct_fields(docs_df: DataFrame, result: Column) -> DataFrame:
    """Add a column for each field of the `result` struct, evaluating it once per row."""
    packed_df = docs_df.select(struct("*").alias("row"), result.alias("result")).select(
        "row", "result.*"
    )
    return unpack_row(packed_df, *packed_df.columns[1:])


def unpack_row(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the input columns, nested in the `row` struct to avoid name collisions, followed by `result_cols`."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element when used inside an array function."""
    return transform(array(value), lambda bound: func(bound))[0]


def inclusive_range(start: Column | int, end: Column, step: Column | int = 1) -> Column:
    """Return the integers from `start` to `end` inclusive, or an empty array if `end` is null or less than `start`."""
    start = lit(start)
    return when(end >= start, sequence(start, end, lit(step))).otherwise(
        array().cast("array<int>")
    )


def shingles(words: Column, length: int) -> Column:
    """Return all n-grams of `length` words as space-separated strings."""
    return bind_once(
        words,
        lambda bound: transform(
            inclusive_range(1, size(bound) - length + 1),
            lambda start: array_join(F.slice(bound, start, length), " "),
        ),
    )


def normalized_words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, discarding whitespace and punctuation."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
