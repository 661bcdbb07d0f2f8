"""Document-level counts and ratios for text quality filtering, computed with DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from assaylake.functions.columns import alias_columns, safe_divide
from assaylake.llm.documents import bind_once, shingles, unpack_row

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters typical of tables, markup and decoration.
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "mean_word_length",
    "words_per_line",
    "symbols_per_word",
    "dup_line_share",
    "repeat_word_share",
    "stutter_share",
    "upper_case_share",
    "non_letter_share",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS` and `RATIO_COLUMNS` to `docs`. Each row is processed independently, with no shuffle.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by any word 8-gram that repeats within the text. `stutter_share` is the fraction
    of words equal to the previous word. All statistics are 0 for null or empty text, as is any ratio with a zero
    denominator.
    """
    text = coalesce("text", lit(""))
    tokenized_df = docs.select(
        struct("*").alias("row"),
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bind_once(
            shingles(col("words"), REPEAT_WINDOW), _count_words_in_repeats
        ),
        "n_lines": size("lines"),
        "n_stutters": size(
            F.filter("words", lambda word, index: word == get("words", index - 1))
        ),
        "n_upper_case": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\s\p{M}]")),
    }
    counts_df = tokenized_df.select(
        "row",
        *alias_columns({name: count.cast("long") for name, count in counts.items()}),
    )
    ratio_operands = {
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "stutter_share": ("n_stutters", "n_words"),
        "upper_case_share": ("n_upper_case", "word_chars"),
        "non_letter_share": ("n_non_letters", "word_chars"),
    }
    ratios = {
        name: zeroifnull(safe_divide(numerator, denominator))
        for name, (numerator, denominator) in ratio_operands.items()
    }
    return unpack_row(counts_df.withColumns(ratios), *COUNT_COLUMNS, *RATIO_COLUMNS)


def fails_base_rules(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Flag `text_statistics` rows that are too short or too repetitive to keep, regardless of any learned filter."""
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent. Most texts have none, so a hash-based check runs first to skip the sort.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, index - 1)["window"],
                get(sorted_entries, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        bind_once(
            bind_once(sort_array(entries), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)
