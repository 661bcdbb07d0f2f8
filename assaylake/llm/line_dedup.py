"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum line hash in each window of `min_lines` lines is its fingerprint, so identical runs of that length always
select the same line. Shorter runs, down to one line, also count as windows if they have at least `min_words` words.
Only fingerprints that occur more than once are retained. Each is extended in both directions to the windows that
selected it, and a window that also occurs earlier is a duplicate. Overlapping duplicates are merged into maximal runs.

Each occurrence is compared only with the earliest occurrence of its window, never pairwise, so a footer that appears
in a third of all documents costs one row per document. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from assaylake.llm.documents import (
    join_doc_results,
    doc_key,
    bind_once,
    inclusive_range,
)
from assaylake.operators.frames import lookup_join
from assaylake.session import stage


def remove_repeated_lines(
    docs_df: DataFrame, min_lines: int = 3, min_words: int = 51
) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the earliest occurrence.

    A run qualifies if it has at least `min_lines` lines or at least `min_words` whitespace-separated words.
    Occurrences are ordered by `doc_id` (nulls first), text digest and line number. Lines are split on line feeds and
    compared by 64-bit hash. Blank lines are ignored when matching and are removed only from inside a run.
    Replaces `text`, and adds `removed_runs` (the 0-based `first` and `last` line of each run) and `n_removed_lines`.

    All rows are preserved: null text stays null, and fully duplicated text becomes empty. Rows with the same id and
    text are treated as one document and get the same result.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    annotated_df = join_doc_results(
        docs_df, find_repeated_runs(docs_df, min_lines, min_words)
    )
    runs = coalesce("removed_runs", array())
    removed_lines = flatten(
        transform(runs, lambda run: sequence(run["first"], run["last"]))
    )
    text = when(isnull("removed_runs"), col("text")).otherwise(
        _drop_lines(col("text"), removed_lines)
    )
    return annotated_df.withColumns(
        {
            "text": text,
            "removed_runs": runs,
            "n_removed_lines": F.size(removed_lines).cast("long"),
        }
    )


def find_repeated_runs(docs_df: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return `removed_runs` for each `doc` that contains duplicate runs."""
    fingerprints = bind_once(
        _hash_lines(col("text")), lambda lines: _winnow(lines, min_lines, min_words)
    )
    # Project the key first: in the same select as a generator, it would rehash the full text for every generated row.
    seeds_df = stage(
        docs_df.select(doc_key(), "text").select("doc", inline(fingerprints))
    )
    duplicate_fingerprints_df = (
        seeds_df.groupBy("fingerprint").count().filter("count > 1")
    )
    matches_df = lookup_join(
        seeds_df, duplicate_fingerprints_df, "fingerprint", how="left_semi"
    )

    windows_df = matches_df.select(
        "doc", explode(_extend_fingerprint(min_lines, min_words)).alias("lines")
    ).select(
        col("lines.hash").alias("hashes"),
        struct("doc", col("lines")[0]["number"].alias("first")).alias("place"),
        element_at("lines", -1)["number"].alias("last"),
    )
    earliest_df = windows_df.groupBy("hashes").agg(
        F.min("place").alias("earliest"), count("*").alias("count")
    )
    duplicates_df = lookup_join(
        windows_df, earliest_df.filter("count > 1"), "hashes", how="inner"
    ).filter("place > earliest")

    spans = collect_set(struct("place.first", "last"))
    return duplicates_df.groupBy(col("place.doc").alias("doc")).agg(
        bind_once(spans, _merge_spans).alias("removed_runs")
    )


def _hash_lines(text: Column) -> Column:
    """Return the `hash`, line `number` and word count (`words`) of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        n_words = regexp_count(line, lit(r"(?U)\S+")).alias("words")
        return when(
            line.rlike(r"\S"),
            struct(xxhash64(line).alias("hash"), line_number.alias("number"), n_words),
        )

    return array_compact(transform(split(text, "\n"), hash_line))


def _min_hash_position(lines: Column) -> Column:
    """Return the 1-based position of the leftmost minimum hash."""
    return bind_once(
        lines["hash"],
        lambda hashes: array_position(hashes, array_min(hashes)).cast("int"),
    )


def _build_line_windows(lines: Column, min_lines: int, min_words: int) -> Column:
    """Return each qualifying window's `lines` (at most `min_lines`) and 1-based fingerprint position (`selects`)."""

    def build_windows(size: int) -> Column:
        def window_if_eligible(start: Column, run: Column) -> Column:
            is_eligible = lit(size == min_lines) | (
                aggregate(run["words"], lit(0), lambda acc, x: acc + x) >= min_words
            )
            return when(
                is_eligible,
                struct(
                    run.alias("lines"),
                    (start - 1 + _min_hash_position(run)).alias("selects"),
                ),
            )

        starts = inclusive_range(1, F.size(lines) - size + 1)
        return transform(
            starts,
            lambda start: bind_once(
                F.slice(lines, start, size), lambda run: window_if_eligible(start, run)
            ),
        )

    return array_compact(concat(*map(build_windows, range(1, min_lines + 1))))


def _winnow(lines: Column, min_lines: int, min_words: int) -> Column:
    """Return each selected line's `fingerprint`, context lines in window range (`around`) and `position` among them."""

    def build_seed(position: Column) -> Column:
        context_start = greatest(position - min_lines + 1, lit(1))
        return struct(
            element_at(lines, position)["hash"].alias("fingerprint"),
            F.slice(lines, context_start, position + min_lines - context_start).alias(
                "around"
            ),
            (position - context_start + 1).alias("position"),
        )

    return transform(
        array_distinct(_build_line_windows(lines, min_lines, min_words)["selects"]),
        build_seed,
    )


def _extend_fingerprint(min_lines: int, min_words: int) -> Column:
    """Extend a fingerprint to every window of its context lines that selects it."""
    windows = _build_line_windows(col("around"), min_lines, min_words)
    return F.filter(windows, lambda window: window["selects"] == col("position"))[
        "lines"
    ]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in order.

    Start and end lines are sorted independently, which preserves coverage and eliminates nested spans.
    """

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return coalesce(
                get(sorted_spans, index)["first"]
                > get(sorted_spans, index - 1)["last"] + 1,
                lit(True),
            )

        return zip_spans(
            F.filter(sorted_spans, lambda _, index: has_gap_before(index))["first"],
            F.filter(sorted_spans, lambda _, index: has_gap_before(index + 1))["last"],
        )

    def zip_spans(starts: Column, ends: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("first"), end.alias("last")),
        )

    return bind_once(
        zip_spans(sort_array(spans["first"]), sort_array(spans["last"])), merge_sorted
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(inclusive_range(0, F.size(lines) - 1), line_numbers),
            lambda index: get(lines, index),
        )

    return array_join(bind_once(split(text, "\n"), filter_lines), "\n")
