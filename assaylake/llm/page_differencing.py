"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Pages with similar paths share a template. Their lines are aligned by longest common subsequence (LCS), and shared
lines are treated as boilerplate. This detects menus and notices that cannot be identified from markup. Markup
overrides the diff in two cases: page-specific boilerplate, such as adverts and comments, is removed even though it is
not shared, and `<article>` prose is kept even if a neighbour quotes it.

Neighbours are found by range partitioning on host and path, so even a host with a third of all pages causes no skew.
Only line hashes go through that sort. Each page's text is shuffled once, compressed and stripped of markup.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    lag,
    lead,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    rtrim,
    size,
    spark_partition_id,
    struct,
)
from xxhash import xxh3_64_intdigest

from assaylake.llm.documents import unpack_row
from assaylake.llm.html_lines import Line, Zone, extract_page_lines
from assaylake.llm.tasks import ship_library
from assaylake.operators.frames import lookup_join
from assaylake.session import stage

# Skip the optional scheme and user info, then capture the host and path.
_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"
_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "partner_path": pa.string(), "n_shared_lines": pa.int64()}
)


def extract_main_text(pages: DataFrame, max_shared: float = 0.98) -> DataFrame:
    """Replace the HTML in `pages` (`url`, `html`) with the main `text`, its blocks joined by single spaces.

    Also adds `n_chars`, `partner_path` (the page used for the diff) and `n_shared_lines`. The partner is the host's
    previous or next path in sorted order, whichever has the longer common prefix. Ties go to the previous path.
    Pages that differ only in query or fragment are never partners. A neighbour that shares more than `max_shared` of
    the page's characters is skipped as a duplicate, since diffing against it would remove all the content.

    All rows are preserved, and duplicate rows get the same result. Null HTML yields empty text. A page without a
    partner (e.g. one with a null URL, or the only page on its host) is filtered by markup alone.
    """

    @arrow_udf("array<long>")
    def hash_lines_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_lines(extract_page_lines(page.as_py() or "")) for page in htmls],
            pa.list_(pa.int64()),
        )

    @arrow_udf("binary")
    def serialize_lines_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_lines(extract_page_lines(page.as_py() or ""))
                for page in htmls
            ],
            pa.binary(),
        )

    @arrow_udf("text string, partner_path string, n_shared_lines long")
    def diff_udf(
        serialized_lines: pa.Array, paths: pa.Array, neighbours: pa.Array
    ) -> pa.Array:
        rows = (
            [value.as_py() for value in row]
            for row in zip(serialized_lines, paths, neighbours)
        )
        return pa.array(
            [
                _remove_boilerplate(
                    _deserialize_lines(payload), path, candidates or [], max_shared
                )
                for payload, path, candidates in rows
            ],
            _RESULT_TYPE,
        )

    ship_library(pages.sparkSession)
    page_hashes = (
        pages.select(*_parse_host_and_path(), "html")
        .filter("host != ''")
        .withColumn("hashes", hash_lines_udf("html"))
    )
    longest_hashes = max_by("hashes", struct(size("hashes"), "hashes")).alias("hashes")
    neighbours = _find_neighbours(
        page_hashes.groupBy("host", "path").agg(longest_hashes)
    )

    page_lines = pages.select(
        *_parse_host_and_path(),
        struct("*").dropFields("html").alias("row"),
        serialize_lines_udf("html").alias("lines"),
    )
    joined = lookup_join(page_lines, neighbours, "host", "path")
    results = joined.select(
        "row", diff_udf("lines", "path", "neighbours").alias("result")
    ).select("row", "result.*")
    results = results.withColumn("n_chars", length("text").cast("long"))
    return unpack_row(results, "text", "n_chars", "partner_path", "n_shared_lines")


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the indices in `left` of a longest common subsequence, using linear space (Hirschberg, 1975)."""
    common = set(left.tolist()) & set(right.tolist())
    left_idx, right_idx = (
        np.flatnonzero([value in common for value in side.tolist()])
        for side in (left, right)
    )
    return left_idx[list(_hirschberg_align(left[left_idx], right[right_idx], 0))]


def _hirschberg_align(
    left: np.ndarray, right: np.ndarray, offset: int
) -> Iterator[int]:
    min_len = min(len(left), len(right))
    prefix_len = int(np.append(left[:min_len] != right[:min_len], True).argmax())
    yield from range(offset, offset + prefix_len)
    left = left[prefix_len:]
    right = right[prefix_len:]
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        yield from _hirschberg_align(left[:mid], right[:split], offset)
        yield from _hirschberg_align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _parse_host_and_path() -> tuple[Column, Column]:
    host = regexp_extract("url", _URL_PATTERN, 1)
    path = regexp_extract("url", _URL_PATTERN, 2)
    return lower(host).alias("host"), rtrim(path, lit("/")).alias("path")


def _find_neighbours(page_hashes: DataFrame) -> DataFrame:
    """Return the previous and next pages (`path`, `hashes`) for each `host` and `path` as `neighbours`.

    Windows run within range partitions. Neighbours across a partition boundary come from the host's first and last
    pages in each partition.
    """
    pages = page_hashes.repartitionByRange("host", "path").select(
        "host", struct("path", "hashes").alias("page")
    )
    pages = stage(pages.withColumn("block", spark_partition_id()))
    block_window = Window.partitionBy("host").orderBy("block")
    page_window = Window.partitionBy("host", "block").orderBy("page.path")
    block_bounds = pages.groupBy("host", "block").agg(
        F.min("page").alias("first"), F.max("page").alias("last")
    )
    boundary_neighbours = block_bounds.select(
        "host",
        "block",
        lag("last").over(block_window).alias("before"),
        lead("first").over(block_window).alias("after"),
    )
    neighbour_cols = coalesce(lag("page").over(page_window), "before"), coalesce(
        lead("page").over(page_window), "after"
    )
    joined = pages.join(boundary_neighbours, ["host", "block"])
    return joined.select(
        "host", "page.path", array_compact(array(*neighbour_cols)).alias("neighbours")
    )


def _hash_lines(lines: list[Line]) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(line.text.encode()) for line in lines], np.uint64
    ).view(np.int64)


def _serialize_lines(lines: list[Line]) -> bytes:
    return zlib.compress(
        "".join(f"{line.zone:d}{line.text}\n" for line in lines).encode(), 1
    )


def _deserialize_lines(payload: bytes) -> list[Line]:
    return [
        Line(line[1:], Zone(int(line[0])))
        for line in zlib.decompress(payload).decode().split("\n")[:-1]
    ]


def _remove_boilerplate(
    lines: list[Line], path: str | None, neighbours: list[dict], max_shared: float
) -> dict:
    hashes = _hash_lines(lines)
    lengths = np.array([len(line.text) for line in lines])
    nearest_first = sorted(
        neighbours, key=lambda page: -len(commonprefix([path, page["path"]]))
    )
    alignments = (
        (page["path"], longest_common_subsequence(hashes, np.array(page["hashes"])))
        for page in nearest_first
    )
    candidates = (
        (other_path, shared)
        for other_path, shared in alignments
        if lengths[shared].sum() <= max_shared * lengths.sum()
    )
    partner_path, shared = next(candidates, (None, ()))
    template_indices = set(shared)
    content_lines = [
        line.text
        for index, line in enumerate(lines)
        if line.zone == Zone.ARTICLE
        or (line.zone == Zone.UNMARKED and index not in template_indices)
    ]
    return {
        "text": " ".join(content_lines),
        "partner_path": partner_path,
        "n_shared_lines": len(template_indices),
    }
