"""Shared helpers for operators that run NumPy inside Spark tasks."""

from __future__ import annotations

import os
import threading
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

# Fibonacci hashing constant (2**64 divided by the golden ratio): an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PACKAGE_DIR = Path(__file__).parents[1]
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they don't need it installed."""
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}-modules.zip"
    )
    with _ship_lock:
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of `texts`, each exceeding `max_bytes` by at most one text."""
    sizes = byte_lengths(texts) + 1
    boundaries = [
        *run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding about `max_bytes` of `column`, to bound a task's working memory."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], max_bytes)
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8)
    start, stop = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data, np.uint8)[start:stop]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the given byte `offsets` into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the distinct words, plus each occurrence's word index and text index."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the first index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )
