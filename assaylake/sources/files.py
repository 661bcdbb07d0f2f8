"""File utilities that work on any file system Spark can write to."""

from __future__ import annotations

import gzip
import posixpath
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from assaylake.session import configure_listing_parallelism

# Spark silently skips files this much older than the newest one. Files extracted from archives are often dated 1970.
_MAX_FILE_AGE = "3650000d"
# Opening a file on an object store is latency-bound, so open several concurrently.
_MAX_OPEN_FILES = 8
# File types that Python can read directly when mounted locally, which saves several JVM calls per file.
_OPENERS = {".csv": open, ".txt": open, ".gz": gzip.open}


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if `path` is not on a locally mounted file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def move(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot move {path} to {new_path}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the non-hidden folders directly under `path`."""
    return sorted(
        name
        for name, status in _iter_visible_entries(*_resolve_hadoop_path(spark, path))
        if status.isDirectory()
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, including hidden ones, most recently modified first."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = sorted(
        fs.globStatus(hadoop_path) or (),
        key=lambda status: -status.getModificationTime(),
    )
    return [status.getPath().toString() for status in statuses]


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Search `path` recursively for a non-empty data file, stopping at the first match to avoid a full listing."""
    return next(
        (
            status.getPath().toString()
            for status in _iter_data_files(*_resolve_hadoop_path(spark, path))
        ),
        None,
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list all non-empty data files under `path`, in sorted order."""
    return sorted(
        status.getPath().toString()
        for status in _iter_data_files(*_resolve_hadoop_path(spark, path))
    )


def file_stream_reader(
    spark: SparkSession, folder: str, **options: str | int
) -> DataStreamReader:
    """Return a recursive stream reader that processes each file under `folder` once, regardless of age.

    `options` are passed to Spark's file source.
    """
    configure_listing_parallelism(spark)
    make_folder(spark, folder)
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **options
    )


def read_file_heads(
    spark: SparkSession, paths: Sequence[str], size: int
) -> list[bytes]:
    """Read the first `size` decompressed bytes of each file. All files must be on the same file system."""
    if not paths:
        return []
    fs, _ = _resolve_hadoop_path(spark, paths[0])
    codec_factory = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    path_class = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")

    def read_local_head(path: str) -> bytes:
        with _OPENERS[posixpath.splitext(path)[1]](
            path.removeprefix("file:"), "rb"
        ) as stream:
            return stream.read(size)

    def read_hadoop_head(path: str) -> bytes:
        hadoop_path = path_class(path)
        codec = codec_factory.getCodec(hadoop_path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )

    local_paths = (
        path
        for path in paths
        if path.startswith("file:/") and posixpath.splitext(path)[1] in _OPENERS
    )
    heads_by_path = {path: read_local_head(path) for path in local_paths}
    remaining_paths = [path for path in paths if path not in heads_by_path]
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        heads_by_path.update(
            zip(
                remaining_paths,
                pool.map(read_hadoop_head, remaining_paths),
                strict=True,
            )
        )
    return [heads_by_path[path] for path in paths]


def read_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the latest non-empty text written to `folder` by `save_version`, or None if there is none."""
    versions = [
        name
        for name, status in _iter_visible_entries(*_resolve_hadoop_path(spark, folder))
        if status.getLen() > 0
    ]
    if not versions:
        return None
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{max(versions)}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def save_version(spark: SparkSession, folder: str, text: str) -> None:
    """Write a short text to the next numbered file. Earlier versions are kept, so an interrupted write loses nothing."""
    next_version = (
        max(
            (
                int(name)
                for name, _ in _iter_visible_entries(
                    *_resolve_hadoop_path(spark, folder)
                )
            ),
            default=0,
        )
        + 1
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{next_version:08d}")
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def _iter_data_files(fs: Any, hadoop_path: Any) -> Iterator[Any]:
    for _, status in _iter_visible_entries(fs, hadoop_path):
        if status.isDirectory():
            yield from _iter_data_files(fs, status.getPath())
        elif status.getLen() > 0:
            yield status


def _iter_visible_entries(fs: Any, hadoop_path: Any) -> Iterator[tuple[str, Any]]:
    if not fs.exists(hadoop_path):
        return
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield name, status


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)
