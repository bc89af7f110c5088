"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def join(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, suitable for comparing paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(directory, _SUCCESS_MARKER))


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Create a ``_SUCCESS`` marker in ``directory``. Spark only writes one at the output root."""
    fs, hadoop_path = _get_fs_and_path(spark, join(directory, _SUCCESS_MARKER))
    fs.create(hadoop_path).close()


@contextmanager
def new_file(spark: SparkSession, path: str) -> Iterator[Callable[[bytes], None]]:
    """Create a file, which must not exist yet, and yield a function that appends bytes to it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        yield stream.write
    finally:
        stream.close()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory to ``destination``, which must not exist yet."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, destination)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{path} could not be moved to {destination}.")


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[str]:
    """Return the values of the ``column=value`` partitions directly under ``directory``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_dir(spark, directory)
        if name.startswith(prefix)
    ]
