"""Small-file I/O and folder listing for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from starledger.session import ship_with_tasks

# Hadoop URI schemes for the file systems that Arrow also supports.
_ARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop file system for a path, along with the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified path, including scheme and host."""
    return _resolve_filesystem(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    return _resolve_filesystem(spark, path)[1].toUri().getPath()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding dotfiles, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def iter_matching_files(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[tuple[str, int]]:
    """Recursively yield the URI and size of each file whose name matches a glob, including hidden files."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    pending_folders = [hadoop_path]
    while pending_folders:
        for status in fs.listStatus(pending_folders.pop()):
            path = status.getPath()
            if status.isDirectory():
                pending_folders.append(path)
            elif glob_filter.accept(path):
                yield path.toUri().toString(), status.getLen()


def opens_in_tasks(spark: SparkSession, path: str) -> bool:
    return urlsplit(qualified_path(spark, path)).scheme in _ARROW_SCHEMES


@ship_with_tasks
def open_in_task(uri: str) -> pa.NativeFile:
    """Open a URI from `iter_matching_files` in a Python worker, which has no access to Hadoop."""
    fs, path = FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@%")
    )
    return fs.open_input_file(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder written by the current run."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a new file atomically, so that readers never see a partial write."""
    fs, temp_path = _resolve_filesystem(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    _, target_path = _resolve_filesystem(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was written by another run")
