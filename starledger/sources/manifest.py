"""Compute file sizes and SHA-256 checksums so that the recipient of a delivery can verify it."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substr,
)

from starledger.session import ship_with_tasks, shuffle_partitions
from starledger.sources import filesystem
from starledger.sources.filesystem import open_in_task
from starledger.sources.listing import list_files
from starledger.sources.workspace import checkpointed, output_folder

# Maximum file size that a task loads fully into memory. Larger files are streamed in blocks of this size.
BLOCK_BYTES = 64 * 1024 * 1024

_SCHEMA = "file_name string, line_count bigint, byte_size bigint, sha256 string"


def record_manifest(
    spark: SparkSession, folder: str, pattern: str = "*", output: str | None = None
) -> DataFrame:
    """Hash the matching files, write their manifest, and return each file's line count, size and hash."""
    files = hash_files(spark, folder, pattern)
    write_manifest(files, f"{output_folder(spark, 'manifest', output)}/manifest.json")
    return files


def hash_files(
    spark: SparkSession, folder: str, pattern: str = "*", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Hash the matching files under a folder on the executors, returning one row per file, keyed by relative path."""
    root = filesystem.absolute_path(spark, folder)
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    path = regexp_replace("path", "^[^:/]+:(//[^/]*)?", "")
    non_newline_bytes = octet_length(replace(col("content").cast("string"), lit("\n")))
    hashed_files = checkpointed(
        files.where(col("length") <= block_bytes).select(
            substr(path, lit(len(root) + 2)).alias("file_name"),
            (col("length") - non_newline_bytes).alias("line_count"),
            col("length").alias("byte_size"),
            sha2("content", 256).alias("sha256"),
        )
    )
    listed_files = list_files(spark, folder, pattern)
    if hashed_files.count() == listed_files.count():
        return hashed_files
    # Stream the remaining files: large ones, and those that Spark skips (empty, or named with a leading _ or dot).
    remaining_files = listed_files.join(
        hashed_files, "file_name", "left_anti"
    ).repartition(shuffle_partitions(spark))
    return hashed_files.unionByName(
        checkpointed(
            remaining_files.mapInArrow(ship_with_tasks(_hash_file_streams), _SCHEMA)
        )
    )


def write_manifest(files: DataFrame, path: str) -> None:
    """Write JSON Lines of `{"files": {file name: hash}}`, so neither writer nor reader needs the full list in memory."""
    files.select(create_map("file_name", "sha256").alias("files")).write.json(
        path, mode="overwrite"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name` and `sha256` of every file in a manifest."""
    return spark.read.json(path, "files map<string, string>").select(
        explode("files").alias("file_name", "sha256")
    )


def _hash_file_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            digest = hashlib.sha256()
            line_count = 0
            byte_size = 0
            with open_in_task(file["uri"]) as stream:
                while block := stream.read(BLOCK_BYTES):
                    digest.update(block)
                    line_count += block.count(b"\n")
                    byte_size += len(block)
            row = {
                "file_name": file["file_name"],
                "line_count": line_count,
                "byte_size": byte_size,
                "sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([row])
