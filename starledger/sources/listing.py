"""List the files under a folder as a DataFrame, including those that Spark's file sources skip."""

from __future__ import annotations

from itertools import islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starledger.operators.joins import union_by_name
from starledger.sources import filesystem
from starledger.sources.workspace import stored

LISTED_AT_ONCE = 100_000

_FILES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "uri": pa.string(), "byte_size": pa.int64()}
)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the `file_name` (relative to `folder`), `uri` and `byte_size` of each file whose name matches a glob.

    Large listings are materialized page by page, so that no single machine holds the whole listing in memory.
    """
    root = filesystem.absolute_path(spark, folder).rstrip("/")
    files = filesystem.iter_matching_files(spark, folder, pattern)

    def build_row(uri: str, size: int) -> dict:
        path = unquote(urlsplit(uri).path)
        return {
            "file_name": path[len(root) + 1 :] or path.rpartition("/")[2],
            "uri": uri,
            "byte_size": size,
        }

    full_pages = []
    while True:
        rows = [build_row(*file) for file in islice(files, LISTED_AT_ONCE)]
        page = spark.createDataFrame(pa.Table.from_pylist(rows, _FILES_SCHEMA))
        if len(rows) < LISTED_AT_ONCE:
            return union_by_name([*full_pages, page])
        full_pages.append(stored(page, "listing"))
