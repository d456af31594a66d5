"""CSV export for external tools, preserving commas, quotes, line breaks and leading or trailing whitespace."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starledger.concurrency import run_concurrently
from starledger.sources.manifest import hash_files, write_manifest

_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size because multiline CSV is not splittable and each file must be hashed sequentially.
ROWS_PER_FILE = 250_000


def write_csv(rows: DataFrame, folder: str) -> None:
    rows.write.options(**_FORMAT, maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder, mode="overwrite"
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_csv`. A malformed record fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_FORMAT, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Replace `<folder>/tables/<name>/` for each table, then `<folder>/manifest.json` with every file's SHA-256."""
    run_concurrently(
        spark,
        [
            partial(write_csv, df, export_path(folder, name))
            for name, df in tables.items()
        ],
    )
    write_manifest(
        hash_files(spark, f"{folder}/tables", "*.csv"), f"{folder}/manifest.json"
    )


def export_path(folder: str, table_name: str) -> str:
    return f"{folder}/tables/{table_name}"
