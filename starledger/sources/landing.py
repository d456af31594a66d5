"""Read every line in a landing folder and audit every file in it.

Spark's file sources silently skip names that start with an underscore or a dot, so the folder is also listed directly.
Executors read the CSV files that Spark would miss, and the results of both reads are reconciled against the listing.
"""

from __future__ import annotations

import codecs
import io
import math
from collections.abc import Iterator
from itertools import islice
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from starledger.functions.rules import first_failed_rule
from starledger.session import ship_with_tasks
from starledger.sources import filesystem
from starledger.sources.filesystem import open_in_task
from starledger.sources.listing import list_files

# Hidden files are split into blocks of this size, one task per block. A compressed file is read as a single block.
BLOCK_BYTES = 32 * 1024 * 1024
# Possible outcomes for a line. Headers and empty lines count as NO_RECORD.
LOADED, REJECTED, NO_RECORD = FATES = ("loaded", "rejected", "no_record")
# Header errors that make it unsafe to skip a file's first line and parse the rest by position.
HEADER_ERRORS = (
    "without a header, so the first record is lost",
    "with the table's columns in another order",
)
NO_HEADER, OTHER_ORDER = range(len(HEADER_ERRORS))
# Compression codecs by file extension.
CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
CSV_EXTENSIONS = (".csv", *(f".csv{suffix}" for suffix in CODECS))
# Output schema of `aggregate_file_stats`.
FILE_STATS_SCHEMA = ", ".join(
    [
        "file_name string, read_bytes long, header_flaw int",
        *(f"{outcome}_lines long" for outcome in FATES),
    ]
)

# Paths that Spark skips: names that start with a dot, names that start with an underscore (except partition
# folders), and files that Hadoop is still copying.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|\z))|\._COPYING_(/|\z)"
_CSV_PATH_PATTERN = rf"(?i)({'|'.join(CSV_EXTENSIONS).replace('.', '[.]')})\z"
_LINES_SCHEMA = "file_name string, block long, read_bytes long, line_text string"
_COUNT_COLUMNS = [f"{outcome}_lines" for outcome in FATES]
_LINES_PER_BATCH = 10_000


class LandingSnapshot:
    """A point-in-time listing of the files under a folder, each identified by its relative path."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        file_name = col("file_name")
        readability_rules = {
            # Spark and Hadoop stage the output of uncommitted jobs in hidden folders.
            "in a hidden folder": ~regexp_extract(file_name, "(?s).*/", 0).rlike(
                _HIDDEN_PATH_PATTERN
            ),
            "hidden, and not named .csv": file_name.rlike(_CSV_PATH_PATTERN),
            "hidden, in a store that only Spark can read": lit(
                filesystem.opens_in_tasks(spark, self.folder)
            ),
        }
        is_hidden = file_name.rlike(_HIDDEN_PATH_PATTERN)
        self.files = list_files(spark, self.folder).withColumns(
            {
                "is_hidden": is_hidden,
                "reason": when(is_hidden, first_failed_rule(readability_rules)),
            }
        )

    def skip(self, condition: Column, reason: str) -> None:
        """Record why the files matching `condition` will not be read."""
        self.files = self.files.withColumn(
            "reason", when(condition, reason).otherwise(col("reason"))
        )

    def lines(self, part: str | None = None) -> DataFrame:
        """Return `file_name`, `block`, `read_bytes` and `line_text` for each line in the folder, or in its entry `part`.

        A block is identified by its starting byte offset, and one task reads its lines in order. `read_bytes` is the
        file size at read time.
        """
        scanned_lines = scan_lines(self.spark, self.spark.read, self.folder, part)
        blocks = self.hidden_blocks().where(
            isnull("reason") & (top_level_name() == part if part else lit(True))
        )
        block_count = blocks.count()
        return (
            scanned_lines.union(read_block_lines(blocks.repartition(block_count)))
            if block_count
            else scanned_lines
        )

    def hidden_blocks(self) -> DataFrame:
        """Return one row per block of the files that Spark skips. A file that won't be read has one row, with a `reason`."""
        is_splittable = isnull("reason") & lower("file_name").endswith(".csv")
        last_byte = when(
            is_splittable, greatest(col("byte_size") - 1, lit(0))
        ).otherwise(0)
        block_start = explode(sequence(lit(0), last_byte, lit(BLOCK_BYTES))).alias(
            "block"
        )
        blocks = self.files.where("is_hidden").select(
            "file_name", "uri", "byte_size", "reason", block_start
        )
        return blocks.withColumn("block_end", col("block") + BLOCK_BYTES)

    def account(self, file_stats: DataFrame) -> DataFrame:
        """Reconcile the listing with the output of `aggregate_file_stats`, keeping any extra columns of `file_stats`.

        Each file gets its size, line counts by outcome and a `status`: `read`, `empty`, `skipped` or `misread` (both
        with a `reason`), `changed` if its size differed at read time, or `unread` if it unexpectedly produced no
        lines. A file that was read but is missing from the listing has a null size.
        """
        status = (
            when(col("read_bytes") != col("byte_size"), "changed")
            .when(isnotnull("header_flaw"), "misread")
            .when(isnotnull("read_bytes"), "read")
            .when(isnotnull("reason"), "skipped")
            .when(col("byte_size") == 0, "empty")
            .otherwise("unread")
        )
        reason = when(
            status == "misread", get(lit(list(HEADER_ERRORS)), "header_flaw")
        ).otherwise(col("reason"))
        files = self.files.join(file_stats, "file_name", "full").fillna(
            0, _COUNT_COLUMNS
        )
        stat_cols = file_stats.drop("file_name", "read_bytes", "header_flaw").columns
        return files.select(
            "file_name",
            "byte_size",
            status.alias("status"),
            reason.alias("reason"),
            *stat_cols,
        )

    def require_outside(self, output: str) -> None:
        """Raise `ValueError` if `output` is inside the landing folder, where the next run would read it as input."""
        output_path, landing_path = (
            filesystem.qualified_path(self.spark, path)
            for path in (output, self.folder)
        )
        if f"{output_path}/".startswith(f"{landing_path}/"):
            raise ValueError(
                f"{output} lies within {self.folder}, so it cannot be the output"
            )


def aggregate_file_stats(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate lines to one row per file, using `file_name`, `read_bytes`, `fate` and the optional `header_flaw`."""
    header_error = (
        col("header_flaw") if "header_flaw" in lines.columns else lit(None).cast("int")
    )
    counts = [
        count_if(col("fate") == outcome).alias(name)
        for outcome, name in zip(FATES, _COUNT_COLUMNS)
    ]
    return lines.groupBy("file_name", "read_bytes").agg(
        F.max(header_error).alias("header_flaw"), *counts, *extra_aggs
    )


def describe_file_errors(audit_df: DataFrame) -> list[str]:
    """Return one error message per reason that files which may contain records were not read fully and correctly."""
    is_skipped_csv = (col("status") == "skipped") & col("file_name").rlike(
        _CSV_PATH_PATTERN
    )
    failed_files = audit_df.where(
        col("status").isin("unread", "misread", "changed") | is_skipped_csv
    )
    reason_counts = (
        failed_files.groupBy(coalesce("reason", "status"))
        .agg(count("*"), F.min("file_name"))
        .collect()
    )
    return [
        f"{file_count} file(s) {reason}, such as {example}"
        for reason, file_count, example in sorted(reason_counts)
    ]


def top_level_name() -> Column:
    """Return the first component of a file's path relative to the landing folder."""
    return substring_index("file_name", "/", 1)


def scan_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    part: str | None = None,
) -> DataFrame:
    """Read the lines under a folder with Spark's text source, in batch or streaming mode."""
    depth = filesystem.absolute_path(spark, folder).rstrip("/").count("/")
    relative_path = regexp_replace(
        "_metadata.file_path", f"^[^:]*:(//[^/]*)?(/[^/]*){{0,{depth}}}/", ""
    )
    return reader.text(
        f"{folder}/{part}" if part else folder, lineSep="\n", recursiveFileLookup=True
    ).select(
        # Spark returns a URI-encoded path, in which a plus sign is literal and must not be decoded as a space.
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_size").alias("read_bytes"),
        col("value").alias("line_text"),
    )


def read_block_lines(blocks: DataFrame) -> DataFrame:
    """Read the lines that start within the given `hidden_blocks`. Files deleted since the listing yield no lines."""
    return blocks.mapInArrow(ship_with_tasks(_read_blocks), _LINES_SCHEMA)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        lines = _read_line_range(block["uri"], block["block"], block["block_end"])
        metadata = {
            "file_name": block["file_name"],
            "block": block["block"],
            "read_bytes": block["byte_size"],
        }
        while chunk := list(islice(lines, _LINES_PER_BATCH)):
            metadata_cols = {
                name: pa.repeat(value, len(chunk)) for name, value in metadata.items()
            }
            yield pa.record_batch({**metadata_cols, "line_text": chunk})


def _read_line_range(uri: str, start: int, end: int) -> Iterator[str]:
    try:
        stream = open_in_task(uri)
    except FileNotFoundError:
        return
    if codec := CODECS.get(PurePosixPath(uri).suffix.lower()):
        stream = pa.CompressedInputStream(stream, codec)
        end = math.inf
    with io.BufferedReader(stream, 1 << 20) as file:
        offset = file.seek(start - 1) + len(file.readline()) if start else 0
        while offset < end and (line := file.readline()):
            yield (line if offset else line.removeprefix(codecs.BOM_UTF8)).removesuffix(
                b"\n"
            ).decode(errors="replace")
            offset += len(line)
