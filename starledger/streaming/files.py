"""Stream the lines of all CSV files in a landing folder.

Spark's file source ignores hidden files. Each one is therefore registered once in a table next to the output, and
that table is read as a second streaming source, so one checkpoint covers both regular and hidden files.

A stream processes each file name once and does not detect later changes. Every batch therefore records per-file
read statistics, which can be reconciled with the landing folder at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starledger.quality.outcome import report_failures
from starledger.sources import filesystem
from starledger.sources.csv_load import (
    rejected_lines,
    count_records_by_file,
    clear_valid_raw_text,
)
from starledger.sources.landing import (
    FILE_STATS_SCHEMA,
    LandingSnapshot,
    read_block_lines,
    describe_file_errors,
    scan_lines,
)
from starledger.sources.tables import table_path
from starledger.streaming.runner import file_stream_reader, start

# Table of each hidden file's blocks, or the `reason` the file is skipped.
HIDDEN_FILES = "hidden_files"
# Table of each file's size and line counts at the time it was read.
FILES_READ = "files_read"


def read_line_stream(
    spark: SparkSession, landing: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of lines with the schema of `LandingSnapshot.lines`, including hidden files registered so far."""
    registered_df = register_hidden_files(spark, landing, output)
    hidden_blocks_df = (
        spark.readStream.schema(registered_df.schema)
        .parquet(table_path(output, HIDDEN_FILES))
        .where("reason IS NULL")
    )
    return scan_lines(spark, file_stream_reader(spark, files_per_batch), landing).union(
        read_block_lines(hidden_blocks_df)
    )


def register_hidden_files(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Append hidden files with previously unseen names to the `HIDDEN_FILES` table and return the table."""
    snapshot = LandingSnapshot(spark, landing)
    path = table_path(output, HIDDEN_FILES)
    snapshot.require_outside(output)
    blocks_df = snapshot.hidden_blocks()
    if not filesystem.exists(spark, path):
        blocks_df.limit(0).write.parquet(path)
    new_blocks_df = blocks_df.join(
        spark.read.schema(blocks_df.schema).parquet(path), "file_name", "left_anti"
    )
    if block_count := new_blocks_df.count():
        new_blocks_df.repartition(block_count).write.parquet(path, mode="append")
    return spark.read.schema(blocks_df.schema).parquet(path)


def watch_for_hidden_files(
    spark: SparkSession, landing: str, output: str, every: str
) -> StreamingQuery:
    """Start a streaming query that polls for new hidden files at each trigger interval."""
    ticks_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = ticks_df.writeStream.foreachBatch(
        lambda *_: register_hidden_files(spark, landing, output)
    )
    return start(writer, table_path(output, HIDDEN_FILES), every)


def build_audit_writer(
    records_df: DataFrame, rejects_path: str, output: str
) -> DataStreamWriter:
    """Build a writer that sends malformed lines to `rejects_path` and file stats to `FILES_READ`, parsing only once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            rejected_lines(batch_df).write.parquet(
                f"{rejects_path}/batch={batch_id}", mode="overwrite"
            )
            count_records_by_file(batch_df).write.parquet(
                f"{table_path(output, FILES_READ)}/batch={batch_id}", mode="overwrite"
            )
        finally:
            batch_df.unpersist()

    parse_results_df = records_df.select(
        "file_name", "read_bytes", "line_text", "is_record", "reason", "header_flaw"
    )
    return clear_valid_raw_text(parse_results_df).writeStream.foreachBatch(write_batch)


def audit_stream(
    spark: SparkSession, landing: str, output: str, strict: bool = False
) -> DataFrame:
    """Reconcile the files in a landing folder with what the CSV stream writing to `output` has read.

    The report has the same format as for a batch load. A file is `unread` until the stream processes it, and `changed`
    if its size differs from when it was read, in which case it must be resent under a new name. Both statuses are
    failures. Loaded line counts include duplicates.
    """
    path = table_path(str(output), FILES_READ)
    paths = [path] if filesystem.exists(spark, path) else []
    audit_df = LandingSnapshot(spark, landing).account(
        spark.read.schema(FILE_STATS_SCHEMA).parquet(*paths).drop("batch")
    )
    return report_failures(audit_df, describe_file_errors(audit_df), strict)
