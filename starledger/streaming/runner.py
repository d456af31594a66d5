"""Shared streaming utilities: file sources, deduplication, and checkpoints stored alongside the output.

No stream uses a watermark, because a revision or duplicate can arrive months late and each record must still count
exactly once. State therefore grows with the number of keys; on a cluster, use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from starledger.model import Table
from starledger.sources import filesystem

# Subfolder holding each batch's changed rows, for streams whose table is too large to rewrite in full.
UPSERTS = "upserts"

# By default Spark silently skips files over a week older than the newest one, which can affect moved or restored files.
_MAX_FILE_AGE = "100000d"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that processes each new file once regardless of age, which requires tracking all file names."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, landing: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder using the table's declared schema."""
    return (
        file_stream_reader(spark, files_per_batch).schema(table.schema).parquet(landing)
    )


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, including null keys, in the batch where it first appears. State holds only the keys.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task, so each partition is deduplicated first.
    """
    return deduplicate_within_partitions(df, key_cols).dropDuplicates(list(key_cols))


def deduplicate_within_partitions(
    df: DataFrame, key_cols: Sequence[str], order_col: str | None = None
) -> DataFrame:
    """Keep one row per key in each Arrow batch: the first, or the one with the highest `order_col` if given."""
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(order_col, "descending")]) if order_col else batch
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_place", [np.arange(len(batch))]
            )
            yield batch.take(
                indexed_keys.group_by(key_cols, use_threads=False)
                .aggregate([("_place", "min")])[-1]
                .to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start or resume a query with `every` as its trigger interval (e.g. "1 minute"), or `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def await_all_terminations(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def read_current_table(spark: SparkSession, output: str) -> DataFrame:
    """Read a stream's output table as of its last committed batch."""
    last_committed_id = _get_max_numeric_entry(spark, f"{output}/_checkpoint/commits")
    if filesystem.exists(spark, f"{output}/{UPSERTS}"):
        return get_latest_records(
            spark.read.parquet(f"{output}/{UPSERTS}").where(
                col("batch") <= last_committed_id
            )
        )
    return read_batch_snapshot(spark, output, last_committed_id)


def get_latest_records(versions_df: DataFrame) -> DataFrame:
    """Return the record with the highest `batch` for each key, using the first column as the key."""
    key_col, *value_cols = versions_df.drop("batch").columns
    return (
        versions_df.groupBy(key_col)
        .agg(max_by(struct(*value_cols), "batch").alias("latest"))
        .select(key_col, "latest.*")
    )


def write_batch_snapshot(df: DataFrame, output: str, batch_id: int) -> str:
    """Write a batch's full snapshot to a new folder per attempt, since the previous attempt may be incomplete."""
    batch_dir = f"{output}/batches/{batch_id}"
    attempt_dir = (
        f"{batch_dir}/{_get_max_numeric_entry(df.sparkSession, batch_dir) + 1}"
    )
    df.write.parquet(attempt_dir)
    return attempt_dir


def read_batch_snapshot(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """Read the snapshot written by the last attempt of a committed batch."""
    batch_dir = f"{output}/batches/{batch_id}"
    if (last_attempt := _get_max_numeric_entry(spark, batch_dir)) < 0:
        raise FileNotFoundError(f"{output} holds no table of the last finished batch")
    return spark.read.parquet(f"{batch_dir}/{last_attempt}")


def _get_max_numeric_entry(spark: SparkSession, folder: str) -> int:
    return max(
        (int(name) for name in filesystem.list_names(spark, folder) if name.isdigit()),
        default=-1,
    )
