"""Idempotent Parquet sinks: replaying a micro-batch after a restart does not create duplicates.

Spark only saves a batch's state as the batch is consumed. A replayed batch is therefore always consumed in full,
even if its rows are no longer needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from starledger.operators.joins import union_by_name
from starledger.sources import filesystem
from starledger.streaming.runner import (
    UPSERTS,
    get_latest_records,
    read_batch_snapshot,
    write_batch_snapshot,
)

Transform = Callable[[DataFrame], DataFrame]

# Number of its own snapshots that a run retains. A slow reader may still be using an older one.
RETAINED_BATCHES = 10


def build_upsert_writer(aggregate_df: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that stores each batch's changed rows of a streaming aggregate, keyed by its first column."""
    return build_append_writer(aggregate_df, f"{output}/{UPSERTS}")


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that stores each batch in its own partition of a Parquet table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")

    return stream_df.writeStream.outputMode("update").foreachBatch(write_batch)


def build_filtered_upsert_writer(
    aggregate_df: DataFrame, output: str, condition: Column, kept_batches: int
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate by its first column, keeping rows that match `condition`."""

    def merge_changes(
        previous_dfs: list[DataFrame], changes_df: DataFrame
    ) -> DataFrame:
        versions_df = union_by_name(
            df.withColumn("batch", lit(version))
            for version, df in enumerate([*previous_dfs, changes_df])
        )
        return get_latest_records(versions_df).where(condition)

    return _build_snapshot_writer(aggregate_df, output, merge_changes, kept_batches)


def build_running_totals_writer(
    stream_df: DataFrame,
    output: str,
    key_cols: Sequence[str],
    aggregate_fn: Transform,
    kept_batches: int,
    finalize_fn: Transform | None = None,
) -> DataStreamWriter:
    """Build a writer that adds each batch's `aggregate_fn` result to the stored totals.

    `finalize_fn` may add columns, and add or drop all-zero rows.
    """

    def merge_totals(previous_dfs: list[DataFrame], batch_df: DataFrame) -> DataFrame:
        batch_totals_df = aggregate_fn(batch_df)
        sum_exprs = [
            F.sum(name).cast(sql_type).alias(name)
            for name, sql_type in batch_totals_df.dtypes
            if name not in key_cols
        ]
        totals_df = (
            union_by_name([*previous_dfs, batch_totals_df])
            .groupBy(*key_cols)
            .agg(*sum_exprs)
        )
        return finalize_fn(totals_df) if finalize_fn else totals_df

    return _build_snapshot_writer(stream_df, output, merge_totals, kept_batches)


def _build_snapshot_writer(
    stream_df: DataFrame,
    output: str,
    merge_fn: Callable[[list[DataFrame], DataFrame], DataFrame],
    kept_batches: int,
) -> DataStreamWriter:
    """Build a writer that rewrites a small table by merging each batch with the previous batch's snapshot, if any.

    A replayed batch therefore starts from the same snapshot. Snapshots written by earlier runs are never deleted.
    """
    if kept_batches < 2:
        raise ValueError(
            "At least two batches must be kept: the one being written, and the last finished one."
        )
    snapshot_paths = deque()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_dfs = (
            [read_batch_snapshot(batch_df.sparkSession, output, batch_id - 1)]
            if batch_id
            else []
        )
        snapshot_paths.append(
            write_batch_snapshot(merge_fn(previous_dfs, batch_df), output, batch_id)
        )
        if len(snapshot_paths) > kept_batches:
            filesystem.delete_folder(batch_df.sparkSession, snapshot_paths.popleft())

    return stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
