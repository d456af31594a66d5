"""Pairwise comparison within hash buckets of any size, without materializing a row per pair.

A member has `resident` set in the bucket it hashes to, and also probes nearby buckets as a non-resident. Two members
of a bucket are a candidate pair if at least one is resident. Large buckets are salted into parts, and each pair of
parts forms a tile that is processed independently. Each of a bucket's candidate pairs is therefore compared in exactly
one tile, and no task holds more than two of its parts at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, ceil, col, count

from starledger.llm.arrays import offsets_to_segment_ids, run_offsets
from starledger.llm.frames import explode_parts, salt_groups

MEMBERS_PER_PART = 512
# Small tiles are compared together in batches of about this many rows.
_BATCH_ROWS = 128
_TILE_KEY = ("bucket", "low_part", "high_part")


def assign_tiles(
    entries_df: DataFrame, members_per_part: int = MEMBERS_PER_PART
) -> DataFrame:
    """Replicate entries (`bucket`, `member`, `resident`) to their tiles, dropping buckets with no candidate pairs."""
    buckets_df = entries_df.groupBy("bucket").agg(
        count("*").alias("members"), bool_or("resident").alias("inhabited")
    )
    n_parts = ceil(col("members") / members_per_part).alias("parts")
    buckets_df = buckets_df.where("members > 1 AND inhabited").select("bucket", n_parts)
    salted_df = salt_groups(entries_df, buckets_df, "bucket", by=["member"]).withColumn(
        "other", explode_parts()
    )
    return salted_df.selectExpr(
        *entries_df.columns,
        "part",
        "least(part, other) AS low_part",
        "greatest(part, other) AS high_part",
    )


def compare_tiles(
    tiles_df: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `compare` with each batch of complete tiles and its candidate pair mask (smaller member first)."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEY, _BATCH_ROWS):
            yield compare(batch, _candidate_pair_mask(batch))

    return (
        tiles_df.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(compare_partition, schema)
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key_columns` into batches of about `batch_size` rows without splitting any group."""
    remainder = None
    for batch in filter(len, batches):
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = _group_offsets(combined, key_columns)[:-1]
        batch_starts = group_starts[run_offsets(group_starts // batch_size)[:-1]]
        yield from (
            combined.slice(start, end - start) for start, end in pairwise(batch_starts)
        )
        remainder = combined.slice(batch_starts[-1])
    if remainder is not None:
        yield remainder


def _group_offsets(batch: pa.RecordBatch, key_columns: Sequence[str]) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in key_columns))


def _candidate_pair_mask(batch: pa.RecordBatch) -> np.ndarray:
    tile_id = offsets_to_segment_ids(_group_offsets(batch, _TILE_KEY))
    member, is_resident, part, low_part, high_part = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("member", "resident", "part", "low_part", "high_part")
    )
    is_tile_pair = (tile_id[:, None] == tile_id) & (
        (part[:, None] != part) | (low_part == high_part)
    )
    return (
        is_tile_pair & (is_resident[:, None] | is_resident) & (member[:, None] < member)
    )
