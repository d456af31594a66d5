"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with its input and is never collected.

A sketch small enough to broadcast would saturate on a large corpus and report every key as frequent. This one is split
into as many fixed-size shards as the input needs, with all counters for a key in the same shard. Each partition
pre-aggregates its own keys, so even a hot key covering a third of the input shuffles only a few counters per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, lit, pmod, xxhash64

from starledger.llm.arrays import run_offsets
from starledger.llm.frames import explode_parts, salt_groups
from starledger.sources.workspace import stored

# With four counters per key in each of three rows, about 1% of keys are overestimated.
KEYS_PER_SHARD, WIDTH = 1 << 18, 1 << 20
# Counters saturate at this value, so an estimate of MAX_COUNT means "MAX_COUNT or more".
MAX_COUNT = 127
# An odd 64-bit multiplier for each row of counters.
_ROW_HASHES = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def add_count_estimates(
    df: DataFrame, keys_per_shard: int = KEYS_PER_SHARD, width: int = WIDTH
) -> DataFrame:
    """Add `estimate`, an upper bound on the number of rows with the same 64-bit `key`, capped at `MAX_COUNT`.

    The input is scanned several times, so it should be materialised with `stored` first.
    """
    num_shards = max(math.ceil(df.count() / keys_per_shard), 1)
    columns = df.columns
    sharded = df.withColumn("shard", pmod(xxhash64("key"), lit(num_shards)))

    def estimate_counts(queries: pa.Table, shard: pa.Table) -> pa.Table:
        min_counts = (
            pc.list_flatten(shard["counters"])
            .to_numpy()[_cells(queries, width)]
            .min(axis=0)
        )
        return queries.select(columns).append_column("estimate", [min_counts])

    # Shards with hot keys get far more lookups, so salt the lookups and replicate each shard in proportion to its load.
    num_parts = ceil(count("*") / (2 * keys_per_shard)).alias("parts")
    shard_loads = stored(sharded.groupBy("shard").agg(num_parts), "sketch_loads")
    grouped_queries = salt_groups(sharded, shard_loads, "shard", by=columns).groupBy(
        "shard", "part"
    )
    replicas = (
        _build_sketch(sharded, width)
        .join(shard_loads, "shard")
        .select("shard", "counters", explode_parts().alias("part"))
    )
    schema = f"{df.schema.toDDL()}, estimate byte"
    return grouped_queries.cogroup(replicas.groupBy("shard", "part")).applyInArrow(
        estimate_counts, schema
    )


def _build_sketch(keys: DataFrame, width: int) -> DataFrame:
    """Return one row per `shard`, with its `counters` flattened in row-major order."""
    shard_size = len(_ROW_HASHES) * width

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the non-zero counters, grouped by shard."""
        for table in _coalesce_batches(batches, KEYS_PER_SHARD):
            cells, counts = np.unique(
                table["shard"].to_numpy() * shard_size + _cells(table, width),
                return_counts=True,
            )
            offsets = run_offsets(cells // shard_size)
            list_values = [
                (cells % shard_size).astype(np.int32),
                np.minimum(counts, MAX_COUNT).astype(np.int8),
            ]
            columns = [
                cells[offsets[:-1]] // shard_size,
                *(pa.ListArray.from_arrays(offsets, values) for values in list_values),
            ]
            yield pa.record_batch(columns, names=["shard", "cells", "counts"])

    def merge_sketches(sketches: pa.Table) -> pa.Table:
        cells, counts = (
            pc.list_flatten(sketches[name]).to_numpy() for name in ("cells", "counts")
        )
        counters = np.minimum(np.bincount(cells, counts, shard_size), MAX_COUNT).astype(
            np.int8
        )
        return pa.table(
            {
                "shard": sketches["shard"][:1],
                "counters": pa.array([counters], pa.list_(pa.int8())),
            }
        )

    sketches = keys.select("shard", "key").mapInArrow(
        sketch_partition, "shard long, cells array<int>, counts array<byte>"
    )
    return sketches.groupBy("shard").applyInArrow(
        merge_sketches, "shard long, counters array<byte>"
    )


def _cells(table: pa.Table, width: int) -> np.ndarray:
    """Return the flat index of each key's counter in each row of its shard."""
    hashes = (
        _ROW_HASHES[:, None] * table["key"].to_numpy().view(np.uint64)
    ) >> np.uint64(32)
    return (
        hashes.astype(np.int64) % width + width * np.arange(len(_ROW_HASHES))[:, None]
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
