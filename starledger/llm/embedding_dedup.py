"""Deduplicate embeddings: generate candidate pairs with lattice hashing, then verify them by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from starledger.functions.numbers import or_zero
from starledger.llm.buckets import MEMBERS_PER_PART, compare_tiles, assign_tiles
from starledger.llm.lattice import LatticeHash, tune_lattice_hash
from starledger.operators.graph import connected_components, smallest_reachable
from starledger.operators.joins import lookup_join, union_by_name
from starledger.sources.workspace import stored

# Approximate number of vectors sampled to tune the hash. Sampling affects tuning only; every vector is hashed.
TUNING_SAMPLE_SIZE = 1500
_VECTOR_BATCH_SIZE = 2048


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    lattice: LatticeHash | None = None,
    members_per_part: int = MEMBERS_PER_PART,
) -> DataFrame:
    """Cluster near-duplicate `vec_id`/`embedding` rows, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Two vectors are linked if they collide in a lattice cell and their double-precision cosine similarity is at least
    `min_cosine`. Identical vectors are always linked, and are deduplicated before hashing and comparison.
    `component_id` is the smallest id in the connected component, and the vector with that id is kept. If `lattice` is
    not given, one is tuned to the number and density of the vectors.

    Returns one row per input row. Vectors that are null, empty or zero, or contain a null or non-finite value, are
    invalid and never linked. Vectors of different lengths are never linked to each other. Rows that share an id are
    treated as one vector: the smallest valid one among them. A row with a null id has no links and no component, and
    is kept. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    valid_vectors = (
        embeddings.where(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    min_id = F.min("vec_id").cast("long").alias("member")
    distinct_vectors = stored(
        valid_vectors.groupBy("embedding").agg(min_id, count("*").alias("copies")),
        "distinct_embeddings",
    )
    max_distance = math.sqrt(max(2 - 2 * min_cosine, 1e-9))
    lattice = lattice or _tune_lattice_hash(distinct_vectors, max_distance)
    hashed = stored(_cells(distinct_vectors, lattice, max_distance), "lattice_cells")

    probes = hashed.select("member", posexplode("cells").alias("probe", "bucket"))
    entries = probes.select(
        "bucket", "member", (col("probe") % (1 + lattice.probes) == 0).alias("resident")
    )
    # To limit shuffle size, only ids are sent to every cell. Vectors are joined in only for cells with candidate pairs,
    # and their cell lists only for cells in which they have a match.
    tiles = assign_tiles(entries, members_per_part)
    tile_columns = tiles.columns
    matched_members = compare_tiles(
        tiles.join(distinct_vectors, "member"),
        lambda batch, candidate_mask: batch.select(tile_columns).take(
            np.union1d(*_find_similar_pairs(batch, candidate_mask, min_cosine))
        ),
        tiles.schema.toDDL(),
    )
    links = compare_tiles(
        stored(matched_members, "linking_members")
        .join(distinct_vectors, "member")
        .join(hashed, "member"),
        lambda batch, candidate_mask: _compute_links(
            batch, candidate_mask, lattice, min_cosine
        ),
        "member long, links long, peer long",
    )
    links = stored(links, "embedding_links")

    components = connected_components(
        links.selectExpr("member AS left", "peer AS right")
    ).toDF("member", "component")
    aggregations = F.sum("links").alias("links"), F.min("component").alias("component")
    member_stats = (
        union_by_name([links, components]).groupBy("member").agg(*aggregations)
    )
    exact_duplicates = lookup_join(
        valid_vectors, distinct_vectors.where("copies > 1"), ["embedding"]
    ).drop("embedding")
    members = embeddings.select("vec_id").join(exact_duplicates, "vec_id", "left")
    members = members.withColumn("member", coalesce("member", "vec_id"))
    component = coalesce("component", "member")
    return lookup_join(members, member_stats, ["member"], "left").select(
        "vec_id",
        (or_zero("links") + or_zero(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _tune_lattice_hash(distinct_vectors: DataFrame, max_distance: float) -> LatticeHash:
    """Tune the hash on sampled vectors of the most common length, since vectors of different lengths never collide."""
    num_vectors = distinct_vectors.count()
    if not num_vectors:
        return LatticeHash()
    sample = (
        distinct_vectors.where(
            pmod(xxhash64("member"), lit(num_vectors)) < TUNING_SAMPLE_SIZE
        )
        .toArrow()
        .sort_by("member")
    )
    lengths = pc.list_value_length(sample["embedding"]).to_numpy()
    tuning_vectors = (
        sample["embedding"]
        .filter(lengths == np.bincount(lengths).argmax())
        .combine_chunks()
    )
    return tune_lattice_hash(
        _normalize_vectors(tuning_vectors), num_vectors, max_distance
    )


def _cells(vectors: DataFrame, lattice: LatticeHash, max_distance: float) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length_group in (
                batch.filter(lengths == length) for length in np.unique(lengths)
            ):
                for start in range(0, len(length_group), _VECTOR_BATCH_SIZE):
                    rows = length_group.slice(start, _VECTOR_BATCH_SIZE)
                    cells = lattice.cells(
                        _normalize_vectors(rows["embedding"]), max_distance
                    )
                    offsets = np.arange(len(rows) + 1) * cells[0].size
                    cell_lists = pa.ListArray.from_arrays(offsets, cells.ravel())
                    yield pa.record_batch(
                        {"member": rows["member"], "cells": cell_lists}
                    )

    return vectors.mapInArrow(hash_partition, "member long, cells array<long>")


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as L2-normalised matrix rows, zero-padding shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_similar_pairs(
    batch: pa.RecordBatch, candidate_mask: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = _normalize_vectors(batch["embedding"])
    return np.nonzero(candidate_mask & (unit_vectors @ unit_vectors.T >= min_cosine))


def _compute_links(
    batch: pa.RecordBatch,
    candidate_mask: np.ndarray,
    lattice: LatticeHash,
    min_cosine: float,
) -> pa.RecordBatch:
    """Return each linked member with its link count and the smallest member reachable from it within this batch."""
    left, right = _find_similar_pairs(batch, candidate_mask, min_cosine)
    cells = batch["cells"].flatten().to_numpy().reshape(len(batch), lattice.tables, -1)
    is_first_collision = (
        _first_collision_cell(cells, left, right) == batch["bucket"].to_numpy()[left]
    )
    left = left[is_first_collision]
    right = right[is_first_collision]

    member_ids = batch["member"].to_numpy()
    copies = batch["copies"].to_numpy()
    linked_ids, peers = smallest_reachable(member_ids[left], member_ids[right])
    link_counts = np.zeros(len(linked_ids), np.int64)
    for src, dst in ((left, right), (right, left)):
        np.add.at(
            link_counts, np.searchsorted(linked_ids, member_ids[src]), copies[dst]
        )
    return pa.record_batch({"member": linked_ids, "links": link_counts, "peer": peers})


def _first_collision_cell(
    cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the first cell in which each pair collides. Counting it only there deduplicates pairs without a shuffle."""
    first_cells = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    for table in range(cells.shape[1]):
        for resident, probe in ((left, right), (right, left)):
            home_cells = cells[resident[pending], table, 0]
            collides = (cells[probe[pending], table] == home_cells[:, None]).any(axis=1)
            first_cells[pending[collides]] = home_cells[collides]
            pending = pending[~collides]
    return first_cells
