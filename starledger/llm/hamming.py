"""Find 64-bit fingerprint pairs within a Hamming distance, avoiding all-pairs comparison in large buckets.

By the pigeonhole principle, if the bits are partitioned into `max_distance + 1` blocks, any pair within that distance
matches on at least one whole block. A bucket can therefore be split by each block's value in turn, and recursively with
a different partition of the bits, without losing any such pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from starledger.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)

# Approximate cost of assigning a member to a sub-bucket, measured in comparisons.
_SPLIT_COST = 4
_PAIR_BATCH_SIZE = 1 << 19


def block_masks(max_distance: int, seed: int) -> np.ndarray:
    """Return the block masks of a seeded random bit partition. Each block draws evenly from both 32-bit halves."""
    rng = np.random.default_rng(seed)
    num_blocks = max_distance + 1
    bits = np.int64(1) << np.concatenate(
        [rng.permutation(32), 32 + rng.permutation(32)]
    )
    return np.array(
        [np.bitwise_or.reduce(bits[block::num_blocks]) for block in range(num_blocks)]
    )


def candidate_pairs(
    bucket_ids: np.ndarray,
    is_resident: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
    seed: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs, covering each resident and all its bucket's members within the distance.

    Two non-residents are never paired. Buckets are split recursively, using successive seeds starting at `seed`, for as
    long as splitting reduces the estimated cost.
    """
    stack = [(np.arange(len(bucket_ids)), _factorize(bucket_ids), seed)]
    while stack:
        rows, group_ids, seed = stack.pop()
        comparisons = np.bincount(group_ids, is_resident[rows])[group_ids]
        should_split = comparisons > (max_distance + 1) * _SPLIT_COST
        if should_split.any():
            split_rows, parent_ids = rows[should_split], group_ids[should_split]
            keys = (
                np.column_stack([parent_ids, fingerprints[split_rows] & mask]).ravel()
                for mask in block_masks(max_distance, seed)
            )
            children = [_factorize(ngram_hashes(key, 2)[::2]) for key in keys]
            cost_after_split = sum(
                np.bincount(child, is_resident[split_rows])[child] + _SPLIT_COST
                for child in children
            )
            reduces_cost = (
                np.bincount(parent_ids, comparisons[should_split] - cost_after_split)[
                    parent_ids
                ]
                > 0
            )
            stack += [
                (split_rows[reduces_cost], child[reduces_cost], seed + 1)
                for child in children
                if reduces_cost.any()
            ]
            should_split[np.flatnonzero(should_split)] = reduces_cost
        is_final = (
            ~should_split & (comparisons > 0) & (np.bincount(group_ids)[group_ids] > 1)
        )
        yield from _pair_residents_with_members(
            rows[is_final], group_ids[is_final], is_resident
        )


def _pair_residents_with_members(
    rows: np.ndarray, group_ids: np.ndarray, is_resident: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(group_ids)
    rows = rows[order]
    offsets = run_offsets(group_ids[order])
    resident_rows = rows[is_resident[rows]]
    resident_groups = offsets_to_segment_ids(offsets)[is_resident[rows]]
    starts = offsets[resident_groups]
    sizes = np.diff(offsets)[resident_groups]
    for lo, hi in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // _PAIR_BATCH_SIZE)
    ):
        yield np.repeat(resident_rows[lo:hi], sizes[lo:hi]), rows[
            concat_ranges(starts[lo:hi], sizes[lo:hi])
        ]


def _factorize(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]
