"""Suffix array construction over concatenated page tokens, used to find substrings shared across pages."""

from __future__ import annotations

import numpy as np

from starledger.llm.arrays import offsets_to_segment_ids, run_offsets


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first `depth` tokens, using prefix doubling (Manber and Myers, 1993).

    Returns the start positions of the sorted suffixes, and the offsets of the intervals that share such a prefix.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        intervals = run_offsets(keys[order])
        if prefix_length >= depth or len(intervals) > len(tokens):
            return order, intervals
        ranks = np.empty(len(tokens), np.int64)
        ranks[order] = offsets_to_segment_ids(intervals) + 1
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * len(intervals)
        prefix_length = prefix_length + step
        keys[:-step] += ranks[step:]


def find_shared_substrings(
    tokens: np.ndarray, page_offsets: np.ndarray, length: int, least_pages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a start position and page count for each `length`-token substring found in at least `least_pages` pages."""
    order, intervals = build_suffix_array(tokens, length)
    interval_ids = offsets_to_segment_ids(intervals)
    page_ids = offsets_to_segment_ids(page_offsets)[order]
    is_candidate = (np.diff(intervals)[interval_ids] >= least_pages) & (
        order + length <= page_offsets[page_ids + 1]
    )
    interval_page_keys, first_idx = np.unique(
        (interval_ids * len(page_offsets) + page_ids)[is_candidate], return_index=True
    )
    substring_offsets = run_offsets(interval_page_keys // len(page_offsets))
    starts = order[is_candidate][first_idx[substring_offsets[:-1]]]
    page_counts = np.diff(substring_offsets)
    return starts[page_counts >= least_pages], page_counts[page_counts >= least_pages]
