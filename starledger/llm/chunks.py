"""Count and locate text units (code points, words or lines) using content-defined chunking with cached summaries.

A rolling gear hash (Xia et al., "FastCDC", 2016) places chunk boundaries based on the last few bytes, so a passage is
split into the same chunks in every text that contains it, regardless of offset. Summaries are cached by chunk content.
Their prefix sums give a text's unit count and identify the chunk in which a given unit ends.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starledger.llm.arrays import lengths_to_offsets, concat_ranges

# Whether a unit starts at a UTF-8 byte, given the previous byte. A text's first byte always starts a unit.
UnitStartPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# A word includes its trailing whitespace, and a line includes its line feed.
UNITS: dict[str, UnitStartPredicate] = {
    "code_point": lambda prev_byte, byte: byte & 0xC0 != 0x80,
    "word": lambda prev_byte, byte: _IS_SPACE[prev_byte] & ~_IS_SPACE[byte],
    "line": lambda prev_byte, byte: prev_byte == ord("\n"),
}

WINDOW_BYTES = 32
MEAN_CHUNK_BYTES = 256
MAX_CHUNK_BYTES = 4096
# A task clears its summary cache once the cached chunks exceed this total size.
REMEMBERED_BYTES = 16 << 20
_HASH_BLOCK_BYTES = 1 << 18
_GEAR_TABLE = np.random.default_rng(0).integers(0, 1 << 32, 256, np.uint32)


class ChunkSummary(NamedTuple):
    """The number of unit starts after a chunk's first byte, plus the edge bytes needed to detect starts at boundaries."""

    inner_units: int
    first_byte: int
    last_byte: int


class ChunkSummaryCache:
    """Cache of summaries keyed by chunk content. Lookups compare the full chunk, so hash collisions are harmless."""

    def __init__(self, unit: UnitStartPredicate, max_bytes: int = REMEMBERED_BYTES):
        self.unit, self.hits, self.misses = unit, 0, 0
        self._known = {}
        self._size = 0
        self._limit = max_bytes

    def summary(self, chunk: bytes) -> ChunkSummary:
        if cached := self._known.get(chunk):
            self.hits += 1
            return cached
        if self._size > self._limit:
            self._known, self._size = {}, 0
        self.misses, self._size = self.misses + 1, self._size + len(chunk)
        self._known[chunk] = ChunkSummary(
            np.count_nonzero(_inner_unit_starts(chunk, self.unit)), chunk[0], chunk[-1]
        )
        return self._known[chunk]


class ChunkedTexts:
    """A batch of texts indexed by cumulative unit counts over their chunks. `units` holds each text's unit count."""

    def __init__(self, texts: list[bytes], cache: ChunkSummaryCache):
        self._unit = cache.unit
        self._data = b"".join(texts)
        self._offsets = lengths_to_offsets([len(text) for text in texts])
        self._edges = find_chunk_boundaries(self._data, self._offsets)
        summaries = [
            cache.summary(self._data[start:end])
            for start, end in pairwise(self._edges.tolist())
        ]
        inner_units, first_bytes, last_bytes = (
            np.array(summaries, np.int64).reshape(-1, len(ChunkSummary._fields)).T
        )

        first_chunks = np.searchsorted(self._edges, self._offsets)
        self._opens_unit = self._unit(np.roll(last_bytes, 1), first_bytes)
        self._opens_unit[first_chunks[first_chunks < len(first_bytes)]] = True
        self._before_chunk = lengths_to_offsets(inner_units + self._opens_unit)
        self._before_text = self._before_chunk[first_chunks]
        self.units = np.diff(self._before_text)

    def end_of(self, text_index: int, num_units: int) -> int:
        """Return the byte offset at which a text's first `num_units` units end. Scans at most one chunk."""
        if num_units == self.units[text_index]:
            return self._offsets[text_index + 1] - self._offsets[text_index]
        target_unit = self._before_text[text_index] + num_units
        chunk_index = self._before_chunk.searchsorted(target_unit, "right") - 1
        start = self._edges[chunk_index]
        inner_index = (
            target_unit
            - self._before_chunk[chunk_index]
            - self._opens_unit[chunk_index]
        )
        if inner_index >= 0:
            start += (
                1
                + np.flatnonzero(
                    _inner_unit_starts(
                        self._data[start : self._edges[chunk_index + 1]], self._unit
                    )
                )[inner_index]
            )
        return start - self._offsets[text_index]


def find_chunk_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk boundary offsets of concatenated texts. Each text is chunked independently of its neighbours."""
    cuts = np.concatenate(
        [
            offsets[:0],
            *(
                _find_cut_candidates(data, start)
                for start in range(0, len(data), _HASH_BLOCK_BYTES)
            ),
        ]
    )
    text_start = offsets[np.searchsorted(offsets, cuts, "right") - 1]
    cuts = cuts[cuts - text_start >= WINDOW_BYTES]
    # Keep only the first of a run of closely spaced cut points, which can occur in periodic text.
    boundaries = np.union1d(offsets, cuts[np.diff(cuts, prepend=0) >= WINDOW_BYTES])
    chunk_counts = -(-np.diff(boundaries) // MAX_CHUNK_BYTES)
    return np.append(
        np.repeat(boundaries[:-1], chunk_counts)
        + concat_ranges(0 * chunk_counts, chunk_counts) * MAX_CHUNK_BYTES,
        boundaries[-1],
    )


def _find_cut_candidates(data: bytes, start: int) -> np.ndarray:
    """Return the end offsets of the windows that start in this block and hash below the cut threshold."""
    hashes = _GEAR_TABLE.take(
        np.frombuffer(
            data[start : start + _HASH_BLOCK_BYTES + WINDOW_BYTES - 1], np.uint8
        )
    )
    span = 1
    while span < WINDOW_BYTES:
        hashes = (hashes[:-span] << span) + hashes[span:]
        span = 2 * span
    return start + WINDOW_BYTES + np.flatnonzero(hashes < (1 << 32) // MEAN_CHUNK_BYTES)


def _inner_unit_starts(chunk: bytes, unit: UnitStartPredicate) -> np.ndarray:
    values = np.frombuffer(chunk, np.uint8)
    return unit(values[:-1], values[1:])
