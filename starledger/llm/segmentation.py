"""A vectorized forward algorithm that sums over all segmentations of words into vocabulary pieces."""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from starledger.llm.texts import join_words

# Words longer than this are processed individually, in chunks of this many bytes.
CHUNK_BYTES = 512
_BATCH_BYTES = 1 << 18


def read_pieces(ranks_file: bytes) -> list[bytes]:
    """Parse the pieces of a tiktoken ranks file, adding any missing single bytes so every word can be segmented."""
    pieces = [
        base64.b64decode(line.split()[0])
        for line in ranks_file.splitlines()
        if line.strip()
    ]
    return list(
        dict.fromkeys([*filter(None, pieces), *(bytes([byte]) for byte in range(256))])
    )


def build_trie(pieces: Sequence[bytes]) -> np.ndarray:
    """Encode each trie node as `parent_id * 256 + last_byte`. The root's id is -1, and the pieces come first."""
    node_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    for piece in pieces:
        for end in range(1, len(piece)):
            node_ids.setdefault(piece[:end], len(node_ids))
    return np.array(
        [node_ids.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in node_ids]
    )


def log_likelihoods(
    words: pa.Array, trie: pd.Index, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute `Segmentations.log_likelihoods` in batches, for any number of words of any length."""
    result = np.empty(
        (len(words), *log_probabilities.shape[1:]), log_probabilities.dtype
    )
    for rows, lattice in _iter_segmentation_batches(
        words, trie, len(log_probabilities)
    ):
        result[rows] = lattice.log_likelihoods(log_probabilities)
    return result


def expected_counts(
    words: pa.Array, trie: pd.Index, log_probabilities: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute `Segmentations.expected_counts` in batches, for any number of words of any length."""
    batches = _iter_segmentation_batches(words, trie, len(log_probabilities))
    return sum(
        lattice.expected_counts(log_probabilities, counts[rows])
        for rows, lattice in batches
    )


def _iter_segmentation_batches(
    words: pa.Array, trie: pd.Index, pieces: int
) -> Iterator[tuple[np.ndarray, Segmentations | LongWordSegmentations]]:
    lengths = pc.binary_length(words).to_numpy()
    short_rows = np.flatnonzero(lengths <= CHUNK_BYTES)
    for start, end in pairwise(
        run_offsets(np.cumsum(lengths[short_rows]) // _BATCH_BYTES)
    ):
        yield short_rows[start:end], Segmentations(
            words.take(short_rows[start:end]), trie, pieces
        )
    for row in np.flatnonzero(lengths > CHUNK_BYTES):
        yield np.array([row]), LongWordSegmentations(
            words[row].as_py().encode(), trie, pieces
        )


class Segmentations:
    """The segmentation lattice for a batch of words, with a node per byte position and an arc per matching piece."""

    def __init__(self, words: pa.Array, trie: pd.Index, pieces: int):
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._word = offsets_to_segment_ids(offsets)
        has_byte = np.ones(offsets[-1], bool)
        has_byte[self._last] = False
        byte_values = np.frombuffer(join_words(words, b" "), np.uint8)

        start = end = np.flatnonzero(has_byte)
        node = np.full(len(start), -1)
        arcs = [np.empty((3, 0), np.int64)]
        while len(start):
            node = trie.get_indexer(node * 256 + byte_values[end])
            end = end + 1
            matched = np.flatnonzero((node >= 0) & (node < pieces))
            arcs.append(np.stack([start[matched], end[matched], node[matched]]))
            active = np.flatnonzero((node >= 0) & has_byte[end])
            start = start[active]
            end = end[active]
            node = node[active]
        self._start, self._end, self._piece = np.concatenate(arcs, axis=1)

    def pieces_by_place(self, n_positions: int) -> np.ndarray:
        """Return piece ids indexed by [start, length - 1] for the first `n_positions` positions, or -1 for no match."""
        piece_ids = np.full((len(self._word), (self._end - self._start).max()), -1)
        piece_ids[self._start, self._end - self._start - 1] = self._piece
        return piece_ids[:n_positions]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all its segmentations, for each column of `log_probabilities`."""
        return self._sweep(self._start, self._end, self._first, log_probabilities)[
            self._last
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under a single model, weighting the words by `frequencies`."""
        forward = self._sweep(self._start, self._end, self._first, log_probabilities)
        backward = self._sweep(self._end, self._start, self._last, log_probabilities)
        word_ids = self._word[self._start]
        log_joint = (
            forward[self._start] + log_probabilities[self._piece] + backward[self._end]
        )
        posteriors = np.exp(log_joint - forward[self._last][word_ids])
        return np.bincount(
            self._piece, posteriors * frequencies[word_ids], len(log_probabilities)
        )

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        origins: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Return, for each position, the log of the total probability of all paths from its word's origin."""
        scores = np.ascontiguousarray(scores)
        totals = np.full((len(self._word), *scores.shape[1:]), -np.inf, scores.dtype)
        totals[origins] = 0
        distance = np.abs(target - origins[self._word[target]])
        length = np.abs(target - source)
        # Arcs are already ordered by length. Equal-length arcs never share a target, so their updates are vectorized.
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max(initial=0))), kind="stable"
        )
        for start, end in pairwise(run_offsets(distance[order], length[order])):
            arcs = order[start:end]
            incoming = totals.take(source[arcs], axis=0) + scores.take(
                self._piece[arcs], axis=0
            )
            current = totals.take(target[arcs], axis=0)
            totals[target[arcs]] = np.maximum(current, incoming) + np.log(
                1 + np.exp(-np.abs(current - incoming))
            )
        return totals


class LongWordSegmentations:
    """Chunked `Segmentations` for one long word. Holds one chunk's arcs at a time and carries sums between chunks."""

    def __init__(self, word: bytes, trie: pd.Index, pieces: int):
        self._word = word
        self._trie = trie
        self._pieces = pieces
        self._reach = 0
        nodes = parents = trie.to_numpy() // 256
        while len(nodes):
            nodes = parents[nodes[nodes >= 0]]
            self._reach = self._reach + 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        return deque(self._forward(log_probabilities), maxlen=1)[0][-1:]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        forward = list(self._forward(log_probabilities))
        counts = np.zeros(len(log_probabilities))
        backward = np.full(len(self._word) + self._reach + 1, -np.inf)
        backward[len(self._word)] = 0
        for start, chunk_forward in reversed(list(zip(count(0, CHUNK_BYTES), forward))):
            piece_ids, suffix_scores = self._arcs(start, log_probabilities)
            for position in reversed(range(start, start + len(piece_ids))):
                suffix_scores[position - start] += backward[
                    position + 1 : position + 1 + piece_ids.shape[1]
                ]
                backward[position] = np.logaddexp.reduce(
                    suffix_scores[position - start]
                )
            posteriors = np.exp(
                chunk_forward[:-1, None] + suffix_scores - forward[-1][-1]
            )
            np.add.at(counts, piece_ids[piece_ids >= 0], posteriors[piece_ids >= 0])
        return counts * frequencies[0]

    def _forward(self, log_probabilities: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each chunk's forward log probabilities at every position, including its end."""
        carry = np.zeros((1, *log_probabilities.shape[1:]))
        for start in range(0, len(self._word), CHUNK_BYTES):
            _, scores = self._arcs(start, log_probabilities)
            totals = np.full((len(scores) + self._reach + 1, *carry.shape[1:]), -np.inf)
            totals[: len(carry)] = carry
            for position, arc_scores in enumerate(scores):
                target_totals = totals[position + 1 : position + 1 + len(arc_scores)]
                np.logaddexp(
                    target_totals, totals[position] + arc_scores, out=target_totals
                )
            yield totals[: len(scores) + 1]
            carry = totals[len(scores) :]

    def _arcs(
        self, start: int, log_probabilities: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the pieces that start in a chunk, wherever they end, by position and length."""
        chunk = self._word[start : start + CHUNK_BYTES + self._reach]
        piece_ids = Segmentations(
            pa.array([chunk]), self._trie, self._pieces
        ).pieces_by_place(min(CHUNK_BYTES, len(chunk)))
        scores = log_probabilities[piece_ids].astype(np.float64)
        scores[piece_ids < 0] = -np.inf
        return piece_ids, scores
