"""Find substrings shared between the parts of a host without shuffling every substring.

A substring's anchor is the minimum hash of its half-length n-grams, i.e. a minimizer (Roberts et al., 2004).
Equal substrings have equal anchors, so there are no false negatives, and adjacent substrings usually share an anchor,
so there are far fewer anchors than substrings. Different substrings can also share one, which only adds counting work.

Each part requests the counts of its keys (anchors or substrings) in the other parts. The sorted keys are delta-encoded
and compressed, and the responses preserve their order, so each key is shuffled only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starledger.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    run_offsets,
    sliding_reduce,
)

COUNT_REQUEST_SCHEMA = (
    "host string, part long, bucket long, size long, keys binary, counts binary"
)
_COUNT_RESPONSE_SCHEMA = (
    "host string, part long, bucket long, size long, elsewhere binary"
)
_CODEC = "zstd"


def compute_anchors(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor of each window of `length` tokens, stored in the upper 32 of 64 bits."""
    ngram_size = (length + 1) // 2
    return (
        sliding_reduce(
            np.minimum, ngram_hashes(tokens, ngram_size), length - ngram_size + 1
        )
        << 32
    )


def build_count_requests(
    part: pa.Table, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Range-partition a part's ascending, distinct keys and their local counts into its host's `buckets`."""
    bucket = ((keys >> 33) + (1 << 30)) * part["buckets"][0].as_py() >> 31
    offsets = run_offsets(bucket)
    starts = offsets[:-1]
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = keys[starts]
    id_columns = {
        name: pa.repeat(part[name][0], len(starts)) for name in ("host", "part")
    }
    payload = {
        "size": np.diff(offsets),
        "keys": _compress_int64_lists(deltas, offsets),
        "counts": _compress_int64_lists(counts, offsets),
    }
    return pa.table({**id_columns, "bucket": bucket[starts], **payload})


def answered(asked: DataFrame) -> DataFrame:
    """Return a response for each row from `build_count_requests`, labeled with its `host` and `part`."""
    return asked.groupBy("host", "bucket").applyInArrow(
        _build_count_responses, _COUNT_RESPONSE_SCHEMA
    )


def merge_count_responses(responses: pa.Table) -> np.ndarray:
    """Merge all responses for one part, returning each of its keys' total count in the other parts."""
    return _decompress_int64_lists(responses.sort_by("bucket"), "elsewhere")


def _build_count_responses(bucket: pa.Table) -> pa.Table:
    offsets = lengths_to_offsets(bucket["size"].to_numpy())
    counts = _decompress_int64_lists(bucket, "counts")
    prefix_sums = lengths_to_offsets(_decompress_int64_lists(bucket, "keys"))
    _, key_ids = np.unique(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        return_inverse=True,
    )
    other_counts = np.bincount(key_ids, counts).astype(np.int64)[key_ids] - counts
    return bucket.select(["host", "part", "bucket", "size"]).append_column(
        "elsewhere", _compress_int64_lists(other_counts, offsets)
    )


def _compress_int64_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each int64 list after a byte shuffle that groups bytes of equal significance."""
    codec = pa.Codec(_CODEC)
    byte_matrix = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    buffers = (
        byte_matrix[start:end].T.tobytes() for start, end in zip(offsets, offsets[1:])
    )
    return pa.array(
        [codec.compress(buffer, asbytes=True) for buffer in buffers], pa.binary()
    )


def _decompress_int64_lists(table: pa.Table, column: str) -> np.ndarray:
    codec = pa.Codec(_CODEC)
    sized_buffers = zip(table[column].to_pylist(), table["size"].to_pylist())
    byte_matrices = (
        np.frombuffer(codec.decompress(buffer, 8 * size), np.uint8).reshape(8, size)
        for buffer, size in sized_buffers
    )
    return np.frombuffer(
        b"".join(matrix.T.tobytes() for matrix in byte_matrices), "<i8"
    )
