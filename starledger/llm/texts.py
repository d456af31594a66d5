"""Executor-side text utilities: size-bounded Arrow batches, word splitting and per-word memoization."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starledger.llm.arrays import lengths_to_offsets, run_offsets

Built = TypeVar("Built")

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Target bytes of text per batch. Temporary arrays can use up to about 50x as much memory.
SLICE_BYTES = 1 << 20
# Bytes of distinct words that a task caches results for before the cache is cleared.
REMEMBERED_BYTES = 12 << 20


def read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at `path`, defaulting to `default_name` in `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of a vocabulary, or set TOKENIZER_DIR to the folder with {default_name}."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / default_name).read_bytes()


def cache_per_task(factory: Callable[[], Built]) -> Callable[[], Built]:
    """Return a getter that lazily initializes an expensive object and caches it for the rest of the task."""
    cache = []

    def get() -> Built:
        if not cache:
            cache.append(factory())
        return cache[0]

    return get


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `target_bytes` of text in `column` each. Individual texts are never split."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(starts // target_bytes)):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks, and would otherwise hold on to their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_texts(
    rows: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Iterable],
    added_ddl: str,
    keep_text: bool = False,
) -> DataFrame:
    """Apply `compute` to a text column, treating nulls as empty strings, and append the resulting columns.

    `added_ddl` is the schema of the new columns, which replace existing columns with the same names. The text column
    is dropped unless `keep_text` is set.
    """
    added_schema = StructType.fromDDL(added_ddl)
    rows = rows.drop(*added_schema.names)
    passthrough_indices = [
        i for i, name in enumerate(rows.columns) if keep_text or name != column
    ]
    schema = StructType([*(rows.schema[i] for i in passthrough_indices), *added_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            computed = compute(batch[column].fill_null("").cast(pa.string()))
            yield pa.record_batch(
                [*batch.select(passthrough_indices).columns, *computed],
                names=schema.names,
            )

    return with_positional_names(rows, column).mapInArrow(process_batches, schema)


def with_positional_names(rows: DataFrame, exclude: str) -> DataFrame:
    """Rename all columns except `exclude` by position, so that user column names cannot collide or need quoting."""
    return rows.toDF(
        *[
            name if name == exclude else f"column_{i}"
            for i, name in enumerate(rows.columns)
        ]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    return (
        pieces.values.filter(is_word),
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def join_words(words: pa.Array, separator: bytes) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), separator
    )[0].as_py()


def iter_ngrams(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray | int
) -> Iterator[bytes]:
    """Yield the n-gram of the given length at each start index, as space-separated UTF-8 bytes."""
    text = join_words(words, b" ")
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    return (
        text[start:end]
        for start, end in zip(
            byte_offsets[starts].data, (byte_offsets[starts + lengths] - 1).data
        )
    )


class WordCache:
    """Memoizes a single expensive per-word function, so that each distinct word is computed only once.

    The function is passed on each call rather than stored. It is a bound method of the cache's owner, so storing it
    would create a reference cycle that keeps a finished task's vocabulary in the reused worker until the next GC run.
    """

    def __init__(self):
        self._words = self._results = None

    def __call__(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        if (
            self._words is None
            or self._words.nbytes > REMEMBERED_BYTES
            or self._results.nbytes > 4 * REMEMBERED_BYTES
        ):
            self._words, self._results = words[:0], compute(words[:0])
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._results = pa.concat_arrays([self._results, compute(cache_misses)])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])
