"""Distributed byte-pair encoding for texts of any length, producing the same ids as tokenizing each text whole.

A long text is split recursively at its midpoint, regardless of token boundaries, and the leaves are encoded in
parallel across the cluster. They are then merged pairwise up the tree. A split only affects nearby tokens, so a window
around each boundary is re-encoded, doubling in size until it matches the tokens on both sides (based on Berglund and
van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from starledger.functions.numbers import ColumnOrName, or_zero
from starledger.llm.texts import (
    WordCache,
    map_texts,
    cache_per_task,
    split_words,
    read_vocabulary_file,
)

LEAF_CHARS = 32_768
# Initial window radius in characters, well above the length of a special token or a regex lookahead.
_INITIAL_RADIUS = 64
# Number of consecutive tokens a window must share with the adjacent span before they can be spliced.
_MIN_MATCHING_TOKENS = 4
_ENCODED_AT_ONCE, _DECODED_AT_ONCE = 8192, 256
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Bpe:
    """A `tokenizers` file, by default `word_bpe_49k.json` in `TOKENIZER_DIR`. Executors need not have the file."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = spark.sparkContext.broadcast(
            read_vocabulary_file(path, "word_bpe_49k.json")
        )
        self._codec = cache_per_task(lambda: Codec(definition.value))

    def encode(
        self,
        docs_df: DataFrame,
        keep_columns: Sequence[str] = ("doc_id",),
        leaf_chars: int = LEAF_CHARS,
        packed: bool = False,
        round_trip: bool = False,
    ) -> DataFrame:
        """Return `keep_columns` and the `token_ids` of `text`, without added special tokens, truncation or padding.

        The ids are an array or, if `packed`, little-endian unsigned 32-bit integers in one binary value. `round_trip`
        adds `decoded_text`, avoiding the second Python worker that a separate `decode` call would need.

        Each input row produces one output row, including duplicates and rows with null keys. Null and empty texts
        produce no ids. Other columns are ignored.
        """
        get_codec = self._codec
        docs_df = docs_df.select(struct(*keep_columns).alias("kept"), "text")
        is_long = or_zero(F.length("text")) > leaf_chars
        output_ddl = f"token_ids {'binary' if packed else 'array<int>'}{', decoded_text string' if round_trip else ''}"

        def build_output_columns(ids: pa.Array) -> dict[str, pa.Array]:
            decoded = {"decoded_text": get_codec().decode(ids)} if round_trip else {}
            return {"token_ids": _pack_token_ids(ids) if packed else ids, **decoded}

        def split_texts(texts: pa.Array) -> list[pa.Array]:
            return [
                pa.array(
                    [split_into_leaves(text, leaf_chars) for text in texts.to_pylist()],
                    pa.list_(pa.string()),
                )
            ]

        def merge_leaves(leaves: pa.Table) -> pa.Table:
            leaves = leaves.sort_by("leaf")
            spans = map(
                EncodedSpan, leaves["text"].to_pylist(), leaves["ids"].to_numpy()
            )
            ids = pa.array(
                [concat_spans(list(spans), get_codec().encode_one).ids], _TOKEN_IDS_TYPE
            )
            return pa.table(
                {
                    "kept": leaves["kept"][:1],
                    **build_output_columns(ids),
                    "rows": leaves["rows"][:1],
                }
            )

        long_docs_df = docs_df.where(is_long).withColumn("digest", xxhash64("text"))
        split_df = map_texts(long_docs_df, "text", split_texts, "leaves array<string>")
        leaves_df = split_df.select(
            "kept", "digest", posexplode("leaves").alias("leaf", "text")
        )
        # This shuffle distributes each text's leaves across the cluster and lets duplicate rows be encoded once.
        deduped_df = leaves_df.groupBy(*leaves_df.columns).agg(count("*").alias("rows"))
        encoded_df = map_texts(
            deduped_df,
            "text",
            lambda texts: [get_codec().encode(texts)],
            "ids array<int>",
            keep_text=True,
        )
        schema = f"{docs_df.select('kept').schema.toDDL()}, {output_ddl}, rows long"
        merged_df = encoded_df.groupBy("kept", "digest").applyInArrow(
            merge_leaves, schema
        )
        long_result_df = merged_df.withColumn(
            "rows", explode(sequence(lit(1), "rows"))
        ).drop("rows")
        short_result_df = map_texts(
            docs_df.where(~is_long),
            "text",
            lambda texts: build_output_columns(get_codec().encode(texts)).values(),
            output_ddl,
        )
        return short_result_df.union(long_result_df).select(
            "kept.*", *short_result_df.columns[1:]
        )

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode token ids to text, including special tokens. Null or empty arrays decode to an empty string."""
        get_codec = self._codec

        def decode_batch(ids: pa.Array) -> pa.Array:
            return get_codec().decode(ids)

        return arrow_udf(decode_batch, "string")(token_ids)


class Codec:
    """Per-task tokenizer. If it discards whitespace, words are independent, so their encodings are cached."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids, *word_ids = self._encode_whole(
            pa.array([" a \t\n\v\f\r, b ", "a", ",", "b"])
        ).to_pylist()
        self._words = WordCache() if probe_ids == sum(word_ids, []) else None
        self._tokens = None

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._words is None:
            return self._encode_whole(texts)
        words, offsets = split_words(texts)
        ids = self._words(words, self._encode_whole)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        texts = [
            self._decode(ids[start : start + _DECODED_AT_ONCE])
            for start in range(0, len(ids), _DECODED_AT_ONCE)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _decode(self, ids: pa.Array) -> pa.Array:
        ids = ids.fill_null([])
        if self._tokenizer.decoder is not None:
            return pa.array(
                self._tokenizer.decode_batch(
                    ids.to_pylist(), skip_special_tokens=False
                ),
                pa.string(),
            )
        # Without a decoder, a tokenizer joins its tokens with spaces.
        if self._tokens is None:
            self._tokens = pa.array(
                map(
                    self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
                )
            )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten())), " "
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        ids = []
        for start in range(0, len(texts), _ENCODED_AT_ONCE):
            batch = (
                texts[start : start + _ENCODED_AT_ONCE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.chunked_array(ids, _TOKEN_IDS_TYPE).combine_chunks()


class EncodedSpan(NamedTuple):
    """A span of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    return split_into_leaves(text[: len(text) // 2], leaf_chars) + split_into_leaves(
        text[len(text) // 2 :], leaf_chars
    )


def concat_spans(
    spans: Sequence[EncodedSpan], encode: Callable[[str], np.ndarray]
) -> EncodedSpan:
    """Merge consecutive spans into the encoding of their concatenated text."""
    if len(spans) == 1:
        return spans[0]
    middle = len(spans) // 2
    return _merge_spans(
        concat_spans(spans[:middle], encode),
        concat_spans(spans[middle:], encode),
        encode,
    )


def _merge_spans(
    left: EncodedSpan, right: EncodedSpan, encode: Callable[[str], np.ndarray]
) -> EncodedSpan:
    text = left.text + right.text
    boundary = len(left.text)
    radius = _INITIAL_RADIUS
    while True:
        start = max(boundary - radius, 0)
        end = min(boundary + radius, len(text))
        # Unicode normalization can reorder a run of combining marks of any length, so include the whole run.
        while start > 0 and unicodedata.category(text[start]).startswith("M"):
            start -= 1
        while end < len(text) and unicodedata.category(text[end]).startswith("M"):
            end += 1
        window_ids = encode(text[start:end])
        left_splice = (
            _find_splice_point(left.ids, encode(text[start:boundary]), window_ids)
            if start > 0
            else (0, 0)
        )
        right_splice = (
            _find_splice_point(
                right.ids[::-1], encode(text[boundary:end])[::-1], window_ids[::-1]
            )
            if end < len(text)
            else (0, 0)
        )
        if left_splice and right_splice:
            (keep_left, skip_head), (keep_right, skip_tail) = left_splice, right_splice
            ids = [
                left.ids[:keep_left],
                window_ids[skip_head : len(window_ids) - skip_tail],
                right.ids[len(right.ids) - keep_right :],
            ]
            return EncodedSpan(text, np.concatenate(ids))
        radius *= 2


def _find_splice_point(
    span_ids: np.ndarray, half_window_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return how many span ids to keep and how many window ids to skip, or None if the encodings do not match.

    All three arrays are ordered toward the boundary. `half_window_ids` encodes only the window's text on this side.
    It shares a prefix with the window, since both start at the same position, and a suffix with the span. All three
    encodings match where that prefix and suffix overlap.
    """
    suffix_length = _common_prefix_length(half_window_ids[::-1], span_ids[::-1])
    skip_count = len(half_window_ids) - suffix_length
    return (
        (len(span_ids) - suffix_length, skip_count)
        if _common_prefix_length(half_window_ids, window_ids)
        >= skip_count + _MIN_MATCHING_TOKENS
        else None
    )


def _pack_token_ids(ids: pa.Array) -> pa.Array:
    flat_ids = ids.values.to_numpy().astype("<u4")
    return pa.array(
        [
            flat_ids[start:end].tobytes()
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.binary(),
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())
