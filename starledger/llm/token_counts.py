"""Exact token counts for texts of any length. Python workers return counts, never token ids.

Each task encodes texts in batches of roughly equal byte size, so memory use does not depend on text length. Long texts
are split at boundaries that no token can span, and the parts are distributed across the cluster. Each part after the
first overlaps the previous one by one character, whose token count is then subtracted. This way, anything a tokenizer
does at the start of a text, such as adding a prefix space, is counted only once.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starledger.llm.texts import map_texts, cache_per_task, read_vocabulary_file
from starledger.session import shuffle_partitions
from starledger.sources.workspace import stored

PART_CHARS = 32_768
# Context on each side used to validate a split point; much longer than a special token or a regex lookahead.
_PROBE_CHARS = 64
# SentencePiece's whitespace symbol.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_BOUNDARY = re.compile(r"(?<=\w) (?=\w)")


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    keep: tuple[str, ...] = ("doc_id",),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Return the `keep` columns with the UTF-8 size (`n_bytes`) and token count (`n_tokens`) of `text`.

    `tokenizer` is the path of a SentencePiece model or a `tokenizers` file ending in `.json`, and defaults to
    `piece_bpe_32k.model` in `TOKENIZER_DIR`. The file is broadcast, so executors do not need a copy. Counts match the
    library's result for the whole text, without added special tokens, truncation or padding. A span with no safe split
    point is encoded in one piece.

    Returns one row per input row, including duplicate rows and rows with null or duplicate keys. Null and empty texts
    have a count of 0. Other columns are ignored.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary_file(tokenizer, "piece_bpe_32k.model")
    )
    counter_cls = (
        HuggingFaceCounter if str(tokenizer).endswith(".json") else SentencePieceCounter
    )
    get_counter = cache_per_task(lambda: counter_cls(model_broadcast.value))

    def count_or_split(texts: pa.Array) -> list:
        split_texts = [
            get_counter().split(text, part_chars) for text in _decode_texts(texts)
        ]
        counts = get_counter().lengths(
            [parts[0] if len(parts) == 1 else "" for parts in split_texts]
        )
        pending_parts = pa.array(
            [parts if len(parts) > 1 else None for parts in split_texts],
            pa.list_(pa.string()),
        )
        return [
            pc.binary_length(texts).cast(pa.int64()),
            pa.array(counts, mask=np.array(pending_parts.is_valid())),
            pending_parts,
        ]

    def count_parts(texts: pa.Array) -> list:
        parts = _decode_texts(texts)
        return [
            get_counter().lengths(parts),
            get_counter().lengths([part[0] for part in parts]),
        ]

    texts = docs.select(struct(*keep).alias("kept"), "text")
    scanned = map_texts(
        texts,
        "text",
        count_or_split,
        "n_bytes long, n_tokens long, parts array<string>",
    )
    # Materialize so that the generated row ids stay stable across task retries.
    scanned = stored(
        scanned.withColumn("row", monotonically_increasing_id()), "token_counts"
    )

    parts = scanned.select(
        "row", "kept", "n_bytes", posexplode("parts").alias("part", "text")
    )
    repartitioned = parts.repartition(
        shuffle_partitions(docs.sparkSession), "row", "part"
    )
    part_counts = map_texts(
        repartitioned, "text", count_parts, "tokens long, overlap long"
    )
    net_tokens = col("tokens") - when(col("part") > 0, col("overlap")).otherwise(0)
    long_docs = part_counts.groupBy("row", "kept", "n_bytes").agg(
        F.sum(net_tokens).alias("n_tokens")
    )
    short_docs = scanned.where(isnotnull("n_tokens")).select(*long_docs.columns)
    return short_docs.union(long_docs).select("kept.*", "n_bytes", "n_tokens")


class TokenCounter(ABC):
    """Base class for executor-side tokenizer wrappers that count tokens and split long texts."""

    @abstractmethod
    def lengths(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text, encoding the whole batch in one call."""

    @abstractmethod
    def _boundaries(self, text: str, start: int) -> Iterator[int]:
        """Yield candidate split points from `start` onward: positions that the tokenizer's rules let no token span."""

    def split(self, text: str, part_chars: int) -> list[str]:
        """Split `text` at the first safe boundary after every `part_chars` characters, with a one-character overlap."""
        split_points = [0]
        while split_points[-1] + part_chars < len(text):
            safe_points = (
                pos
                for pos in self._boundaries(text, split_points[-1] + part_chars)
                if self._holds(text, pos)
            )
            split_points.append(next(safe_points, len(text)))
        return [
            text[max(start - 1, 0) : end]
            for start, end in pairwise([*split_points, len(text)])
            if start < end
        ] or [""]

    def _holds(self, text: str, pos: int) -> bool:
        """Check that splitting at `pos` preserves the local token count; a special token or unknown-character run may span it."""
        before = text[max(pos - _PROBE_CHARS, 0) : pos]
        after = text[pos : pos + _PROBE_CHARS]
        whole, left, right, overlap = self.lengths(
            [before + after, before, before[-1] + after, before[-1]]
        )
        return whole == left + right - overlap


class SentencePieceCounter(TokenCounter):
    """SentencePiece token counter. In any script, two characters are never merged unless they are adjacent in some piece."""

    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=model_bytes)

    def lengths(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(
            map(len, self._model.encode(texts, num_threads=1)), np.int64, len(texts)
        )

    def _boundaries(self, text: str, start: int) -> Iterator[int]:
        for pos in range(start, len(text)):
            pair = text[pos - 1 : pos + 1]
            escaped = pair.replace(" ", _SPACE_MARKER)
            if escaped not in self._joined_pairs and self._model.normalize(
                pair + "a"
            ).endswith(escaped + "a"):
                yield pos

    @cached_property
    def _joined_pairs(self) -> set[str]:
        pieces = self._model.id_to_piece(
            [
                piece_id
                for piece_id in range(len(self._model))
                if not self._model.is_byte(piece_id)
            ]
        )
        return {left + right for piece in pieces for left, right in pairwise(piece)}


class HuggingFaceCounter(TokenCounter):
    """Hugging Face token counter. Tokens never span a pre-tokenizer boundary, which usually falls before a space."""

    def __init__(self, model_bytes: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()

    def lengths(self, texts: list[str]) -> np.ndarray:
        encodings = self._model.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(map(len, encodings), np.int64, len(texts))

    def _boundaries(self, text: str, start: int) -> Iterator[int]:
        pre_tokenizer = self._model.pre_tokenizer
        for pos in (
            (match.start() for match in _WORD_BOUNDARY.finditer(text, start))
            if pre_tokenizer
            else ()
        ):
            if any(
                end == 1
                for _, (_, end) in pre_tokenizer.pre_tokenize_str(
                    text[pos - 1 : pos + 2]
                )
            ):
                yield pos


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]
