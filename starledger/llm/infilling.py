"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), which trains a left-to-right model to infill.

Each text is split into prefix, middle and suffix, and the middle is moved to the end. Split points are measured in
units and located using `chunks`. Each task keeps its own cache of chunk summaries, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations, product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from starledger.functions.numbers import ColumnOrName, column
from starledger.llm.chunks import UNITS, ChunkedTexts, ChunkSummaryCache
from starledger.llm.texts import slice_batches

_ADDED_COLUMNS_SCHEMA = (
    "text string, form string, n_units long, prefix_chars long, middle_chars long"
)


class FimMarkers(NamedTuple):
    """Sentinel strings inserted before the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def fill_in_middle(
    docs: DataFrame,
    unit: str = "code_point",
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    markers: FimMarkers = FimMarkers(),
) -> DataFrame:
    """Apply FIM to `text` and add `form`, `n_units`, `prefix_chars` and `middle_chars` (the last two in code points).

    `percent` of the documents are split at two uniformly sampled unit boundaries (`code_point`, `word` or `line`).
    Of these, `suffix_first_percent` use the `spm` form and the others `psm`. The remaining documents are `plain`:
    unchanged, with null lengths. Texts that contain a marker also stay plain, since they could not be restored.
    `restore_text` is the inverse.

    Sampling uses the SHA-256 of the seed and `doc_id`, so it is deterministic across duplicate rows and reruns; a null
    id is hashed as an empty string. Returns one row per input row. Null text is treated as empty and stays plain, texts
    are never truncated, and equal split points give an empty middle. Other columns are preserved unless their names
    collide with the four added columns.
    """
    if unit not in UNITS:
        raise ValueError(f"Unknown unit {unit}; choose from {', '.join(UNITS)}")
    _validate_markers(markers)
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    first_draw, second_draw, fim_draw, form_draw = (
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    text = coalesce("text", lit(""))
    is_plain = (text == "") | (fim_draw % 100 >= percent)
    for marker in markers:
        is_plain |= text.contains(marker)
    form = (
        when(is_plain, "plain")
        .when(form_draw % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )

    added_columns = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA).names
    passthrough = struct("*").dropFields(*added_columns).alias("others")
    with_draws = docs.select(
        passthrough,
        text.alias("text"),
        form.alias("form"),
        array(first_draw, second_draw).alias("draws"),
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = ChunkSummaryCache(UNITS[unit])
        return (
            _apply_fim_to_batch(batch, cache, markers)
            for batch in slice_batches(batches, "text")
        )

    return with_draws.mapInArrow(
        transform_batches,
        f"{with_draws.select('others').schema.toDDL()}, {_ADDED_COLUMNS_SCHEMA}",
    ).select("others.*", *added_columns)


def restore_text(
    text: ColumnOrName, form: ColumnOrName, markers: FimMarkers = FimMarkers()
) -> Column:
    """Reconstruct the original text from the `text` and `form` produced by `fill_in_middle`."""

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return substring_index(substring_index(text, end_marker, 1), start_marker, -1)

    prefix, suffix, middle = markers
    middle_text = substring_index(text, middle, -1)
    return (
        when(
            column(form) == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            column(form) == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(column(text))
    )


def _apply_fim_to_batch(
    batch: pa.RecordBatch, cache: ChunkSummaryCache, markers: FimMarkers
) -> pa.RecordBatch:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    chunked = ChunkedTexts(texts, cache)
    marker_bytes = dict(zip("psm", map(str.encode, markers)))
    prefixes = [None] * len(texts)
    middles = [None] * len(texts)
    for row, (text, form, draws) in enumerate(
        zip(texts, batch["form"].to_pylist(), batch["draws"].to_pylist())
    ):
        if form != "plain":
            start, end = sorted(
                chunked.end_of(row, draw % (chunked.units[row] + 1)) for draw in draws
            )
            spans = {"p": text[:start], "m": text[start:end], "s": text[end:]}
            texts[row] = b"".join(marker_bytes[key] + spans[key] for key in form)
            prefixes[row], middles[row] = spans["p"], spans["m"]
    return pa.record_batch(
        {
            "others": batch["others"],
            "text": _to_string_array(texts),
            "form": batch["form"],
            "n_units": chunked.units,
            "prefix_chars": pc.utf8_length(_to_string_array(prefixes)).cast(pa.int64()),
            "middle_chars": pc.utf8_length(_to_string_array(middles)).cast(pa.int64()),
        }
    )


def _to_string_array(encoded: list[bytes | None]) -> pa.Array:
    return pa.array(encoded, pa.binary()).view(pa.string())


def _validate_markers(markers: FimMarkers) -> None:
    """Reject nested or overlapping markers, which could match across a span boundary and break restoration."""
    is_nested = any(marker in other for marker, other in permutations(markers, 2))
    suffix_pairs = (
        (marker[start:], other)
        for marker, other in product(markers, repeat=2)
        for start in range(1, len(marker))
    )
    if is_nested or any(other.startswith(suffix) for suffix, other in suffix_pairs):
        raise ValueError(
            "No marker may lie within another, or end as any of them begins."
        )
