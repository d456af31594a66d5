"""Extract the main text of web pages by removing substrings shared across pages of the same host.

The tags and words of a host's pages are concatenated, and a suffix array finds long substrings that occur on multiple
pages. A host too large for one task is salted into parts, which does not affect the result. The parts exchange anchors
to find substrings they may share, each part counts those on its own pages, and the totals are sent only to the parts
that contain the substring. A part therefore never sends or receives more counts than it has tokens, at any host size.

This gives each block a page count, which `html_body` uses to keep the page's unique runs. Repetition alone cannot
identify user comments or the menu of a single-page host, so markup hints are used as well.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
)

from starledger.functions.numbers import or_zero
from starledger.llm.anchors import (
    COUNT_REQUEST_SCHEMA,
    compute_anchors,
    answered,
    merge_count_responses,
    build_count_requests,
)
from starledger.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sliding_reduce,
    sums,
)
from starledger.llm.frames import salt_groups
from starledger.llm.html_blocks import TAGS, cut_page
from starledger.llm.html_body import DECLARED, KEPT, REPEATED, Block, classify_blocks
from starledger.llm.suffix_array import find_shared_substrings
from starledger.llm.texts import hash_words, map_texts, split_words
from starledger.sources.workspace import stored

# A block is repeated if shared substrings cover at least this fraction of it, which tolerates a date or a counter.
COVERAGE_THRESHOLD = 0.8
# A substring is shared if it occurs on at least this many pages of a host, regardless of host size.
MIN_SHARED_PAGES = 2
PAGES_PER_PART = 256
# Every part writes to every bucket of its host. To limit fan-out, once there are enough buckets for parallelism, each
# bucket takes the keys of several full parts.
ENOUGH_BUCKETS, PARTS_PER_BUCKET = 32, 4

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_CODEC = "zstd"
_SEGMENT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "element": pa.int32(),
        "family": pa.int32(),
        "is_links": pa.bool_(),
    }
)
_PAGE_TYPE = pa.struct(
    {
        "pieces": pa.list_(_SEGMENT_TYPE),
        "parents": pa.list_(pa.int32()),
        "hints": pa.list_(pa.int8()),
    }
)
_SEGMENTS_SCHEMA = (
    "texts binary, elements array<int>, families array<int>, links array<boolean>"
)
_ELEMENT_TREE_SCHEMA = "parents array<int>, hints array<tinyint>"


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    min_share: float = 0.0,
    bytes_per_part: int = 4 << 20,
) -> DataFrame:
    """Map `page_id`, `url` and `html` to `page_id`, `url`, `text`, `n_repeated_blocks` and `n_declared_blocks`.

    `text` contains the retained blocks in page order, separated by blank lines. A block is dropped as repeated if it
    is covered by substrings of at least `min_tokens` tokens that occur on two or more of its host's pages. To keep
    rare repeats, set `min_share` to the fraction of the host's pages on which such a substring must also occur.
    The page body is located around the main unique run (the first on ties). Because articles are reposted, revised and
    quoted, the body keeps its prose and drops only generic containers (and, without an `<article>`, edge blocks) that
    occur on more pages than the body does. A block is dropped as declared if the markup places it in boilerplate,
    comments or a teaser, or outside the body's article.

    Returns one row per input row, including duplicates. Null or textless HTML yields an empty string. Pages without a
    URL are treated as one host. Pages are never truncated. Other columns are ignored.
    """
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    host_stats = stored(_compute_host_stats(pages, min_share, bytes_per_part), "hosts")
    salted = salt_groups(pages, host_stats, "host", by=["page_id", "url", "html"])
    parsed = map_texts(
        salted, "html", _parse_pages, f"{_SEGMENTS_SCHEMA}, {_ELEMENT_TREE_SCHEMA}"
    )
    # All three passes reuse the same shuffle, so the pages are parsed and shuffled only once.
    by_part = parsed.groupBy("host", "part")
    anchor_responses = answered(
        by_part.applyInArrow(
            lambda part: _request_anchor_counts(part, min_tokens), COUNT_REQUEST_SCHEMA
        )
    )
    cogrouped = by_part.cogroup(anchor_responses.groupBy("host", "part"))
    substring_responses = answered(
        cogrouped.applyInArrow(
            lambda part, responses: _request_substring_counts(
                part, responses, min_tokens
            ),
            COUNT_REQUEST_SCHEMA,
        )
    )
    all_responses = anchor_responses.withColumn("on_anchors", lit(True)).union(
        substring_responses.select("*", lit(False))
    )
    id_schema = pages.select("page_id", "url").schema.toNullable().toDDL()
    return by_part.cogroup(all_responses.groupBy("host", "part")).applyInArrow(
        lambda part, responses: _HostPart(part, min_tokens).main_texts(responses),
        f"{id_schema}, text string, n_repeated_blocks long, n_declared_blocks long",
    )


def _compute_host_stats(
    pages: DataFrame, min_share: float, bytes_per_part: int
) -> DataFrame:
    """Compute each host's minimum page count for a shared substring and its number of parts and buckets."""
    page_count = count("*")
    parts_by_size = or_zero(F.sum(octet_length("html"))) / bytes_per_part
    num_parts = greatest(
        least(ceil(parts_by_size), page_count), ceil(page_count / PAGES_PER_PART)
    )
    return pages.groupBy("host").agg(
        greatest(ceil(page_count * min_share), lit(MIN_SHARED_PAGES)).alias(
            "least_pages"
        ),
        num_parts.alias("parts"),
        least(
            greatest(ceil(parts_by_size / PARTS_PER_BUCKET), lit(ENOUGH_BUCKETS)),
            num_parts,
        ).alias("buckets"),
    )


def _parse_pages(htmls: pa.Array) -> list[pa.Array]:
    """Parse each page into segments. Their text dominates the shuffle size, so it is stored as compressed lines."""
    pages = pa.array(
        [
            cut_page(html.decode(errors="replace"))
            for html in htmls.cast(pa.binary()).to_pylist()
        ],
        _PAGE_TYPE,
    )
    segments, *tree_columns = pages.flatten()
    texts, *segment_columns = (
        pa.ListArray.from_arrays(segments.offsets, field)
        for field in segments.values.flatten()
    )
    codec = pa.Codec(_CODEC)
    page_texts = pc.binary_join(texts, "\n").cast(pa.binary()).to_pylist()
    return [
        pa.array(
            [codec.compress(text + b"\n", asbytes=True) for text in page_texts],
            pa.binary(),
        ),
        *segment_columns,
        *tree_columns,
    ]


def _decompress_segment_texts(pages: pa.Table) -> pa.Array:
    with pa.CompressedInputStream(
        pa.BufferReader(b"".join(pages["texts"].to_pylist())), _CODEC
    ) as stream:
        return pa.array(stream.read().split(b"\n")[:-1], pa.binary()).cast(pa.string())


def _request_anchor_counts(pages: pa.Table, length: int) -> pa.Table:
    """Build count requests for a part's anchors. A host with a single part needs none."""
    anchors = (
        _HostPart(pages, length).anchors()
        if pages["parts"][0].as_py() > 1
        else np.zeros(0, np.int64)
    )
    return build_count_requests(pages, anchors, np.ones_like(anchors))


def _request_substring_counts(
    pages: pa.Table, anchor_responses: pa.Table, length: int
) -> pa.Table:
    substring_counts = (
        _HostPart(pages, length).counted(anchor_responses)
        if len(anchor_responses)
        else np.zeros((2, 0), np.int64)
    )
    return build_count_requests(pages, *substring_counts)


class _HostPart:
    """A subset of one host's pages, concatenated into a single token stream."""

    def __init__(self, pages: pa.Table, length: int):
        self.pages, self.length = pages, length
        self.texts = _decompress_segment_texts(pages)
        self.page_pieces = lengths_to_offsets(
            pc.list_value_length(pages["elements"]).to_numpy()
        )
        words, self.piece_tokens = split_words(self.texts)
        self.page_tokens = self.piece_tokens[self.page_pieces]
        self.tokens = hash_words(words)
        self.substrings = ngram_hashes(self.tokens, length)

    def anchors(self) -> np.ndarray:
        """Return the sorted, distinct anchors within page boundaries. The result is independent of page order."""
        starts = concat_ranges(
            self.page_tokens[:-1],
            np.maximum(np.diff(self.page_tokens) - self.length + 1, 0),
        )
        return np.sort(
            pc.unique(compute_anchors(self.tokens, self.length)[starts]).to_numpy()
        )

    def counted(self, anchor_responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct substrings whose anchors also occur in another part, and their local page counts."""
        shared_anchors = pa.array(
            self.anchors()[merge_count_responses(anchor_responses) > 0]
        )
        starts, page_indices, _ = self._sightings(
            compute_anchors(self.tokens, self.length), shared_anchors
        )
        substrings, substring_indices = np.unique(
            self.substrings[starts], return_inverse=True
        )
        deduped_indices = np.unique(
            substring_indices * len(self.page_tokens) + page_indices
        ) // len(self.page_tokens)
        return substrings, np.bincount(deduped_indices, minlength=len(substrings))

    def main_texts(self, responses: pa.Table) -> pa.Table:
        features = [
            pc.list_flatten(self.pages[name]).to_numpy()
            for name in ("elements", "families", "links")
        ]
        features += [
            np.diff(self.piece_tokens),
            self._pages_of_pieces(self._shared(responses)),
        ]
        is_block = features[0] != TAGS
        blocks = list(map(Block, *(feature[is_block].tolist() for feature in features)))
        block_offsets = lengths_to_offsets(is_block)[self.page_pieces]
        page_trees = zip(
            pairwise(block_offsets),
            self.pages["parents"].to_pylist(),
            self.pages["hints"].to_pylist(),
        )
        labels_by_page = (
            classify_blocks(blocks[start:end], *tree)
            for (start, end), *tree in page_trees
        )
        labels = np.array(
            [label for page_labels in labels_by_page for label in page_labels], np.int8
        )

        kept_texts = self.texts.filter(is_block).filter(labels == KEPT)
        texts_by_page = pa.ListArray.from_arrays(
            lengths_to_offsets(labels == KEPT)[block_offsets], kept_texts
        )
        output_columns = {
            "text": pc.binary_join(texts_by_page, pa.scalar("\n\n", self.texts.type)),
            "n_repeated_blocks": sums(labels == REPEATED, block_offsets),
            "n_declared_blocks": sums(labels == DECLARED, block_offsets),
        }
        return pa.table(
            {
                "page_id": self.pages["page_id"],
                "url": self.pages["url"],
                **output_columns,
            }
        )

    def _shared(self, responses: pa.Table) -> pa.Table:
        """Return shared substrings with their `pages` count: the host total if available, otherwise the local count."""
        min_pages = self.pages["least_pages"][0].as_py()
        starts, page_counts = find_shared_substrings(
            self.tokens, self.page_tokens, self.length, min_pages
        )
        local_shared = pa.table(
            {"substring": self.substrings[starts], "pages": page_counts}
        )
        if not len(responses):
            return local_shared
        substrings, local_counts = self.counted(
            responses.filter(pc.field("on_anchors"))
        )
        total_counts = local_counts + merge_count_responses(
            responses.filter(~pc.field("on_anchors"))
        )
        # Substrings that occur only in this part are already found by the local suffix array.
        cross_part = pa.table({"substring": substrings, "pages": total_counts}).filter(
            (total_counts >= min_pages) & (total_counts > local_counts)
        )
        return pa.concat_tables(
            [
                cross_part,
                local_shared.filter(
                    pc.invert(
                        pc.is_in(local_shared["substring"], cross_part["substring"])
                    )
                ),
            ]
        )

    def _sightings(
        self, keys: np.ndarray, target_keys: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, page index and `target_keys` index of each matching substring that lies within one page."""
        key_indices = pc.index_in(keys, value_set=target_keys).fill_null(-1).to_numpy()
        starts = np.flatnonzero(key_indices >= 0)
        page_indices = np.searchsorted(self.page_tokens, starts, "right") - 1
        within_page = starts + self.length <= self.page_tokens[page_indices + 1]
        return (
            starts[within_page],
            page_indices[within_page],
            key_indices[starts[within_page]].astype(np.int64),
        )

    def _pages_of_pieces(self, shared: pa.Table) -> np.ndarray:
        """Return the highest page count at which shared substrings cover each segment, or 1 if it is not covered."""
        if not len(shared) or not len(self.pages):
            return np.ones(len(self.texts), np.int64)
        starts, _, shared_indices = self._sightings(
            self.substrings, shared["substring"]
        )
        padded_counts = np.ones(len(self.tokens) + self.length - 1, np.int64)
        padded_counts[starts + self.length - 1] = shared["pages"].to_numpy()[
            shared_indices
        ]
        token_page_counts = sliding_reduce(np.maximum, padded_counts, self.length)
        radix = padded_counts.max() + 1
        sorted_keys = np.sort(
            offsets_to_segment_ids(self.piece_tokens) * radix + token_page_counts
        )
        quantile_indices = self.piece_tokens[1:] - np.ceil(
            COVERAGE_THRESHOLD * np.diff(self.piece_tokens)
        ).astype(np.int64)
        return sorted_keys.take(quantile_indices, mode="clip") % radix
