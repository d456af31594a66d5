"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact anchor-point similarity join.

The codewords of a covering code serve as anchors (Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy joins
using MapReduce", 2012). Every value is within the covering radius of an anchor, so all values within a threshold of it
are within radius + threshold of that anchor. Replicating each value to all anchors in that range therefore co-locates
every matching pair.

A single code over all 64 bits would need about 10,000 copies of each fingerprint for a threshold of 3. However, a
matching pair differs by at most half the threshold in one of its halves. Each half is therefore covered separately by
the perfect Hamming code of length 31, which has radius 1 and 67 million anchors. This needs 31 copies on average and
has no false negatives.

The copies are shuffled once. Within an anchor's bucket, a fingerprint is compared only with those for which it is the
nearest anchor, and the `hamming` module limits the number of comparisons as buckets grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from starledger.llm.arrays import lengths_to_offsets, concat_ranges, sums
from starledger.llm.buckets import rebatch_by_group
from starledger.llm.frames import hint_hash_join_if_small
from starledger.llm.hamming import block_masks, candidate_pairs
from starledger.llm.texts import map_texts, iter_ngrams, split_words
from starledger.operators.graph import connected_components, smallest_reachable
from starledger.operators.joins import lookup_join
from starledger.sources.workspace import stored

HASH_SEED = 42
# Bucket size above which a skewed anchor is split across tasks, and the expected sample size used to detect it.
MEMBERS_PER_PART, _SAMPLED_MEMBERS = 50_000, 64
_ROWS_AT_ONCE, _VERDICT_BYTES = 32_768, 64
_CODE_LENGTH = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents by the SimHash of `text`, returning `doc_id`, the 64-bit `fingerprint` and `component_id`.

    See `link_fingerprints` for the definition of `component_id`. ASCII letters are lowercased, and every shingle is
    hashed with XXH64, including duplicates. A bit is set if more than half the shingle hashes set it, so a tie gives 0.
    A text shorter than `shingle_words` is a single shingle. Null texts and texts without words have fingerprint 0,
    which is clustered like any other. Long texts are never truncated. Returns one row per input row, so empty input
    gives empty output. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    fingerprints = map_texts(
        texts,
        "text",
        lambda batch: [_compute_fingerprints(batch, shingle_words)],
        "fingerprint long",
    )
    return link_fingerprints(stored(fingerprints, "simhashes"), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_by_simhash` cluster, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id belong to no cluster, and are dropped only as
    such exact duplicates.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    duplicates = clusters.groupBy("doc_id").agg(
        coalesce(F.max("component_id") < col("doc_id"), lit(False)).alias("goes"),
        F.count("*").alias("rows"),
    )
    duplicates = stored(duplicates.where("goes OR rows > 1"), "near_duplicates")
    to_drop = hint_hash_join_if_small(
        duplicates.where("goes"), _VERDICT_BYTES * duplicates.count()
    )
    deduped = docs.join(to_drop, docs["doc_id"] == duplicates["doc_id"], "left_anti")
    return (
        deduped
        if duplicates.where("NOT goes").isEmpty()
        else deduped.dropDuplicates(["doc_id", "text"])
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    members_per_part: int = MEMBERS_PER_PART,
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each connected component of fingerprints.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and are deduplicated before
    comparison. A row with a null id adds no edges: it gets the component of a document with the same fingerprint, or
    null if there is none.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "The distance must be from 0 to 7 bits; beyond that, a fingerprint needs over 10,000 anchors."
        )
    with_id = fingerprints.where(col("doc_id").isNotNull())
    distinct = with_id.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("member")
    )
    distinct = stored(distinct, "distinct_simhashes")
    entries, split_rounds = assign_anchor_buckets(
        distinct, max_distance, members_per_part
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["bucket"], _ROWS_AT_ONCE):
            bucket, member, is_nearest, bits = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for left, right in candidate_pairs(
                bucket, is_nearest, bits, max_distance, split_rounds
            ):
                distance = np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64))
                is_match = (distance > 0) & (distance <= max_distance)
                forest = smallest_reachable(
                    member[left[is_match]], member[right[is_match]]
                )
                yield pa.record_batch(list(forest), names=["left", "right"])

    partitioned = entries.repartition("bucket").sortWithinPartitions("bucket")
    # Two Python operators in one stage would double each executor's workers, which live for the rest of the session.
    edges = stored(
        partitioned.mapInArrow(find_edges, "left long, right long"), "simhash_links"
    )
    components = connected_components(edges).toDF("member", "component")
    labels = distinct.join(components, "member", "left")
    labels = labels.select(
        "fingerprint", coalesce("component", "member").alias("component_id")
    )
    return lookup_join(fingerprints, labels, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def assign_anchor_buckets(
    fingerprints: DataFrame, max_distance: int, members_per_part: int
) -> tuple[DataFrame, int]:
    """Replicate each `member` and its `fingerprint` to every nearby `bucket`, flagging nearest anchors as `resident`.

    A bucket is an anchor, or a sub-bucket of a skewed one. Also returns the number of rounds used to split skewed buckets.
    """
    entries = _explode_by_anchor(fingerprints, max_distance // 2)
    stride = max(members_per_part // _SAMPLED_MEMBERS, 1)
    for split_round in count():
        sample_counts = (
            entries.where(xxhash64("fingerprint") % stride == 0)
            .groupBy("bucket")
            .count()
        )
        skewed = stored(
            sample_counts.where(col("count") * stride > members_per_part),
            "crowded_anchors",
        )
        if skewed.isEmpty():
            return entries, split_round
        masks = map(lit, block_masks(max_distance, split_round).tolist())
        sub_buckets = array(
            *[
                xxhash64("bucket", mask, mask.bitwiseAND(col("fingerprint")))
                for mask in masks
            ]
        )
        buckets = explode(
            when(isnotnull("count"), sub_buckets).otherwise(array("bucket"))
        )
        entries = (
            lookup_join(entries, skewed, ["bucket"], "left")
            .withColumn("bucket", buckets)
            .select(*entries.columns)
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.minimum(np.diff(offsets), shingle_words)
    counts = np.diff(offsets) - lengths + (lengths > 0)
    shingles = iter_ngrams(
        words, concat_ranges(offsets[:-1], counts), np.repeat(lengths, counts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", counts.sum()
    )
    shingle_offsets = lengths_to_offsets(counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for byte_index, byte in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            is_set = 2 * sums((byte >> bit) & 1, shingle_offsets) > counts
            fingerprints |= is_set.astype(np.uint64) << np.uint64(8 * byte_index + bit)
    return fingerprints.view(np.int64)


def _explode_by_anchor(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Emit one row per fingerprint and anchor within covering radius + `threshold` of either half.

    The syndrome of a bit string is the XOR of the 1-based positions of its set bits, and is 0 for an anchor. Nearby
    anchors are therefore found by applying only the few bit-flip masks that have the same syndrome as the bit string.
    """
    flips = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(_COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(_CODE_LENGTH), weight):
            flips[np.bitwise_xor.reduce(np.array(bits, int) + 1)].append(
                sum(1 << bit for bit in bits)
            )
    masks = [
        sum(1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    syndrome = sum(
        bit_count(col("half").bitwiseAND(mask)) % 2 * (1 << check)
        for check, mask in enumerate(masks)
    )
    flips_by_syndrome = array(
        *[expr(f"array({', '.join(map(str, flip_masks))})") for flip_masks in flips]
    )

    # The bit just above the code bits distinguishes the anchors of the two halves.
    code_mask = (1 << _CODE_LENGTH) - 1
    halves = [
        shiftright("fingerprint", 32 * side).bitwiseAND(code_mask)
        + (side << _CODE_LENGTH)
        for side in (0, 1)
    ]
    with_halves = fingerprints.withColumn("half", explode(array(*halves)))
    with_flips = with_halves.withColumn("flip", explode(flips_by_syndrome[syndrome]))
    is_nearest = (bit_count("flip") <= _COVERING_RADIUS).alias("resident")
    return with_flips.select(
        expr("half ^ flip").alias("bucket"), "member", is_nearest, "fingerprint"
    )
