import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starledger import Star
from starledger.llm.hamming import candidate_pairs
from starledger.llm.queries import simhash_duplicates
from starledger.llm.simhash import (
    assign_anchor_buckets,
    drop_near_duplicates,
    link_fingerprints,
)
from tests.by_hand import components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, keyed, values


def reference_fingerprint(text: str | None) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        b" ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_duplicate_groups(
    fingerprints: list[int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(enumerate(fingerprints), 2)
    groups = components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if (a ^ b).bit_count() <= max_distance
    )
    return {doc_id: groups.get(doc_id, doc_id) for doc_id in range(len(fingerprints))}


def test_query_matches_all_pairs_reference_on_sample_and_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "É",
        "é",
        generate_text(1, 20_000),
        generate_text(1, 19_990),
    ]
    texts += [row["text"] for row in load_sample_rows("documents", "sf0.001")]
    fingerprints = [reference_fingerprint(text) for text in texts]
    result_df = simhash_duplicates(
        spark, Star(spark, documents=with_conflicting_columns(documents(spark, texts)))
    )
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in reference_duplicate_groups(fingerprints, 3).items()
    }
    assert keyed(result_df, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize("distance", [3, 4])
def test_finds_all_pairs_regardless_of_bit_positions_or_anchor_skew(
    spark, as_on_a_cluster, distance
):
    rng, fingerprints = random.Random(distance), []
    for pair in range(400):
        base = rng.getrandbits(64)
        bit_positions = rng.choice(
            [range(64), range(32), range(32, 64), [0, 30, 31, 32, 62, 63]]
        )
        fingerprints += [
            base,
            base
            ^ sum(1 << bit for bit in rng.sample(bit_positions, distance + pair % 2)),
        ]
    fingerprints += [rng.getrandbits(18) << 32 for _ in range(150)]
    rows = [
        (doc_id, bits - 2**64 * (bits >= 2**63))
        for doc_id, bits in enumerate(fingerprints)
    ]
    result_df = link_fingerprints(
        create_df(spark, "doc_id long, fingerprint long", rows),
        distance,
        members_per_part=32,
    )
    assert keyed(result_df, "doc_id", "component_id") == reference_duplicate_groups(
        fingerprints, distance
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    rows = [
        (7, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, text + " more"),
        (4, None),
        (5, ""),
        (None, text),
    ]
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and values(deduped_df, "doc_id") == [
        3,
        4,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash_duplicates(
        spark, Star(spark, documents=documents(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("members", [10_000, 40_000, 160_000])
def test_comparisons_per_fingerprint_stay_bounded_as_anchor_bucket_grows(members):
    rng = np.random.default_rng(members)
    bits = rng.integers(0, 1 << 32, members)
    is_indexed = np.arange(members) % 16 == 0
    # Each indexed fingerprint is followed by a probe at Hamming distance 3.
    bits[1::16] = bits[::16] ^ (
        1 << rng.integers(0, [10, 11, 11], (members // 16, 3)) + [0, 10, 21]
    ).sum(axis=1)
    left, right = map(
        np.concatenate,
        zip(*candidate_pairs(np.zeros(members, np.int64), is_indexed, bits, 3)),
    )
    assert is_indexed[left].all() and len(left) < 40 * members
    assert set(left[right == left + 1]) == set(np.flatnonzero(is_indexed))


def test_skewed_anchor_is_split_across_buckets_with_fourfold_replication(spark):
    fingerprints_df = spark.range(3000).selectExpr(
        "id AS member", "shiftleft(xxhash64(id), 32) AS fingerprint"
    )
    split_df, split_rounds = assign_anchor_buckets(
        fingerprints_df, 3, members_per_part=256
    )
    unsplit_df, _ = assign_anchor_buckets(fingerprints_df, 3, members_per_part=10_000)
    assert split_rounds == 1 and split_df.count() == unsplit_df.count() + 3 * 3000
    assert (
        max(
            values(
                split_df.groupBy("bucket").count().select("count").distinct(), "count"
            )
        )
        < 256
    )
