import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from starledger.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    order_minhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, keyed, get_executed_plan, values


def chained_hash(*parts: bytes) -> int:
    """Reproduce Spark's multi-column `xxhash64`, which seeds each value's hash with the previous hash."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def reference_min_kmer_tuples(text: str | None) -> list[list[int]]:
    """Return the two lowest-ranked k-mers in each of 64 permutations, ranking all k-mers by brute force."""
    hashes = [struct.pack("<Q", chained_hash(word.encode())) for word in words(text)]
    kmers = [
        chained_hash(*hashes[start : start + 5])
        for start in range(max(len(hashes) - 4, 1))
    ]
    permutations = [[] for _ in range(64)]
    occurrences = Counter()
    for position, kmer in enumerate(kmers):
        truncated_hash = kmer % 2**63 >> 30 << 30
        occurrence_hash = (
            chained_hash(
                struct.pack("<Q", truncated_hash),
                struct.pack("<i", occurrences[truncated_hash]),
                bytes(4),
            )
            % 2**63
            >> 30
        )
        occurrences[truncated_hash] += 1
        for step in range(64):
            permutations[
                ((occurrence_hash >> 27) + step * (occurrence_hash >> 21 | 1)) % 64
            ].append((step, occurrence_hash % 2**21, position))
    signed_kmers = [kmer - 2**64 * (kmer >= 2**63) for kmer in kmers]
    return [
        [
            signed_kmers[position]
            for position in sorted(position for *_, position in sorted(permutation)[:2])
        ]
        for permutation in permutations
    ]


def test_order_minhash_matches_reference_min_kmer_tuples(spark):
    texts = [
        None,
        "a b",
        "la " * 300,
        "a b c d e f " * 40,
        *(generate_text(size, size) for size in [*range(5, 120, 4), 900]),
    ]
    df = create_df(
        spark,
        "text string, tuples array<array<long>>",
        [(text, reference_min_kmer_tuples(text)) for text in texts],
    )
    expected = transform("tuples", lambda kmers: F.hash(kmers))
    assert all(
        is_match
        for (is_match,) in df.select(order_minhash("text") == expected).collect()
    )


def test_similarity_decreases_with_edited_reordered_or_repeated_text(spark):
    first = generate_text(1, 500)
    second = generate_text(2, 500)
    phrase = generate_text(3, 10) + " "
    original = f"{first} {second}"
    pairs = {
        "respaced": (original, original.replace(" ", "\n\t")),
        "one word": (original, f"{first} new {second}"),
        "swapped": (original, f"{second} {first}"),
        "half": (original, f"{first} {generate_text(4, 500)}"),
        "unrelated": (original, generate_text(5, 1000)),
        "repeated": (phrase * 10, phrase * 30),
        "unspaced": (
            "".join(map(chr, range(0x4E00, 0x4F00))),
            "".join(map(chr, range(0x4E00, 0x4F08))),
        ),
    }
    df = create_df(
        spark,
        "name string, one string, other string",
        [(name, *pair) for name, pair in pairs.items()],
    )
    similarity = keyed(
        df.withColumn(
            "near", signature_similarity(order_minhash("one"), order_minhash("other"))
        ),
        "name",
        "near",
    )
    assert similarity["respaced"] == 1 and similarity["unrelated"] == 0
    assert (
        similarity["one word"]
        > 0.85
        > similarity["swapped"]
        > 0.3
        > similarity["half"]
        > 0
    )
    assert 0 < similarity["repeated"] < 0.3 and similarity["unspaced"] > 0.8


@pytest.mark.parametrize(
    "letters", ["กขคงจฉชซญดตถทนบปผพฟมยรลวสหอ", "ACGT"], ids=["Thai", "genome"]
)
def test_similarity_stays_high_after_single_character_edit_in_unspaced_text(
    spark, letters
):
    text, unrelated_text = (
        "".join(random.Random(seed).choices(letters, k=5000)) for seed in (1, 2)
    )
    df = create_df(
        spark,
        "text string, edited string, other string",
        [(text, f"{text[:2500]}x{text[2501:]}", unrelated_text)],
    )
    original, edited, unrelated = map(order_minhash, df.columns)
    edited_similarity, unrelated_similarity = df.select(
        signature_similarity(original, edited),
        signature_similarity(original, unrelated),
    ).first()
    assert edited_similarity > 0.8 and unrelated_similarity < 0.5


def test_edge_case_texts_get_full_length_signatures_without_python_udfs(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 30_000)])
    )
    result_df = docs_df.select(
        "doc_id", signature_to_hex(order_minhash("text")).alias("print")
    )
    signatures = keyed(result_df, "doc_id", "print")
    assert {len(bytes.fromhex(signature)) for signature in signatures.values()} == {256}
    assert (
        signatures[0] == signatures[1] == signatures[2]
        and len(set(signatures.values())) == len(signatures) - 2
    )
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "Exchange")
        if operator in get_executed_plan(result_df)
    ]
    assert values(documents(spark, []).select(order_minhash("text"))) == []


def test_tuple_count_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        order_minhash("text", tuples=48)
