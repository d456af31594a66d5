"""Tests for token counting. All texts in this module are synthetic."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starledger import Star
from starledger.llm.queries import document_token_counts
from starledger.llm.token_counts import (
    HuggingFaceCounter,
    SentencePieceCounter,
    count_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder, create_df, values

PIECES = "piece_bpe_32k.model"
JSON_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\r\t▁.'é漢😀1́\x00İ",
    "  ",
    " the",
    "ing",
    "'s",
    "<s>",
    "</s>",
    "<unk>",
    "<|endoftext|>",
    " a b",
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def reference_token_counts(name: str, texts: list[str | None]) -> list[int]:
    """Count the tokens in each text with the tokenizer's own library, without chunking."""
    if name.endswith(".model"):
        tokenizer = SentencePieceProcessor(model_file=str(get_tokenizer_path(name)))
        return [len(tokenizer.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


def reference_token_count_rows(rows: list[tuple]) -> list[tuple]:
    counts = reference_token_counts(PIECES, [text for _, text in rows])
    return [
        (doc_id, len((text or "").encode()), count, count > 4096)
        for (doc_id, text), count in zip(rows, counts)
    ]


def test_query_matches_tokenizer_library_on_edge_cases(spark):
    long_text = generate_text(1, 60_000)
    rows = [*enumerate([*EDGE_CASE_TEXTS, " " * 70_000, "1" * 4095, "1" * 4096])]
    rows += [
        (3, "again"),
        (3, long_text),
        (3, long_text),
        (3, long_text[1:]),
        (None, long_text),
        (None, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows)
    ).selectExpr("*", "'x' AS n_tokens")
    actual = document_token_counts(spark, Star(spark, documents=docs)).collect()
    assert_same_rows(actual, reference_token_count_rows(rows))
    assert {(4096, False), (4097, True)} <= {
        (row.n_tokens, row.over_limit) for row in actual
    }
    assert document_token_counts(
        spark, Star(spark, documents=documents(spark, []))
    ).isEmpty()


def test_query_matches_tokenizer_library_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    assert_same_rows(
        document_token_counts(spark, get_data_folder("sf0.01")).collect(),
        reference_token_count_rows(rows),
    )


@pytest.mark.parametrize("name", [PIECES, *JSON_FILES])
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed)) for seed in range(150)
    ]
    counts_df = count_tokens(
        documents(spark, texts), str(get_tokenizer_path(name)), part_chars=1
    )
    assert values(counts_df, "doc_id", "n_tokens") == list(
        enumerate(reference_token_counts(name, texts))
    )


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 3000), "漢字かな" * 5000, "0123456789" * 2000, "word\n" * 4000],
    ids=len,
)
def test_long_texts_are_split_in_any_script(text):
    chunks = SentencePieceCounter(get_tokenizer_path(PIECES).read_bytes()).split(
        text, 500
    )
    assert (
        chunks[0] + "".join(chunk[1:] for chunk in chunks[1:]) == text
        and max(map(len, chunks)) < 520
    )


@pytest.mark.parametrize("name", JSON_FILES)
def test_split_respects_pre_tokenizer_and_keeps_unsplittable_runs_intact(name):
    chunks = HuggingFaceCounter(get_tokenizer_path(name).read_bytes()).split(
        f"{'x' * 900} one two", 4
    )
    assert chunks == ["x" * 900, "x one", "e two"]
