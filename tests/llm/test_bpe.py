import hashlib
import os
import random
import struct
import weakref

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starledger.llm.bpe import Bpe, Codec, EncodedSpan, concat_spans, split_into_leaves
from starledger.llm.queries import token_digests
from starledger.llm.texts import read_vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder, create_df, keyed, values

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Synthetic fragments that are hard to split: contractions, special tokens, combining marks, Hangul jamo, and long runs.
EDGE_CASE_FRAGMENTS = [
    *"a ab the 's 're !' ! 7 <|endoftext|> é İ Σ 😀 漢".split(),
    *"\u0301\u0316\u1100\u1161\u11a8 \n",
]


def awkward_text(seed: int) -> str:
    rng = random.Random(seed)
    fragments = rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 8))
    return "".join(
        rng.choice(fragments) * rng.choice([1, 1, 1, 1, 2, 3, 150]) for _ in range(60)
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_concat_spans_matches_full_text_encoding_for_any_split(name):
    encode = Codec(read_vocabulary_file(None, name)).encode_one
    for seed in range(120):
        text = (
            awkward_text(seed)
            if seed % 4
            else generate_text(seed, 300).replace(" ", " " * (seed % 8 > 0))
        )
        leaves = [
            EncodedSpan(leaf, encode(leaf))
            for leaf in split_into_leaves(text, 40 + 3 * seed)
        ]
        assert concat_spans(leaves, encode).ids.tolist() == encode(text).tolist(), seed


def test_concat_spans_reencodes_only_small_windows_for_typical_text():
    encode = Codec(read_vocabulary_file(None, TOKENIZERS[0])).encode_one
    lengths = []

    def encode_spy(text: str):
        lengths.append(len(text))
        return encode(text)

    text = generate_text(1, 4000) + generate_text(2, 4000).replace(" ", "")
    concat_spans(
        [EncodedSpan(leaf, encode(leaf)) for leaf in split_into_leaves(text, 2000)],
        encode_spy,
    )
    assert 0 < max(lengths) <= 256


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_tokenizer_on_edge_cases_and_duplicates(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    bpe = Bpe(spark, get_tokenizer_path(name))
    rows = list(enumerate([*EDGE_CASE_TEXTS, *map(awkward_text, range(20))]))
    rows += [
        (None, generate_text(1, 900)),
        (None, generate_text(2, 900)),
        (50, generate_text(1, 900)),
        (50, generate_text(1, 900)),
        (3, "one"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_df(spark, "doc_id long, text string", rows)),
        leaf_chars=1500,
    )
    expected_ids = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("decoded", bpe.decode("token_ids")).collect(),
        [
            (doc_id, token_ids, tokenizer.decode(token_ids, skip_special_tokens=False))
            for doc_id, token_ids in expected_ids
        ],
    )


def test_codec_is_freed_immediately_when_unreferenced():
    codec = Codec(read_vocabulary_file(None, TOKENIZERS[0]))
    codec.decode(codec.encode(pa.array(["some words"])))
    codec_ref = weakref.ref(codec)
    del codec
    assert codec_ref() is None


def test_handles_empty_input_and_null_or_empty_token_ids(spark):
    bpe = Bpe(spark)
    assert values(bpe.encode(documents(spark, []))) == []
    assert values(
        create_df(spark, "ids array<int>", [(None,), ([],)]).select(bpe.decode("ids"))
    ) == [("",), ("",)]


def test_token_digests_match_tokenizer_on_sample_documents(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZERS[0]))
    expected = {}
    for row in load_sample_rows("documents", "sf0.001"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[row["doc_id"]] = (
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )
    result_df = token_digests(spark, get_data_folder("sf0.001"))
    assert (
        keyed(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
