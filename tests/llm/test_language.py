import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from pyspark.sql.functions import col, when

from starledger import Star
from starledger.llm import segmentation, texts
from starledger.llm.language import (
    MAX_SURPRISE,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from starledger.llm.queries import document_languages
from starledger.llm.segmentation import Segmentations, build_trie, read_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, create_df, keyed, values

LABELLED_SCHEMA = "lang string, text string"
# Syllables of two synthetic languages.
NORTH = "sk ör ått ny fj"
SOUTH = "ción que ll ía os"


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    matches = [
        (piece_id, word[len(piece) :])
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
    ]
    return (
        [
            [piece_id, *rest]
            for piece_id, suffix in matches
            for rest in enumerate_segmentations(suffix, pieces)
        ]
        if word
        else [[]]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("north", generate_text(1, 400, NORTH)),
        ("south", generate_text(2, 400, SOUTH)),
        (None, generate_text(3, 50)),
        ("none", "123"),
    ]
    return fit_languages(
        with_conflicting_columns(
            create_df(
                spark, LABELLED_SCHEMA, [*rows, *rows, ("north", None), ("und", "a")]
            )
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    pieces = [
        b"a",
        b"b",
        b"ab",
        b"ba",
        b"aab",
        b"abab",
        b"\xc3",
        b"\xa9",
        "éa".encode(),
    ]
    probs = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 2).T
    words = ["a", "abababaab", "éab", "bbbb", "aabéaé"]
    frequencies = np.array([1, 2, 3, 4, 5])
    lattice = Segmentations(pa.array(words), pd.Index(build_trie(pieces)), len(pieces))

    likelihoods, expected = [], Counter()
    for word, frequency in zip(words, frequencies):
        paths = enumerate_segmentations(word.encode(), pieces)
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            for piece in path:
                expected[piece] += (
                    frequency * probs[path, 0].prod() / likelihoods[-1][0]
                )
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    counts = lattice.expected_counts(np.log(probs[:, 0]), frequencies)
    assert counts == pytest.approx([expected[piece] for piece in range(len(pieces))])


def test_word_cache_resets_do_not_change_results(monkeypatch):
    monkeypatch.setattr(texts, "REMEMBERED_BYTES", 600)
    cache = texts.WordCache()
    for seed in range(10):
        words = generate_text(seed, 10 * seed, "a b c").split()
        assert cache(pa.array(words, pa.string()), pc.utf8_upper).to_pylist() == [
            word.upper() for word in words
        ]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = f"{generate_text(4, 2000, NORTH)} {generate_text(5, 30_000, SOUTH)}"
    docs = with_conflicting_columns(
        documents(
            spark, [generate_text(6, 5, NORTH).upper(), mixed_text, *EDGE_CASE_TEXTS]
        )
    )
    actual = keyed(identify_languages(docs, model), "doc_id", "lang_pred", "score")
    assert model.languages == ["north", "south"]
    assert actual[0] == ("north", pytest.approx(1)) and actual[1] == ("south", 1)
    assert sorted(
        doc_id for doc_id, prediction in actual.items() if prediction == ("und", 0)
    ) == [2, 3, 4, 6]
    assert all(lang == "und" or 0.5 <= score <= 1 for lang, score in actual.values())
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and values(
        filtered_df, "doc_id", "score"
    ) == [(doc_id, "theirs") for doc_id in (0, 1, 5, 7, 8, 9)]


def test_ties_break_alphabetically_and_can_be_filtered_by_min_score(spark):
    tied_model = fit_languages(
        create_df(spark, LABELLED_SCHEMA, [("b", "same words"), ("a", "same words")])
    )
    docs = documents(spark, ["same"])
    assert values(identify_languages(docs, tied_model), "lang_pred", "score") == [
        ("a", 0.5)
    ]
    assert filter_by_language(
        docs, tied_model, min_score=math.nextafter(0.5, 1)
    ).isEmpty()


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = fit_languages(create_df(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, ["words", "1", None])
    assert values(identify_languages(docs, empty_model), "lang_pred") == ["und"] * 3
    assert values(filter_by_language(docs, empty_model), "doc_id") == [0]


def test_identifies_held_out_documents_without_label_leakage(spark):
    labels = {row["doc_id"]: row["lang"] for row in load_sample_rows("documents")}
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    docs = Star(spark, get_data_folder("sf0.01")).as_stored("documents")
    masked_df = docs.withColumn(
        "lang", when(col("doc_id").isin(held_out), "secret").otherwise(col("lang"))
    )
    actual = keyed(
        document_languages(spark, Star(spark, documents=masked_df)), "doc_id"
    )
    assert sorted(doc_id for doc_id, row in actual.items() if row.held_out) == sorted(
        held_out
    )
    assert (
        np.mean([actual[doc_id].lang_pred == labels[doc_id] for doc_id in held_out])
        > 0.95
    )
    assert "secret" not in {row.lang_pred for row in actual.values()}


def reference_forward_backward(
    word: bytes, log_probs: dict[bytes, float]
) -> tuple[float, Counter]:
    """Return a word's log-likelihood and expected piece counts from an unchunked forward-backward pass."""
    offsets = range(len(word) + 1)
    arcs = [
        (start, end)
        for start in offsets
        for end in offsets[start + 1 : start + 40]
        if word[start:end] in log_probs
    ]
    forward = {0: 0.0}
    backward = {len(word): 0.0}
    expected = Counter()
    for start, end in arcs:
        forward[end] = np.logaddexp(
            forward.get(end, -math.inf), forward[start] + log_probs[word[start:end]]
        )
    for start, end in reversed(arcs):
        suffix_log_prob = log_probs[word[start:end]] + backward[end]
        backward[start] = np.logaddexp(backward.get(start, -math.inf), suffix_log_prob)
        expected[word[start:end]] += math.exp(
            forward[start] + suffix_log_prob - forward[len(word)]
        )
    return forward[len(word)], expected


def extract_letter_runs(text: str | None) -> list[bytes]:
    return [
        f" {run}".encode()
        for run in regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())
    ]


@pytest.mark.parametrize("chunk_bytes", [3, 512])
def test_chunked_scoring_of_long_words_matches_unchunked_reference(
    monkeypatch, chunk_bytes
):
    monkeypatch.setattr(segmentation, "CHUNK_BYTES", chunk_bytes)
    pieces = [b"a", b"b", b"ab", b"aab", b"ababab", b"\xc3", b"\xa9", "éa".encode()]
    log_probs = np.log(np.random.default_rng(2).dirichlet(np.ones(len(pieces))))
    trie = pd.Index(build_trie(pieces))
    words = ["ab" * 512, "b", "".join(random.Random(1).choices("abé", k=1000))]
    log_likelihoods, counts = zip(
        *(
            reference_forward_backward(word.encode(), dict(zip(pieces, log_probs)))
            for word in words
        )
    )
    assert segmentation.log_likelihoods(
        pa.array(words), trie, log_probs
    ) == pytest.approx(log_likelihoods)
    actual = segmentation.expected_counts(
        pa.array(words), trie, log_probs, np.full(3, 2)
    )
    assert actual == pytest.approx(
        [2 * sum(counts, Counter())[piece] for piece in pieces]
    )


def test_query_matches_reference_fit_and_predict(spark):
    syllables = {"one": "ba de ki", "other": "ba de de lo"}
    rows = [
        (seed, lang, generate_text(seed, 2, syllables[lang]))
        for seed, lang in enumerate([*syllables] * 12 + ["one"] * 3)
    ]
    rows += [
        (30, "one", generate_text(1, 200, "ba de lo").replace(" ", "")),
        (31, None, "Bade, lode!"),
        (32, "one", None),
    ]
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 3 != 1]
    pieces = read_pieces(
        texts.read_vocabulary_file(None, "byte_bpe_multi_50k.tiktoken")
    )
    log_joints = []
    for language in syllables:
        train_texts = [text for _, lang, text in train_rows if lang == language]
        log_probs = dict.fromkeys(pieces, -math.log(len(pieces)))
        for _ in range(2):
            counts = sum(
                (
                    reference_forward_backward(run, log_probs)[1]
                    for text in train_texts
                    for run in extract_letter_runs(text)
                ),
                Counter(),
            )
            total = counts.total() + 0.02 * len(pieces)
            log_probs = {
                piece: math.log((counts[piece] + 0.02) / total) for piece in pieces
            }
        log_likelihoods = [
            sum(
                reference_forward_backward(run, log_probs)[0]
                for run in extract_letter_runs(text)
            )
            for *_, text in rows
        ]
        log_joints.append(np.array(log_likelihoods) + math.log(len(train_texts)))
    posteriors = np.exp(log_joints - np.logaddexp(*log_joints))
    predictions = [
        ([*syllables][probs.argmax()], pytest.approx(probs.max(), abs=1e-3))
        for probs in posteriors.T
    ]
    docs = create_df(spark, f"doc_id long, {LABELLED_SCHEMA}", rows)
    actual = keyed(
        document_languages(spark, Star(spark, documents=docs)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual == {
        **{row[0]: prediction for row, prediction in zip(rows, predictions)},
        32: ("und", 0),
    }
    assert document_languages(spark, Star(spark, documents=docs.limit(0))).isEmpty()


def test_filter_drops_gibberish_and_excluded_languages_and_labels_clean_documents(
    spark,
):
    sample = load_sample_rows("documents")
    rng = random.Random(1)
    clean_ids = {
        row["doc_id"] for row in load_sample_rows("labels") if row["quality"] == 1
    }
    # Synthetic gibberish: random Latin, Cyrillic, Greek and base64 characters.
    alphabets = [
        f"{string.ascii_lowercase}    ",
        "абвгдежзиклмнопрст   ",
        "αβγδεζηθικλμνξοπρσ   ",
    ]
    alphabets.append(f"{string.ascii_letters}{string.digits}+/")
    rows = [
        (-1 - i, None, "".join(rng.choices(alphabets[i % 4], k=200)))
        for i in range(100)
    ]
    rows += [
        (row["doc_id"], None if row["doc_id"] % 3 == 0 else row["lang"], row["text"])
        for row in sample
    ]
    docs = create_df(spark, f"doc_id long, {LABELLED_SCHEMA}", rows)
    model = fit_languages(docs)
    lang_by_id = keyed(
        filter_by_language(docs, model, max_surprise=MAX_SURPRISE), "doc_id", "lang"
    )
    assert (
        min(lang_by_id) >= 0
        and clean_ids <= set(lang_by_id)
        and None not in lang_by_id.values()
    )
    assert (
        np.mean(
            [
                lang_by_id[row["doc_id"]] == row["lang"]
                for row in sample
                if row["doc_id"] in clean_ids
            ]
        )
        > 0.99
    )
    selected_ids = set(
        values(filter_by_language(docs, model, languages=["de", "fr"]), "doc_id")
    )
    assert (
        len(
            (
                selected_ids
                ^ {row["doc_id"] for row in sample if row["lang"] in ("de", "fr")}
            )
            & clean_ids
        )
        < len(clean_ids) / 100
    )
