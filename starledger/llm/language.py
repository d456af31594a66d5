"""Language identification using unigram models over a shared public vocabulary of word pieces.

Each language has its own probability for every piece. A word's probability is summed over all of its segmentations, so
no language is favoured by a particular tokenization. The probabilities are learned by expectation maximisation
(Kudo, "Subword regularization", 2018) from the word counts of all labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starledger.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, sums
from starledger.llm.segmentation import (
    build_trie,
    expected_counts,
    log_likelihoods,
    read_pieces,
)
from starledger.sources.workspace import stored
from starledger.llm.texts import (
    SLICE_BYTES,
    WordCache,
    join_words,
    map_texts,
    cache_per_task,
    slice_batches,
    split_words,
    read_vocabulary_file,
    with_positional_names,
)

UNDETERMINED = "und"
# The model stores one value per language and piece and is broadcast, so the number of labels is capped.
MAX_LANGUAGES = 256
# Additive smoothing: the pseudocount added to every piece in every language.
_SMOOTHING = 0.02
# A text whose per-character cross-entropy exceeds this multiple of its predicted language's entropy matches no language.
MAX_SURPRISE = 2.0
# Negative log-likelihood, in nats, excluded from each text's surprise to allow for a few names or foreign words.
_SURPRISE_ALLOWANCE_NATS = 50

# The model input consists of maximal runs of letters, lowercased and each prefixed with a space.
_LETTERS_OR_SPACE = regex.compile(r"\p{L}[\p{L}\p{M}]*+| ")


class LanguageModel(NamedTuple):
    languages: list[str]
    log_priors: np.ndarray
    # Shape: (pieces, languages).
    log_probabilities: np.ndarray
    trie: np.ndarray
    # Per-character entropy of each language, in nats.
    entropies: np.ndarray


def fit_languages(
    docs: DataFrame, vocabulary: str | None = None, iterations: int = 2
) -> LanguageModel:
    """Fit a model on the `text` of documents with a `lang`. Rows are not deduplicated; other columns are ignored.

    `vocabulary` is a tiktoken ranks file, by default `byte_bpe_multi_50k.tiktoken` in `TOKENIZER_DIR`. Every label
    other than `und` is learned, provided at least one of its texts contains a letter.
    """
    pieces = read_pieces(
        read_vocabulary_file(vocabulary, "byte_bpe_multi_50k.tiktoken")
    )
    labelled = docs.select(col("lang").cast("string"), "text").where(
        col("lang") != UNDETERMINED
    )
    word_counts = labelled.mapInArrow(
        _count_words, "lang string, word string, count long"
    )
    word_counts = stored(
        word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count")),
        "language_words",
    )

    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .join(word_counts.select("lang").distinct(), "lang", "left_semi")
    )
    doc_counts = dict(sorted(doc_counts.take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents have over {MAX_LANGUAGES} different values of lang."
        )
    uniform = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32)
    log_priors = np.log(list(doc_counts.values()))
    model = LanguageModel(
        list(doc_counts), log_priors, uniform, build_trie(pieces), -uniform[0]
    )
    chars_per_piece = np.array(
        [sum(byte & 0xC0 != 0x80 for byte in piece) for piece in pieces]
    )
    for _ in range(iterations if doc_counts else 0):
        expected = _expected_counts(word_counts, model)
        log_probs = np.log(
            (expected + _SMOOTHING) / (expected + _SMOOTHING).sum(axis=0)
        )
        entropies = -(expected * log_probs).sum(axis=0) / (chars_per_piece @ expected)
        model = model._replace(
            log_probabilities=log_probs.astype(np.float32), entropies=entropies
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and `score`, its posterior probability.

    Even gibberish has a most likely language, so `surprise` is also added: the per-character cross-entropy under that
    language divided by the language's entropy. It is about 1 or less for text written in the language.

    Existing columns with these names are replaced. Returns one row per input row, with predictions that depend only on
    that row's text. Null text and text without letters get `und` with a score of 0, as does all text if the model has
    no languages. Ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    get_scorer = cache_per_task(lambda: _Scorer(LanguageModel(*broadcast_model.value)))
    added_schema = "lang_pred string, score double, surprise double"
    return map_texts(
        docs,
        "text",
        lambda texts: get_scorer().identify(texts),
        added_schema,
        keep_text=True,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_surprise: float = math.inf,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in `languages` (default: all learned ones) that meet `min_score` and `max_surprise`.

    Pass `MAX_SURPRISE` as `max_surprise` to reject gibberish. A null `lang` is filled with the prediction; nothing else
    is changed. A model with no languages cannot classify text, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    renamed = with_positional_names(docs, "text")
    is_target_language = col("lang_pred").isin(
        [name for name in model.languages if languages is None or name in languages]
    )
    is_confident = (col("score") >= min_score) & (col("surprise") <= max_surprise)
    filtered = identify_languages(renamed, model).where(
        is_target_language & is_confident
    )
    if ("lang", "string") in docs.dtypes:
        lang_column = renamed.columns[docs.columns.index("lang")]
        filtered = filtered.withColumn(lang_column, coalesce(lang_column, "lang_pred"))
    return filtered.select(*renamed.columns).toDF(*docs.columns)


def _extract_letter_runs(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased, space-prefixed letter runs of all words as a flat array, with per-word offsets."""
    text = join_words(words, b" ").decode(errors="replace").lower()
    matches = pa.array(_LETTERS_OR_SPACE.findall(f" {text} "), pa.string())
    is_run = pc.not_equal(matches, " ").to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(is_run)[np.flatnonzero(~is_run)[: len(words) + 1]]
    return pc.binary_join_element_wise(" ", matches.filter(is_run), ""), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 8 * SLICE_BYTES):
        for language in batch["lang"].unique():
            all_words, _ = split_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            words, counts = all_words.value_counts().flatten()
            runs, offsets = _extract_letter_runs(words)
            runs = runs.dictionary_encode()
            totals = np.bincount(
                runs.indices.to_numpy(),
                counts.to_numpy()[offsets_to_segment_ids(offsets)],
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(totals)),
                    "word": runs.dictionary,
                    "count": totals,
                }
            )


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language over all word segmentations (the E-step)."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(tuple(model))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        languages, _, log_probabilities, trie, _ = broadcast_model.value
        trie = pd.Index(trie)
        totals = np.zeros(log_probabilities.shape)
        for batch in batches:
            for language in batch["lang"].unique():
                rows = batch.filter(pc.equal(batch["lang"], language))
                lang_index = languages.index(language.as_py())
                frequencies = rows["count"].to_numpy()
                totals[:, lang_index] += expected_counts(
                    rows["word"], trie, log_probabilities[:, lang_index], frequencies
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals != 0]}
        )

    cell_totals = (
        word_counts.mapInArrow(compute_partial_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    broadcast_model.unpersist()
    expected = np.zeros(model.log_probabilities.shape)
    expected.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return expected


class _Scorer:
    """Per-task scorer that caches each word's log-likelihood in every language along with its character count."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._trie = pd.Index(model.trie)
        self._words, self._runs = WordCache(), WordCache()

    def identify(self, texts: pa.Array) -> list:
        labels = pa.array([*self._model.languages, UNDETERMINED])
        if not self._model.languages:
            return [pa.repeat(labels[0], len(texts)), *np.zeros((2, len(texts)))]
        words, offsets = split_words(texts)
        totals = sums(
            self._matrix(self._words(words, self._score_words)), offsets, np.float64
        )
        log_likelihood = totals[:, :-1]
        char_counts = totals[:, -1]
        log_joint = log_likelihood + self._model.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        best = log_joint.argmax(axis=1)
        has_letter = char_counts > 0
        excess_nll = np.maximum(
            -log_likelihood[np.arange(len(best)), best] - _SURPRISE_ALLOWANCE_NATS, 0
        )
        surprise = excess_nll / np.maximum(char_counts, 1) / self._model.entropies[best]
        return [
            labels.take(np.where(has_letter, best, len(labels) - 1)),
            posterior * has_letter,
            surprise,
        ]

    def _score_words(self, words: pa.Array) -> pa.Array:
        runs, offsets = _extract_letter_runs(words)
        return self._rows(
            sums(self._matrix(self._runs(runs, self._score_runs)), offsets, np.float32)
        )

    def _score_runs(self, runs: pa.Array) -> pa.Array:
        scores = log_likelihoods(runs, self._trie, self._model.log_probabilities)
        return self._rows(
            np.column_stack(
                [scores, pc.utf8_length(runs).to_numpy().astype(scores.dtype)]
            )
        )

    def _rows(self, matrix: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])

    def _matrix(self, rows: pa.Array) -> np.ndarray:
        return rows.flatten().to_numpy().reshape(-1, rows.type.list_size)
