"""An interpretable quality classifier: a few weighted rules over document-level text statistics.

The rules are fitted on a bounded sample of labelled documents. Statistics and rules are built-in expressions, so
scoring a corpus is a single scan with no Python UDF or shuffle, and computes only the statistics the rules use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    get,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    xxhash64,
)

from starledger.functions.numbers import or_zero, ratio
from starledger.llm.frames import with_doc_columns, tokenize_words
from starledger.llm.rules import RuleEnsemble, fit_rule_ensemble

MAX_TRAINING_ROWS = 20_000


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> RuleEnsemble:
    """Learn `quality` (0 or 1, by `doc_id`) from the `text` of at most `max_rows` documents, sampled by a seeded hash.

    Invalid labels, conflicting labels and labels without a matching document are ignored, as are other columns.
    Duplicate ids count once. Without any labels, every text scores 0.5.
    """
    valid_labels = labels.where(col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), lit(2**53)) / 2**53
    # Pre-filter so that each partition doesn't send its own `max_rows` rows to the task that picks the lowest keys.
    candidates = consistent_labels.where(
        sample_key < (2 * max_rows + 100) / max(consistent_labels.count(), 1)
    )
    sampled_labels = broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_rows))

    features = _add_text_statistics(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    feature_names = features.columns[1:]
    deduplicated = features.groupBy("doc.doc_id", "doc.label").agg(
        F.min(struct(*feature_names)).alias("statistics")
    )
    sample = (
        deduplicated.select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_rule_ensemble(
        {name: sample[name].to_numpy() for name in feature_names},
        sample["label"].to_numpy(),
        seed=seed,
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace `score`, the probability that `text` would be labelled 1.

    Returns one row per input row, scored on its text alone. Null is treated as empty text, whose statistics are 0.
    """
    return with_doc_columns(
        _add_text_statistics(docs), docs, {"score": model.probability()}
    )


def _add_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row as the struct `doc`, followed by its text statistics. None of them requires a lexicon."""
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        struct("*").alias("doc"),
        text.alias("text"),
        length(text).alias("chars"),
        tokenize_words(text).alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
    )
    words, lines = col("words"), col("lines")

    def fraction_not_in(char_class: str) -> Column:
        return ratio(length(regexp_replace("text", f"[{char_class}]+", "")), "chars")

    def fraction_matching(items: Column, predicate: Callable[..., Column]) -> Column:
        return ratio(size(F.filter(items, predicate)), size(items))

    statistics = {
        "n_words": size(words),
        "chars_per_word": ratio("chars", size(words)),
        "words_per_line": ratio(size(words), size(lines)),
        "distinct_words": ratio(size(array_distinct(words)), size(words)),
        "doubled_words": fraction_matching(
            words, lambda word, index: word == get(words, index - 1)
        ),
        "distinct_lines": ratio(size(array_distinct(lines)), size(lines)),
        "chars_in_distinct_lines": ratio(
            length(array_join(array_distinct(lines), "\n")), "chars"
        ),
        "finished_lines": fraction_matching(
            lines, lambda line: substring(line, -1, 1).isin(*'.!?"。')
        ),
        "capitals": fraction_not_in(r"\P{Lu}"),
        "digits": fraction_not_in(r"\P{Nd}"),
        "stops_and_commas": fraction_not_in("^.,。，"),
        "symbols": fraction_not_in(r"\p{L}\s.,\p{M}\p{N}。，"),
    }
    return tokenized.select(
        "doc",
        *[
            or_zero(value).cast("double").alias(name)
            for name, value in statistics.items()
        ],
    )
