import math
import zlib
from itertools import pairwise

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col

from starledger import Star
from starledger.llm.quality import fit_quality_model, score_quality
from starledger.llm.queries import quality_scores
from starledger.llm.rules import fit_rule_ensemble, fit_lasso_logistic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import get_data_folder, create_df, keyed, get_executed_plan, values

LABELS_SCHEMA = "doc_id long, quality int"


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(1)
    matrix = np.column_stack([np.ones(2000, bool), rng.random((2000, 30)) < 0.4])
    labels = rng.random(2000) < 1 / (
        1 + np.exp(1 - 3.0 * matrix[:, 1] + 2.0 * matrix[:, 2])
    )
    weights = fit_lasso_logistic(matrix, labels, penalty=0.02)
    gradient = (
        (1 / (1 + np.exp(-matrix.astype(float) @ weights)) - labels) @ matrix / 2000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
        and np.abs(gradient[3:]).max() <= 0.02
    )


def test_learns_conjunction_and_compiles_it_to_column_expression(spark):
    x, y, noise = np.random.default_rng(2).random((3, 3000))
    model = fit_rule_ensemble(
        {"x": x, "y": y, "noise": noise}, ((x > 0.5) & (y <= 0.3)).astype(float)
    )
    assert " and " in str(model).splitlines()[1] and len(model.weights) < 15
    df = create_df(
        spark,
        "x double, y double, noise double",
        [(0.8, 0.1, 0.5), (0.8, 0.6, 0.5), (0.2, 0.1, 0.5)],
    )
    assert [
        prob for (prob,) in df.select(model.probability()).collect()
    ] == pytest.approx([1, 0, 0], abs=0.05)


def test_scores_edge_case_rows_without_shuffle_or_python_udfs(spark):
    texts = [
        (
            generate_text(seed, 40)
            if seed % 2
            else generate_text(seed, 40).upper().replace(" ", "!! ")
        )
        for seed in range(80)
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    rows = [
        *((doc_id, doc_id % 2) for doc_id in range(60)),
        (1, 1),
        (2, 1),
        (None, 1),
        (61, None),
        (62, 7),
        (999, 0),
    ]
    scored_df = score_quality(
        docs,
        fit_quality_model(
            docs.union(docs),
            with_conflicting_columns(create_df(spark, LABELS_SCHEMA, rows)),
        ),
    )
    scores = keyed(scored_df, "doc_id", "score")
    assert [round(scores[doc_id]) for doc_id in range(60, 80)] == [0, 1] * 10
    assert all(0 < score < 1 for score in scores.values()) and scores[80] == scores[81]
    assert scored_df.columns == docs.columns
    assert not [
        operator
        for operator in ("Python", "Arrow", "Exchange")
        if operator in get_executed_plan(scored_df)
    ]


def test_training_sample_is_capped_and_too_few_labels_give_constant_model(spark):
    docs = documents(spark, ["text"] * 50)
    model = fit_quality_model(
        docs,
        create_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(50)]),
        max_rows=9,
    )
    assert values(score_quality(docs, model).select("score").distinct(), "score") == [
        pytest.approx(9.5 / 10)
    ]
    assert fit_quality_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    ) == (0, {})
    assert values(score_quality(documents(spark, []), model)) == []


def test_classifies_held_out_documents_without_label_leakage(spark):
    star = Star(spark, get_data_folder("sf0.01"))
    actual = keyed(quality_scores(spark, star), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    held_out = [
        row for row in load_sample_rows("labels") if actual[row["doc_id"]].held_out
    ]
    assert (
        np.mean([actual[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.93
    )

    train_labels_df = star.as_stored("labels").where(
        ~col("doc_id").isin([row["doc_id"] for row in held_out])
    )
    assert (
        keyed(quality_scores(spark, star.replace(labels=train_labels_df)), "doc_id")
        == actual
    )


def reference_text_statistics(text: str) -> dict[str, float]:
    tokens = words(text)
    lines = [line for line in text.split("\n") if line]
    char_patterns = {
        "capitals": r"\p{Lu}",
        "digits": r"\p{Nd}",
        "stops_and_commas": "[.,。，]",
        "symbols": r"[^\p{L}\p{M}\p{N} \t-\r.,。，]",
    }
    ratios = {
        "n_words": (len(tokens), 1),
        "chars_per_word": (len(text), len(tokens)),
        "words_per_line": (len(tokens), len(lines)),
        "distinct_words": (len(set(tokens)), len(tokens)),
        "doubled_words": (
            sum(left == right for left, right in pairwise(tokens)),
            len(tokens),
        ),
        "distinct_lines": (len(set(lines)), len(lines)),
        "chars_in_distinct_lines": (len("\n".join(set(lines))), len(text)),
        "finished_lines": (sum(line[-1] in '.!?"。' for line in lines), len(lines)),
        **{
            name: (len(regex.findall(pattern, text)), len(text))
            for name, pattern in char_patterns.items()
        },
    }
    return {
        name: numerator / denominator if denominator else 0.0
        for name, (numerator, denominator) in ratios.items()
    }


def test_query_matches_rules_applied_to_reference_statistics(spark):
    features = {
        row["doc_id"]: reference_text_statistics(row["text"])
        for row in load_sample_rows("documents")
    }
    labels = {row["doc_id"]: row["quality"] for row in load_sample_rows("labels")}
    train_ids = sorted(
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5
    )
    columns = {
        name: np.array([features[doc_id][name] for doc_id in train_ids])
        for name in reference_text_statistics("")
    }
    model = fit_rule_ensemble(
        columns, np.array([labels[doc_id] for doc_id in train_ids], float), seed=0
    )

    def score(row: dict[str, float]) -> float:
        matched_weights = [
            weight
            for rule, weight in model.weights.items()
            if all(condition.holds(row[condition.statistic]) for condition in rule)
        ]
        return 1 / (1 + math.exp(-model.intercept - sum(matched_weights)))

    actual = keyed(quality_scores(spark, get_data_folder("sf0.01")), "doc_id", "score")
    assert actual == pytest.approx(
        {doc_id: score(row) for doc_id, row in features.items()}
    )
