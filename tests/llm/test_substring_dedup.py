import hashlib
import random
from collections import Counter

import pytest

from starledger import Star
from starledger.llm import frames
from starledger.llm.count_min import MAX_COUNT, WIDTH, add_count_estimates
from starledger.llm.queries import repeated_passages
from starledger.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_folder,
    create_df,
    keyed,
    get_executed_plan,
    get_reference_sql_path,
    values,
)


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        return list(zip(*(words(text)[offset:] for offset in range(window))))

    first_doc_id, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_id |= dict.fromkeys(get_ngrams(text), doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_id[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(words(text))
                    if position not in removed_positions
                ],
                len(removed_positions),
            )
        )
    return results


def test_count_min_sketch_never_underestimates_and_rarely_overestimates(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(2000)]
    keys += keys[:300] + [7] * 1500
    counts = Counter(keys)
    actual = values(
        add_count_estimates(
            create_df(spark, "row int, key long", enumerate(keys)), 400, 1600
        ),
        "key",
        "estimate",
    )
    assert len(actual) == len(keys) and all(
        estimate >= min(counts[key], MAX_COUNT) for key, estimate in actual
    )
    assert sum(estimate > counts[key] for key, estimate in actual) < 40


@pytest.mark.parametrize("window, sketch_width", [(9, WIDTH), (4, 1)])
def test_removal_matches_reference_even_with_saturated_sketch(
    spark, as_on_a_cluster, window, sketch_width
):
    rng = random.Random(window)
    vocabulary = ["a ", "b\n", "é\t ", "A ", "c ", "d "][: 2 if window > 4 else 6]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("".join(rng.choices(vocabulary, k=length)) for length in range(50)),
            ],
            -5,
        )
    )
    rows += [
        rows[-1],
        (rows[-2][0], rows[-9][1]),
        (None, rows[-1][1]),
        (90, generate_text(1, 200_000)),
        (91, generate_text(1, 100)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rng.sample(rows, len(rows)))
    )
    actual = remove_repeated_passages(docs, window, sketch_width).collect()
    assert_same_rows(
        [(row.doc_id, words(row.text), row.n_removed) for row in actual],
        reference_substring_dedup(rows, window),
    )


def test_removes_50_word_repeats_but_not_49_and_preserves_whitespace(spark):
    passage = generate_text(1, 50)
    other_passage = generate_text(2, 50)
    texts = [
        f"{passage} {other_passage} {other_passage}",
        f"Title\n\nlead {passage}\nend\tnote",
        f" x {generate_text(1, 49)} y\n",
        None,
    ]
    assert keyed(
        remove_repeated_passages(documents(spark, texts)), "doc_id", "text", "removed"
    ) == {
        0: (texts[0], []),
        1: ("Title\n\nlead end\tnote", [(2, 52)]),
        2: (texts[2], []),
        3: (None, []),
    }


def test_heavily_duplicated_rows_get_identical_removals(spark):
    passage = generate_text(1, 60)
    unique_text = generate_text(2, 60)
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(1, passage), *[(2, f"{unique_text} {passage}")] * 5000],
    )
    counts_df = (
        remove_repeated_passages(docs).groupBy("doc_id", "text", "n_removed").count()
    )
    assert values(counts_df) == [(1, passage, 0, 1), (2, unique_text, 60, 5000)]


def test_drops_emptied_documents_and_recomputes_n_chars_for_modified_ones(spark):
    passage = generate_text(1, 60)
    rows = [(1, passage, 7), (2, passage, 7), (3, f"né {passage}", 7), (4, "", None)]
    deduped_df = drop_repeated_passages(
        create_df(spark, "doc_id long, text string, n_chars long", rows)
    )
    assert values(deduped_df) == [(1, passage, 7), (3, "né", 2), (4, "", None)]


def test_query_matches_reference_sql_and_shuffles_documents_once(spark):
    result_df = repeated_passages(spark, get_data_folder("sf0.001"))
    assert_matches_sql(
        result_df, get_reference_sql_path(repeated_passages), get_data_folder("sf0.001")
    )
    assert (
        get_executed_plan(result_df)
        .partition("Initial Plan")[0]
        .count("documents.parquet")
        == 1
    )


def test_query_matches_reference_without_shuffled_hash_join(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(frames, "HASH_TABLE_BYTES", 0)
    rng = random.Random(1)
    shared_words = generate_text(1, 300).split()
    excerpts = (
        " ".join(shared_words[rng.randrange(200) :][: rng.randint(45, 90)])
        for _ in range(30)
    )
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    f"{generate_text(seed, 9)} {text}\nend"
                    for seed, text in enumerate(excerpts, 2)
                ),
            ]
        )
    )
    expected = [
        (
            doc_id,
            len(remaining_words) + n_removed,
            n_removed,
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, remaining_words, n_removed in reference_substring_dedup(rows, 50)
    ]
    result_df = repeated_passages(
        spark, Star(spark, documents=create_df(spark, "doc_id long, text string", rows))
    )
    assert values(
        result_df
    ) == expected and "ShuffledHashJoin" not in get_executed_plan(result_df)
    assert repeated_passages(
        spark, Star(spark, documents=documents(spark, []))
    ).isEmpty()
