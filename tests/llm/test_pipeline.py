from collections import Counter

import corpus_pipeline
from starledger import Star
from starledger.llm.bpe import Codec
from starledger.llm.texts import read_vocabulary_file
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_df, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    article = generate_text(1, 3000)
    passage = generate_text(2, 60)
    unique_text = generate_text(3, 200)
    texts = [
        article,
        article,
        f"{article} again",
        f"{passage} {generate_text(4, 200)}",
        f"{unique_text}\n{passage}",
        "42",
        "",
        None,
    ]
    texts += [generate_text(seed, 100) for seed in range(10, 40)] + [
        generate_text(5, 9000)
    ]
    rows = [
        (doc_id, text, "xx", "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[10],
        (None, generate_text(6, 100), None, None, None),
        (99, generate_text(7, 50, "qx zj wq"), None, "a", 0),
    ]
    rows += [(98, generate_text(8, 50, "sk ör ått"), "unwanted", "a", 0)]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))

    tokens = corpus_pipeline.run(
        spark, Star(spark, documents=docs), str(tmp_path), languages=["xx"]
    )
    stages = [
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    assert set(values(stages[0], "lang")) == {"xx"}
    language_filtered, doc_deduped, passage_deduped, mixed = (
        values(stage, "doc_id", "text", "n_chars") for stage in stages
    )
    assert [row[0] for row in language_filtered] == [
        0,
        1,
        2,
        3,
        4,
        8,
        9,
        10,
        *range(10, 39),
        None,
    ]
    assert [row[0] for row in doc_deduped] == [0, 3, 4, *range(8, 39), None]
    assert passage_deduped == [
        (4, unique_text, len(unique_text)) if row[0] == 4 else row
        for row in doc_deduped
    ]
    assert set(mixed) < set(passage_deduped) and max(Counter(mixed).values()) == 3

    encode = Codec(read_vocabulary_file(None, "word_bpe_49k.json")).encode_one
    assert values(tokens, "doc_id", "token_ids") == [
        (doc_id, encode(text).tolist()) for doc_id, text, _ in mixed
    ]


def test_pipeline_handles_empty_input(spark):
    tokens = corpus_pipeline.run(
        spark, Star(spark, documents=create_df(spark, DOCUMENTS_SCHEMA, []))
    )
    assert tokens.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert tokens.isEmpty()
