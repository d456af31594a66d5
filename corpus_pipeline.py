"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the output of the previous stage, and the source directory. All but the last preserve the
input schema, including any extra columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from starledger import Star
from starledger.llm.bpe import Bpe
from starledger.llm.language import MAX_SURPRISE, fit_languages, filter_by_language
from starledger.llm.mixing import MixPlan
from starledger.llm.queries import SOURCE_WEIGHTS
from starledger.llm.simhash import drop_near_duplicates
from starledger.llm.substring_dedup import drop_repeated_passages
from starledger.sources.tables import store_table
from starledger.sources.workspace import output_folder


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Fit a language identifier on all labelled documents, filter to `languages`, and fill in null `lang` values.

    By default all fitted languages are kept. Texts that are null, ambiguous, gibberish or contain no letters are always
    dropped. Each text is classified independently and as a whole, so duplicate rows get the same result.
    """
    return filter_by_language(
        docs, fit_languages(docs), max_surprise=MAX_SURPRISE, languages=languages
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping one row with the smallest id per cluster.

    Rows with a null id are not clustered.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id.

    Documents left with no words are dropped. Rows with a null id, null text or no words to begin with pass through
    unchanged. Duplicate rows are not deduplicated against each other.
    """
    return drop_repeated_passages(docs, window=50)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times to match the source weights.

    Documents with null text or no words are always dropped. A null source is treated as a separate source, and
    duplicate rows are all sampled the same number of times.
    """
    return MixPlan(docs, SOURCE_WEIGHTS).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `token_ids`, the token count and the SHA-256 of the decoded text for every row, including duplicates.

    Only `doc_id`, `lang` and `source` are passed through. Null text produces no tokens.
    """
    passthrough_cols = ("doc_id", "lang", "source")
    tokens = Bpe(spark).encode(docs, passthrough_cols, round_trip=True)
    n_tokens = size("token_ids").cast("long")
    digest = sha2("decoded_text", 256)
    return tokens.select(
        *passthrough_cols,
        "token_ids",
        n_tokens.alias("n_tokens"),
        digest.alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_dedup", remove_near_duplicates),
    ("substring_dedup", remove_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's result is written as Parquet to `output`, or to a new shared directory, and read back.
    """
    docs = Star.open(spark, sf_dir).as_stored("documents")
    output_dir = output_folder(spark, "corpus", output)
    for name, stage in (
        dict(STAGES) | {"language_id": partial(filter_languages, languages=languages)}
    ).items():
        docs = store_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
