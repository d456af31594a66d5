"""Queries that apply the operators to a source's full tables and return one compact row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from starledger.llm.bpe import Bpe
from starledger.llm.chat import format_chats
from starledger.llm.embedding_dedup import cluster_embeddings
from starledger.llm.frames import tokenize_words
from starledger.llm.html_text import extract_main_text
from starledger.llm.infilling import fill_in_middle, restore_text
from starledger.llm.language import fit_languages, identify_languages
from starledger.llm.mixing import MixPlan
from starledger.llm.quality import fit_quality_model, score_quality
from starledger.llm.simhash import cluster_by_simhash
from starledger.llm.substring_dedup import remove_repeated_passages
from starledger.llm.token_counts import count_tokens
from starledger.star import Source, Star

# Assigned cyclically to the sources in ascending order.
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
CONTEXT_TOKENS = 4096


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each page's main text, its length, and the counts of repeated and declared boilerplate blocks removed."""
    texts = extract_main_text(_read_table(spark, source, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_repeated_blocks", "n_declared_blocks"
    )


def token_digests(
    spark: SparkSession, source: Source, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids (little-endian uint32) and decoded text."""
    encoded = Bpe(spark, tokenizer).encode(
        _read_table(spark, source, "documents"), packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        expr("octet_length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vector's number of matches at cosine similarity >= 0.95, its cluster, and whether to keep it."""
    return cluster_embeddings(_read_table(spark, source, "embeddings"))


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    decisions = MixPlan(
        _read_table(spark, source, "documents"), SOURCE_WEIGHTS
    ).decisions()
    quota_columns = [
        col("quotas")[0][name].alias(name) for name in ("source_size", "target")
    ]
    sampled_words = (col("size") * col("copies")).alias("taken")
    return decisions.select(
        "doc_id", "size", *quota_columns, sampled_words, "copies", "source"
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's quality score and predicted label. A fifth of the documents are held out of training."""
    docs = _read_table(spark, source, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, _read_table(spark, source, "labels").where(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def simhash_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster at Hamming distance <= 3."""
    clusters = cluster_by_simhash(_read_table(spark, source, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(
    spark: SparkSession, source: Source, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's predicted language and its probability. A third of the documents are held out."""
    docs = _read_table(spark, source, "documents")
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_languages(docs.where(~held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Count each document's words removed in duplicate passages of 50+ words, and SHA-256 the space-joined rest."""
    deduplicated = remove_repeated_passages(
        _read_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("kept", tokenize_words("text")).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def chat_transcripts(spark: SparkSession, source: Source) -> DataFrame:
    """Return conversations as ChatML with assistant turn spans, dropping duplicates and snapshots of other ones."""
    return format_chats(_read_table(spark, source, "conversations"))


def infilling_digests(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's fill-in-the-middle format, split points, and SHA-256 of its output and restored text."""
    return fill_in_middle(
        _read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text("text", "form"), 256).alias("restored_sha256"),
    )


def document_token_counts(
    spark: SparkSession, source: Source, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4096-token context window."""
    counts = count_tokens(_read_table(spark, source, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return Star.open(spark, source).as_stored(name)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
