"""Exact substring deduplication across documents, with a count-min sketch as a prefilter.

The first pass counts all sliding windows of words in the sketch. The second takes only the windows with an estimated
count of at least 2, and groups them exactly by a 128-bit hash of their words. The sketch never underestimates, so the
prefilter has no false negatives.

A window's sketch key is its minimizer: the minimum hash of its half-length n-grams. Equal windows get the same key,
which is all the sketch requires. About a quarter of a window length of consecutive windows also share a key, and are
counted and looked up as one run. For 50-word windows, this makes the sketch and the first pass's shuffles 13x smaller.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from starledger.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    sliding_reduce,
)
from starledger.llm.count_min import MAX_COUNT, WIDTH, add_count_estimates
from starledger.llm.frames import (
    hint_hash_join_if_small,
    let,
    with_doc_columns,
    tokenize_words,
)
from starledger.llm.texts import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    hash_words,
    iter_ngrams,
    slice_batches,
    split_words,
)
from starledger.sources.workspace import stored

# Bytes of text per batch within which equal windows are grouped map-side, before the shuffle.
_GROUPED_BYTES = 12 << 20
_BYTES_PER_RUN = 64


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, sketch_width: int = WIDTH
) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs in a document with a smaller `doc_id`.

    Adds `removed`, the removed spans as 0-based `start` and `end` word offsets, and `n_removed`, the number of words
    removed; existing columns with these names are replaced. Windows are matched against the original input. Remaining
    words keep their trailing whitespace, and a text with nothing to remove is unchanged, even if null. Duplicates
    within a single document are kept.

    Returns one row per input row, with an empty text if all words are removed. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Long texts are never
    truncated, and empty input gives empty output.
    """
    removed = coalesce(col("found.removed"), array())
    n_removed = aggregate(
        removed,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    columns = {"text": _remaining_text(), "removed": removed, "n_removed": n_removed}
    return with_doc_columns(
        _with_removed_spans(docs, window, sketch_width), docs, columns
    )


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Deduplicate like `remove_repeated_passages`, but keep the input columns and update `n_chars` for changed texts.

    Documents whose words are all removed are dropped. Documents that had no words to begin with are kept.
    """
    deduped = _with_removed_spans(docs, window, WIDTH).select(
        struct("doc.*").alias("doc"),
        col("found.removed").isNotNull().alias("is_cut"),
        # Wrap the expression in a generator so that Spark evaluates it once, and not again for the filter.
        explode(array(_remaining_text())).alias("text"),
    )
    columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = when(col("is_cut"), length("text")).otherwise(
            col("doc.n_chars")
        )
    return with_doc_columns(deduped.where("NOT is_cut OR text != ''"), docs, columns)


def _with_removed_spans(docs: DataFrame, window: int, sketch_width: int) -> DataFrame:
    """Return the documents, aliased as `doc`, joined with `found.removed`, which is null if nothing is removed."""
    doc_id, version = _row_key()
    texts = (
        docs.alias("doc")
        .where(doc_id.isNotNull())
        .select(doc_id.alias("doc_id"), version.alias("version"), "text")
    )
    runs = texts.mapInArrow(
        lambda batches: (
            _runs(batch, window) for batch in slice_batches(batches, "text")
        ),
        "doc_id long, version int, key long, start int, windows int",
    )
    runs = stored(runs, "window_runs")
    # A document's run count is an upper bound on both its candidates and its removed spans.
    max_match_bytes = _BYTES_PER_RUN * runs.count()
    estimated = add_count_estimates(runs, width=sketch_width)
    candidates = estimated.where("estimate >= 2").groupBy("doc_id", "version")
    # collect_set bounds the aggregate by the document's length, however many duplicate rows it has.
    candidates = candidates.agg(
        collect_set(struct("start", "windows", "key", "estimate")).alias("runs")
    )

    # Carrying all columns through both joins lets Spark shuffle the texts once and read them twice.
    candidate_docs = _beside(docs, candidates, max_match_bytes, "inner").select(
        "found.*", struct("doc.*").alias("row")
    )
    # A window's shuffle key depends on its batch, so sort to keep batches deterministic across task retries.
    digests = candidate_docs.sortWithinPartitions("doc_id", "version").mapInArrow(
        lambda batches: (
            _hash_candidate_windows(batch, window)
            for batch in slice_batches(
                map(_extract_text_column, batches), "text", _GROUPED_BYTES
            )
        ),
        "doc_id long, version int, is_late boolean, high long, low array<long>, start array<int>",
    )
    windows = digests.repartition("high").select(
        *digests.columns[:-2], inline(arrays_zip("low", "start"))
    )
    with_earliest = windows.withColumn(
        "earliest", F.min("doc_id").over(Window.partitionBy("high", "low"))
    )
    duplicates = with_earliest.where("is_late OR doc_id > earliest")
    starts = duplicates.groupBy("doc_id", "version").agg(
        collect_set("start").alias("starts")
    )
    removed = let(
        sort_array("starts"),
        lambda sorted_starts: _merge_windows(sorted_starts, window),
    )
    return _beside(
        docs,
        starts.select("doc_id", "version", removed.alias("removed")),
        max_match_bytes,
        "left",
    )


def _row_key() -> tuple[Column, Column]:
    """Return the join key (id, text hash), which distinguishes different texts that share an id."""
    return col("doc.doc_id").cast("long"), F.hash("doc.text")


def _beside(
    docs: DataFrame, matches: DataFrame, estimated_bytes: int, how: str
) -> DataFrame:
    doc_id, version = _row_key()
    join_condition = doc_id.eqNullSafe(col("found.doc_id")) & (
        version == col("found.version")
    )
    return docs.alias("doc").join(
        hint_hash_join_if_small(matches.alias("found"), estimated_bytes),
        join_condition,
        how,
    )


def _runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Run-length encode the batch's windows, returning one row per run of consecutive windows with the same key."""
    words, offsets = split_words(batch["text"])
    ngram_size = (window + 1) // 2
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    positions = concat_ranges(offsets[:-1], counts)
    doc_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
    keys = sliding_reduce(
        np.minimum, ngram_hashes(hash_words(words), ngram_size), window - ngram_size + 1
    )[positions]
    run_bounds = run_offsets(doc_idx, keys)
    run_starts = run_bounds[:-1]
    rows = (
        batch.select(["doc_id", "version"])
        .take(doc_idx[run_starts])
        .append_column("key", keys[run_starts])
    )
    rows = rows.append_column(
        "start", (positions[run_starts] - offsets[doc_idx[run_starts]]).astype(np.int32)
    )
    return rows.append_column("windows", np.diff(run_bounds).astype(np.int32))


def _extract_text_column(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.drop_columns("row").append_column("text", batch["row"].field("text"))


def _hash_candidate_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the start offsets and hashes of candidate windows, with one row per document and `high` hash half.

    `high` is normally the sketch key, so that a run is shuffled as one row. For hot keys it comes from the window's own
    digest instead, which spreads the run across partitions. A window that also occurs in an earlier document of the
    batch is flagged `is_late` and keyed by its document id, so a very common passage is grouped only once per batch.
    """
    words, offsets = split_words(batch["text"])
    run_starts, run_lengths, key, estimate = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    doc_idx = np.repeat(
        offsets_to_segment_ids(
            lengths_to_offsets(pc.list_value_length(batch["runs"]).to_numpy())
        ),
        run_lengths,
    )
    start = concat_ranges(run_starts, run_lengths).astype(np.int32)
    doc_id = batch["doc_id"].to_numpy()[doc_idx]
    digests = map(
        xxhash.xxh3_128_digest, iter_ngrams(words, offsets[doc_idx] + start, window)
    )
    high, low = (
        np.fromiter(digests, "V16", len(doc_idx)).view(np.int64).reshape(-1, 2).T
    )

    order = np.lexsort((doc_id, high))
    group_offsets = run_offsets(high[order], low[order])
    is_duplicate = np.empty(len(doc_idx), bool)
    is_duplicate[order] = (
        doc_id[order]
        > doc_id[order[group_offsets[:-1]]][offsets_to_segment_ids(group_offsets)]
    )
    high = np.select(
        [is_duplicate, np.repeat(estimate < MAX_COUNT, run_lengths)],
        [doc_id, np.repeat(key, run_lengths)],
        high,
    )

    order = np.lexsort((high, doc_idx))
    row_offsets = run_offsets(doc_idx[order], high[order], is_duplicate[order])
    first_idx = order[row_offsets[:-1]]
    columns = {
        name: batch[name].take(doc_idx[first_idx]) for name in ("doc_id", "version")
    }
    columns |= {"is_late": is_duplicate[first_idx], "high": high[first_idx]}
    for name, values in (("low", low * ~is_duplicate), ("start", start)):
        columns[name] = pa.ListArray.from_arrays(row_offsets, values[order])
    return pa.record_batch(columns)


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into word spans. `starts` must be sorted in ascending order."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > window, lit(True))

    first_starts = F.filter(
        starts, lambda start, index: has_gap(get(starts, index - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, index: has_gap(start, get(starts, index + 1))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + window).alias("end")),
    )


def _remaining_text() -> Column:
    text = col("doc.text")
    spans = col("found.removed")

    def remove_spans(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    remaining = array_join(
        let(tokenize_words(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), remove_spans),
        "",
    )
    return when(spans.isNull(), text).otherwise(
        regexp_replace(
            remaining, rf"(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z", ""
        )
    )
