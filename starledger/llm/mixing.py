"""Mix possibly overlapping sources to target weights.

Documents are aggregated by membership pattern (the set of sources they belong to). A min-cost flow over these totals
decides how many words each pattern contributes to each source's quota, minimising repetition. Whole documents are
then sampled from each pattern in a seeded order, over as many passes as it takes to reach its word budget.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    octet_length,
    struct,
    transform,
    try_mod,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from starledger.functions.numbers import indicator, or_zero
from starledger.llm.frames import (
    hint_hash_join_if_small,
    with_doc_columns,
    tokenize_words,
)
from starledger.llm.quotas import Weights, compute_pattern_flows
from starledger.operators.joins import lookup_join
from starledger.operators.ordering import with_running_sums
from starledger.sources.workspace import stored

# Number of documents packed greedily around the cutoff where a pattern's word budget runs out.
_GREEDY_FILL_DOCUMENTS = 512
# Composite key that distinguishes rows even when an id is reused for different texts.
_KEY_COLUMNS = ("doc_id", "digest", "pattern")
_DECISION_COLUMNS = ("size", "copies", "drawn_for", "quotas")
_ROW_OVERHEAD_BYTES = 200


class MixPlan:
    """A sampling plan that mixes documents (`doc_id`, `text` and a source) to `share` of their total word count.

    The `source` column holds a name, or an array of names for documents in several sources. `weights` maps names to
    weights, or is a sequence assigned cyclically to the names in ascending order, nulls last. A source's target is
    capped at `max_passes` times its size, and the excess is redistributed. If overlapping sources cannot all meet
    their targets, as many words as possible are sampled. There is no limit on the number of sources.

    A null or empty array of sources is treated as the null source. A null text has no words, and documents without
    words are never sampled. Rows with the same id (including null), text and sources get the same number of copies.
    The plan depends only on the rows and the seed: ties in the seeded order are broken by id. Texts are never
    truncated, whatever their length, and empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        source: str = "source",
        share: float = 1.0,
        max_passes: int = 3,
        seed: int = 0,
    ):
        source_names = col(source)
        if isinstance(docs.schema[source].dataType, ArrayType):
            source_names = when(
                F.size(source_names) > 0, array_sort(array_distinct(source_names))
            ).otherwise(array(lit(None)))
        else:
            source_names = array(source_names)
        self._docs = docs
        key_columns = (
            "doc_id",
            xxhash64("text").alias("digest"),
            source_names.cast("array<string>").alias("pattern"),
        )
        # Compute the join key up front so that texts are shuffled only if the caller selects them.
        self._keyed = docs.select(struct("*").alias("doc"), *key_columns)

        doc_sizes = self._keyed.select(
            *_KEY_COLUMNS, F.size(tokenize_words("doc.text")).cast("long").alias("size")
        )
        unique_docs = stored(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.sum("size").alias("load")),
            "mix_sizes",
        )
        patterns = stored(
            unique_docs.groupBy("pattern").agg(F.sum("load").alias("pattern_size")),
            "mix_patterns",
        )
        flows = stored(
            compute_pattern_flows(patterns, weights, share, max_passes), "mix_flows"
        )
        self._plan = stored(
            _select_documents(unique_docs, flows, seed).select(
                *_KEY_COLUMNS, *_DECISION_COLUMNS
            ),
            "mix_plan",
        )
        row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        self._plan_bytes = self._plan.agg(or_zero(F.sum(row_bytes))).first()[0]

    def decisions(self) -> DataFrame:
        """Return every row with its `size` in words, its number of `copies`, and the source each copy is `drawn_for`.

        `quotas` lists each of the row's sources with its size, its target, and the words it draws from documents with
        the same membership pattern. Existing columns with these four names are replaced.
        """
        decision_columns = {name: col(f"plan.{name}") for name in _DECISION_COLUMNS}
        return with_doc_columns(self._beside(self._plan), self._docs, decision_columns)

    def documents(self) -> DataFrame:
        """Return the input rows unchanged, once per sampled copy."""
        return with_doc_columns(
            self._beside(self._plan.select(*_KEY_COLUMNS, explode("drawn_for"))),
            self._docs,
            {},
        )

    def _beside(self, plan: DataFrame) -> DataFrame:
        join_condition = [
            col(f"keyed.{name}").eqNullSafe(col(f"plan.{name}"))
            for name in _KEY_COLUMNS
        ]
        return self._keyed.alias("keyed").join(
            hint_hash_join_if_small(plan.alias("plan"), self._plan_bytes),
            join_condition,
        )


def _select_documents(unique_docs: DataFrame, flows: DataFrame, seed: int) -> DataFrame:
    """Add `copies` and `drawn_for`. Documents get one copy per full pass, plus one if they fit in the partial pass."""
    hashed = unique_docs.withColumn("lot", xxhash64(lit(seed), "doc_id", "digest"))
    running_sums = {"before": col("load"), "place": indicator(col("load") > 0)}
    ordered = with_running_sums(
        hashed, by=["pattern"], order=["lot", "doc_id", "digest"], before=running_sums
    )
    remaining_words = or_zero(try_mod("words", "pattern_size")) - col("before")
    ordered = stored(
        lookup_join(ordered, flows, ["pattern"]).withColumn("room", remaining_words),
        "mix_order",
    )

    cutoffs = (
        ordered.where("room >= 0").groupBy("pattern").agg(F.max("place").alias("end"))
    )
    near_cutoff = lookup_join(ordered, cutoffs, ["pattern"]).where(
        f"load > 0 AND abs(place - end) <= {_GREEDY_FILL_DOCUMENTS // 2}"
    )
    near_cutoff = near_cutoff.select("pattern", "before", "load", "room").groupBy(
        "pattern"
    )
    packed = near_cutoff.applyInArrow(
        _greedy_fill, "pattern array<string>, before long, fits boolean"
    )

    fits = coalesce("fits", col("load") <= col("room"))
    copies = when(
        col("load") > 0, expr("words div pattern_size") + indicator(fits)
    ).otherwise(0)
    with_copies = lookup_join(
        ordered, packed, ["pattern", "before"], "left"
    ).withColumn("copies", copies.cast("int"))
    drawn_for = transform(
        array_repeat(lit(0), "copies"),
        lambda _, copy_index: _source_for_copy(copy_index),
    )
    return with_copies.withColumn("drawn_for", drawn_for)


def _greedy_fill(near: pa.Table) -> pa.Table:
    """Fill the word budget greedily, then retry with the smallest skipped document first and keep the closer fit."""
    near = near.sort_by("before")
    sizes = near["load"].to_pylist()

    def fill_budget(preselected: set[int]) -> tuple[int, set[int]]:
        selected = set(preselected)
        remaining = near["room"][0].as_py() - sum(sizes[row] for row in preselected)
        for row, size in enumerate(sizes):
            if size <= remaining and row not in preselected:
                selected.add(row)
                remaining -= size
        return abs(remaining), selected

    error, selected = fill_budget(set())
    skipped = sorted(
        (size, row) for row, size in enumerate(sizes) if row not in selected
    )
    retry_error, retry_selected = fill_budget({row for _, row in skipped[:1]})
    best = retry_selected if retry_error < error else selected
    return near.select(["pattern", "before"]).append_column(
        "fits", [[row in best for row in range(len(sizes))]]
    )


def _source_for_copy(copy_index: Column) -> Column:
    """Return the source whose range of the pattern's words contains this copy's midpoint."""
    midpoint = least(
        copy_index * col("pattern_size") + col("before") + expr("load div 2"),
        col("words") - 1,
    )
    return get(F.filter("quotas", lambda quota: quota["until"] > midpoint), 0)["source"]
