"""Rendering logged conversations for training, each only in its longest form. Built-in functions only.

A chat service often logs the whole history again with every request, so one conversation turns up as many growing
snapshots. A rolling hash over each conversation's turns names all its prefixes. A conversation whose last hash is
among the proper prefixes of any other is a snapshot, and an anti-join drops it before anything is rendered.

No task holds a conversation whole, as a runaway bot or a default id can gather any number of turns.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    exists,
    expr,
    isnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from starledger.operators.joins import lookup_join
from starledger.operators.ordering import exclusive_running_sum, with_running_sums

TURNS_PER_PART = 10_000
# What orders a conversation's turns, and tells them apart.
_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "digest"]


class ChatTemplate(NamedTuple):
    """A turn is `opening`, its role, `separator`, its text, `closing` and `gap`. The defaults are ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """The `maximal_conversations` with `part`, `n_parts`, the rendered `text`, its `trained_spans` and `has_marker`.

    A conversation is one row, part 0, unless it has more than `turns_per_part` turns and goes on in further parts.
    A span is the `start` and `end`, in code points from 0, of a trained turn's text and closing. Texts are rendered
    whole and unchanged; `has_marker` warns that one holds the template's own opening or closing.
    """
    numbered = _index_turns(turns)
    key = ["conv_id", *_TURN_SORT_COLUMNS]
    kept = lookup_join(
        numbered, _drop_prefix_conversations(numbered).drop("n_turns"), ["conv_id"]
    )
    kept = (
        _normalize_turns(turns)
        .dropDuplicates(key)
        .join(kept, key)
        .withColumn("part", expr(f"place div {turns_per_part}"))
    )

    head = concat(lit(template.opening), "role", lit(template.separator))
    body = concat("text", lit(template.closing))
    rendered = concat(head, body, lit(template.gap))
    earlier = exclusive_running_sum(
        length(rendered), Window.partitionBy("conv_id", "part").orderBy("place")
    )
    markers = array_remove(array(lit(template.opening), lit(template.closing)), "")
    has_marker = exists(markers, lambda marker: col("text").contains(marker))
    placed = kept.withColumns(
        {"start": earlier + length(head), "has_marker": has_marker}
    )

    span = struct("start", (col("start") + length(body)).alias("end"))
    n_parts = ceil(col("n_turns") / turns_per_part).alias("n_parts")
    return placed.groupBy("conv_id", "n_turns", "n_copies", "part", n_parts).agg(
        array_join(
            sort_array(collect_list(struct("start", rendered.alias("text"))))["text"],
            "",
        ).alias("text"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("trained_spans"),
        bool_or("has_marker").alias("has_marker"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """From `conv_id`, `turn`, `role` and `text`: the conversations that no longer one begins with.

    Returns `conv_id`, `n_turns` and `n_copies`; of equal conversations, the smallest id stands for all. Roles and
    texts are compared exactly, and turn numbers only give the order. Turns without a number come last, and those
    with the same number go by role and by the text's digest. A repeated row counts once, a null role is `unknown`
    and a null text is empty. Rows without a `conv_id` belong to no conversation. Other columns are ignored, and no
    rows give no rows.
    """
    return _drop_prefix_conversations(_index_turns(turns))


def _drop_prefix_conversations(numbered: DataFrame) -> DataFrame:
    # Each turn is hashed with its place, so the running sum of these hashes depends on the order too.
    hashes = {
        name: xxhash64(lit(name), "place", "role", "digest").cast("decimal(38)")
        for name in ("high", "low")
    }
    hashed = numbered.withColumns(hashes).select("conv_id", "place", "n_turns", *hashes)
    before = {f"earlier_{name}": name for name in hashes}
    summed = with_running_sums(hashed, by=["conv_id"], order=["place"], before=before)
    prefixes = summed.withColumns(
        {name: col(earlier) + col(name) for earlier, name in before.items()}
    )

    # Both sides are reduced to distinct hashes, so an opening turn that a third of all chats share is one row.
    prefix = ["place", *hashes]
    is_whole = col("place") + 1 == col("n_turns")
    wholes = prefixes.where(is_whole).groupBy(*prefix)
    wholes = wholes.agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    continued = prefixes.where(~is_whole).select(*prefix).distinct()
    return wholes.join(continued, prefix, "left_anti").selectExpr(
        "conv_id", "place + 1 AS n_turns", "n_copies"
    )


def _index_turns(turns: DataFrame) -> DataFrame:
    """Each turn once and without its text, with its `place` from 0 among its conversation's `n_turns`."""
    distinct = _normalize_turns(turns).drop("text").distinct()
    one = lit(1)
    return with_running_sums(
        distinct,
        by=["conv_id"],
        order=_TURN_SORT_COLUMNS,
        before={"place": one},
        overall={"n_turns": one},
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    filled = turns.where(col("conv_id").isNotNull()).select(
        "conv_id", "turn", "role", "text"
    )
    filled = filled.withColumn("is_unnumbered", isnull("turn")).fillna(
        {"turn": 0, "role": "unknown", "text": ""}
    )
    return filled.withColumn("digest", unhex(sha2("text", 256)))
