"""Resolve the start and end state of each part of a long conversation without collecting all parts in one task.

Consecutive parts are grouped into a chain, whose composed transition table is no larger than that of a single part.
Chains are grouped recursively until each conversation is a single chain with known boundary states. The boundaries are
then propagated from each chain down to its links. Each task processes one chain at a time, and three levels cover four
trillion rows.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, arrow_udf, expr, substring

from starledger.llm.edit_search import (
    EMPTY,
    EditCosts,
    compose_transitions,
    compute_transitions,
    find_best_path,
)
from starledger.sources.workspace import stored

LINKS_PER_CHAIN = 4096

_TRANSITIONS_TYPE = pa.list_(pa.list_(pa.int64()))
_BOUNDARY_SCHEMA = "start long, goal long, turn_before long, initial_before string"


def add_single_part_boundaries(parts: DataFrame) -> DataFrame:
    """Add the boundary columns for parts that span an entire conversation."""
    boundary_exprs = {
        "start": f"{EMPTY}L",
        "goal": "bigint(NULL)",
        "turn_before": "bigint(NULL)",
        "initial_before": "''",
    }
    return parts.withColumns(
        {name: expr(value) for name, value in boundary_exprs.items()}
    )


def add_part_boundaries(
    parts: DataFrame, costs: EditCosts, max_parts: int
) -> DataFrame:
    """Add each part's `start` and `goal` states, plus the turn number and role initial of the preceding row."""

    def compute_batch_transitions(
        initials: pa.Array, faults: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        keys = list(zip(initials.to_pylist(), faults.to_pylist(), is_last.to_pylist()))
        transitions = {
            (roles, codes, is_final): compute_transitions(roles, codes, costs, is_final)
            for roles, codes, is_final in set(keys)
        }
        return pa.array([transitions[key] for key in keys], _TRANSITIONS_TYPE)

    links = parts.select(
        "chat",
        "part",
        arrow_udf(compute_batch_transitions, "array<array<long>>")(
            "initials", "faults", expr("part = n_parts - 1")
        ).alias("ways"),
        array_max("rows.turn").alias("turn"),
        substring("initials", -1, 1).alias("initial"),
    )
    return parts.join(_resolve_boundaries(links, max_parts), ["chat", "part"])


def _resolve_boundaries(links: DataFrame, max_links: int) -> DataFrame:
    """Return the boundaries of every link (a part or a collapsed chain). `part` indexes the links of a conversation."""
    schema = links.schema.toNullable()
    links = links.withColumn("chain", expr(f"part div {LINKS_PER_CHAIN}"))
    if max_links <= LINKS_PER_CHAIN:
        bounded_links = add_single_part_boundaries(links)
    else:
        links = stored(links, "conversation_links")
        chains = links.groupBy("chat", "chain").applyInArrow(_collapse_chain, schema)
        chain_boundaries = _resolve_boundaries(
            chains, math.ceil(max_links / LINKS_PER_CHAIN)
        ).withColumnRenamed("part", "chain")
        bounded_links = links.join(chain_boundaries, ["chat", "chain"])
    return bounded_links.groupBy("chat", "chain").applyInArrow(
        _propagate_boundaries, f"{schema[:2].toDDL()}, {_BOUNDARY_SCHEMA}"
    )


def _collapse_chain(chain: pa.Table) -> pa.Table:
    chain = chain.sort_by("part")
    last_link = chain[-1:]
    transitions = pa.array(
        [compose_transitions(chain["ways"].to_pylist())], _TRANSITIONS_TYPE
    )
    return (
        last_link.select(["chat", "turn", "initial"])
        .append_column("part", last_link["chain"])
        .append_column("ways", transitions)
    )


def _propagate_boundaries(chain: pa.Table) -> pa.Table:
    chain = chain.sort_by("part")
    (chain_boundary,) = chain[:1].to_pylist()
    starts, goals = zip(
        *find_best_path(
            chain["ways"].to_pylist(), chain_boundary["start"], chain_boundary["goal"]
        )
    )
    link_boundaries = {
        "start": pa.array(starts, pa.int64()),
        "goal": pa.array(goals, pa.int64()),
        "turn_before": pa.array(
            [chain_boundary["turn_before"], *chain["turn"][:-1].to_pylist()], pa.int64()
        ),
        "initial_before": [
            chain_boundary["initial_before"],
            *chain["initial"][:-1].to_pylist(),
        ],
    }
    return pa.table({"chat": chain["chat"], "part": chain["part"], **link_boundaries})
