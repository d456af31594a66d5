"""Allocate a word quota to each source and decide which membership patterns supply it.

There may be one source per web domain, so sources and patterns stay in DataFrames. Only sources that share documents
compete for them, so each connected component is an independent flow network, solved in parallel across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.functions.numbers import or_zero
from starledger.llm.flow import SourceName, solve_min_cost_flow
from starledger.operators.graph import connected_components
from starledger.operators.joins import lookup_join
from starledger.operators.ordering import with_row_number
from starledger.sources.workspace import stored

Weights = Mapping[SourceName, float] | Sequence[float]

# Each network is solved in a single task, so networks with more patterns than this are rejected.
MAX_NETWORK_PATTERNS = 100_000

_FLOWS_SCHEMA = """pattern array<string>, pattern_size long, words long,
    quotas array<struct<source: string, source_size: long, target: double, words: long, until: long>>"""


def compute_pattern_flows(
    patterns: DataFrame, weights: Weights, share: float, max_passes: int
) -> DataFrame:
    """For each `pattern` and `pattern_size`, add the `words` it supplies and the `quotas` that receive them, in order.

    `patterns` is read several times, so it should be materialized.
    """
    total_words, max_pattern_length = patterns.agg(
        or_zero(F.sum("pattern_size")), or_zero(F.max(F.size("pattern")))
    ).first()
    # Wrapping the source in an array makes the join key null-safe.
    edges = patterns.withColumn("source", explode("pattern")).withColumn(
        "key", array("source")
    )
    sources = _add_weights(
        edges.groupBy("key").agg(F.sum("pattern_size").alias("source_size")), weights
    )
    sources = stored(
        sources.withColumn("cap", col("source_size") * max_passes), "mix_sources"
    )
    edges = lookup_join(edges, allocate_targets(sources, share * total_words), ["key"])
    edges = edges.withColumn("network", xxhash64(col("pattern")[0]))
    networks = (
        _merge_overlapping_networks(edges) if max_pattern_length > 1 else edges
    ).groupBy("network")
    schema = to_arrow_schema(StructType.fromDDL(_FLOWS_SCHEMA))
    return networks.applyInArrow(
        lambda network: pa.Table.from_pylist(
            _solve_network(network, max_passes), schema
        ),
        _FLOWS_SCHEMA,
    )


def allocate_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add `target`, a share of `total` proportional to `weight`, redistributing any excess over a source's `cap`.

    Uses water-filling: each iteration runs one aggregation to reallocate the remainder, until no new source is capped.
    """
    weight, cap = col("weight"), col("cap")
    allocation, previous_weight = lit(0.0), math.inf
    while True:
        # Sum as decimals so that the result doesn't depend on row order.
        sums = F.sum(when(allocation > cap, cap)), F.sum(
            when(allocation <= cap, weight.cast("decimal(38,18)"))
        )
        capped_total, uncapped_weight = sources.agg(*map(or_zero, sums)).first()
        if not 0 < uncapped_weight < previous_weight:
            return sources.withColumn("target", least(allocation, cap))
        allocation = weight * float(total - capped_total) / float(uncapped_weight)
        previous_weight = uncapped_weight


def _add_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add `weight`, using 0 for missing or negative weights."""
    if isinstance(weights, Mapping) or not len(weights):
        weight_lookup = [
            ([name], float(weight)) for name, weight in dict(weights).items()
        ]
        weight_lookup = sources.sparkSession.createDataFrame(
            weight_lookup, "key array<string>, weight double"
        )
        sources, weight = lookup_join(sources, weight_lookup, ["key"], "left"), col(
            "weight"
        )
    else:
        sources = with_row_number(sources, order=[col("key")[0].isNull(), "key"])
        weight = lit(list(map(float, weights)))[(col("position") - 1) % len(weights)]
    return sources.select(
        "key", "source_size", greatest(weight, lit(0.0)).alias("weight")
    )


def _merge_overlapping_networks(edges: DataFrame) -> DataFrame:
    """Assign the same `network` id to all sources connected through shared documents."""
    components = connected_components(
        edges.select(col("network").alias("left"), xxhash64("source").alias("right"))
    )
    edges = lookup_join(
        edges, components.toDF("network", "component"), ["network"], "left"
    )
    edges = edges.withColumn("network", coalesce("component", "network"))
    network_sizes = edges.groupBy("network").agg(
        count_distinct("pattern").alias("patterns")
    )
    if not network_sizes.where(col("patterns") > MAX_NETWORK_PATTERNS).isEmpty():
        raise ValueError(
            f"Over {MAX_NETWORK_PATTERNS:,} combinations of sources overlap. Name coarser sources."
        )
    return edges


def _solve_network(network: pa.Table, max_passes: int) -> list[dict]:
    # Sort for determinism: edge order decides which of several equal-cost flows is found.
    edges = sorted(
        network.to_pylist(),
        key=lambda edge: [(name is not None, name or "") for name in edge["pattern"]],
    )
    pattern_sizes = {tuple(edge["pattern"]): edge["pattern_size"] for edge in edges}
    sources = {edge["source"]: (edge["source_size"], edge["target"]) for edge in edges}
    flows = solve_min_cost_flow(
        pattern_sizes,
        {name: round(target) for name, (_, target) in sources.items()},
        max_passes,
    )
    rows = []
    for pattern, size in pattern_sizes.items():
        word_counts = [flows[name].get(pattern, 0) for name in pattern]
        quotas = [
            (name, *sources[name], *allocation)
            for name, *allocation in zip(pattern, word_counts, accumulate(word_counts))
        ]
        rows.append(
            {
                "pattern": pattern,
                "pattern_size": size,
                "words": sum(word_counts),
                "quotas": quotas,
            }
        )
    return rows
