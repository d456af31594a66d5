"""Distributed connected components for graphs of any size and topology.

Each task first reduces its edges to a spanning forest. While too many edges remain for one task, each node is
contracted into the neighbour with the lowest random rank, which shrinks any graph by a constant factor (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). High-degree nodes are pre-aggregated and salted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from starledger.operators.joins import lookup_join
from starledger.session import ship_with_tasks
from starledger.sources.workspace import checkpointed

# Maximum number of edges that a task buffers in memory (16 MB).
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with its `component`, identified by the smallest node ID in that component.

    `edges` must have integer columns `left` and `right`. Isolated nodes, even those with self-loops, are omitted.
    """
    edges = edges.select(col("left").cast("long"), col("right").cast("long")).where(
        "left != right"
    )
    edges = checkpointed(_build_spanning_forests(edges, edges_per_task))
    contractions = []
    while edges.count() > edges_per_task:
        contractions.append(checkpointed(_elect_leaders(edges, seed=len(contractions))))
        contracted = _remap_values(
            _remap_values(edges, "left", contractions[-1]), "right", contractions[-1]
        ).where("left != right")
        edges = checkpointed(
            _build_spanning_forests(contracted.distinct(), edges_per_task)
        )

    labels = checkpointed(
        _build_spanning_forests(edges.repartition(1), edges_per_task).toDF(
            "node", "component"
        )
    )
    if not contractions:
        return labels.union(labels.select("component", "component").distinct())
    for leaders in reversed(contractions):
        labels = checkpointed(_remap_values(leaders, "component", labels))
    return _remap_values(
        labels, "component", labels.groupBy("component").agg(F.min("node"))
    )


@ship_with_tasks
def smallest_reachable(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _build_spanning_forests(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each partition's edges, in bounded chunks, with edges from each node to its smallest reachable node.

    The output depends on row order, so it must be checkpointed before it is shuffled.
    """

    def build_forest(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, roots = smallest_reachable(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )
        return pa.record_batch({"left": nodes, "right": roots}).filter(nodes != roots)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > edges_per_task:
                yield build_forest(buffer)
                buffer = []
        if buffer:
            yield build_forest(buffer)

    return edges.mapInArrow(reduce_partition, "left long, right long")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest random rank among itself and its neighbours."""
    min_endpoint = least(
        *[struct(xxhash64(lit(seed), c), col(c).alias("node")) for c in edges.columns]
    )
    endpoints = edges.select(
        explode(array(*edges.columns)).alias("node"), min_endpoint.alias("least")
    )
    return endpoints.groupBy("node").agg(F.min("least")["node"].alias("component"))


def _remap_values(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace a column's values using a mapping table of (old, new) pairs. Unmatched values are left unchanged."""
    joined_df = lookup_join(df, mapping_df.toDF(column, "_new"), [column], "left")
    return joined_df.withColumn(column, coalesce("_new", column)).select(*df.columns)
