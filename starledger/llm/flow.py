"""Allocate words from documents' source membership patterns to per-source quotas using min-cost flow."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import pairwise

SourceName = str | None
# The sources that a document belongs to.
SourcePattern = tuple[SourceName, ...]

# The number of times the per-word cost increases during each pass over a pattern's documents.
STEPS_PER_PASS = 16


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int],
    quotas: Mapping[SourceName, int],
    max_passes: int,
) -> dict[SourceName, dict[SourcePattern, int]]:
    """Return the word count each source draws from each pattern, filling the quotas as far as possible at minimum cost.

    Words flow from a pattern to any of its sources. A pattern's capacity is released in steps of increasing cost, up
    to `max_passes` times its size, which makes the cost of repetition convex. These steps are the network's only
    costs, so any augmenting path that starts with the cheapest unsaturated step is a shortest path. Augmenting along
    shortest paths keeps the flow minimum-cost for its value.
    """
    flow = {source: {} for source in quotas}
    remaining_quotas = dict(quotas)
    supplied = dict.fromkeys(sizes, 0)
    pruned = set()
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            capacity = size * step // STEPS_PER_PASS
            while supplied[pattern] < capacity and (
                path := _find_augmenting_path(pattern, flow, remaining_quotas, pruned)
            ):
                reverse_edges = [
                    (source, supplier) for (_, source), (supplier, _) in pairwise(path)
                ]
                residual_capacities = [
                    flow[source][supplier] for source, supplier in reverse_edges
                ]
                bottleneck = min(
                    capacity - supplied[pattern],
                    remaining_quotas[path[-1][1]],
                    *residual_capacities,
                )
                for supplier, source in path:
                    flow[source][supplier] = flow[source].get(supplier, 0) + bottleneck
                for source, supplier in reverse_edges:
                    flow[source][supplier] -= bottleneck
                supplied[pattern] += bottleneck
                remaining_quotas[path[-1][1]] -= bottleneck
    return flow


def _find_augmenting_path(
    start: SourcePattern,
    flow: Mapping[SourceName, Mapping[SourcePattern, int]],
    remaining_quotas: Mapping[SourceName, int],
    pruned: set,
) -> list[tuple[SourcePattern, SourceName]]:
    """Return the forward edges of a path from `start` to a source with remaining quota, using breadth-first search.

    The path can pass through a saturated source by rerouting flow from one of its suppliers. A failed search returns an
    empty list and adds the sources it visited to `pruned`, since no later path can pass through them either.
    """
    queue = deque([(start, source)] for source in start if source not in pruned)
    visited = set(start)
    while queue:
        path = queue.popleft()
        source = path[-1][1]
        if remaining_quotas[source]:
            return path
        for supplier in (
            supplier for supplier, num_words in flow[source].items() if num_words
        ):
            queue.extend(
                [*path, (supplier, neighbour)]
                for neighbour in supplier
                if neighbour not in visited and neighbour not in pruned
            )
            visited.update(supplier)
    pruned |= visited
    return []
