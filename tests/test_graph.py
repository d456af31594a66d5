import random

import pytest

from starledger.operators.graph import connected_components
from tests.by_hand import components
from tests.support import create_df, keyed


@pytest.mark.parametrize("links_per_task", [1_000_000, 40])
def test_components_are_labeled_by_min_node_id_at_any_task_size(spark, links_per_task):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(-50, 150)]
    hub_edges = [(2**62, node) for node in range(1000, 1100)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = rng.sample(chain_edges + hub_edges + hub_edges + random_edges, 520)
    components_df = connected_components(
        create_df(spark, "left long, right long", edges), links_per_task
    )
    assert keyed(components_df, "node", "component") == components(edges)


def test_ignores_self_loops_and_null_endpoints(spark):
    assert connected_components(
        create_df(spark, "left long, right long", [(1, 1), (2, None), (None, None)])
    ).isEmpty()
