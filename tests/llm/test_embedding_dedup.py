import math

import numpy as np
import pytest

from starledger import Star
from starledger.llm.embedding_dedup import cluster_embeddings
from starledger.llm.lattice import ROOTS, nearest_e8_point, tune_lattice_hash
from starledger.llm.queries import embedding_duplicates
from tests.by_hand import components
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, keyed, values

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * unit(orthogonal)


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(scale=3, size=(500, 8))
    lattice_points = nearest_e8_point(points)
    assert len(ROOTS) == 240 and (lattice_points.sum(axis=1) % 2 == 0).all()
    assert (
        np.isin(lattice_points % 1, [0, 0.5]).all()
        and (lattice_points % 1 == lattice_points[:, :1] % 1).all()
    )
    assert ((points - lattice_points) @ ROOTS.T <= 1 + 1e-9).all()


def test_clusters_match_brute_force_with_skewed_cells_duplicates_and_chains(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(100, 64)))
    chain = [base_vectors[:1]]
    for _ in range(15):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    dense_cluster = rotate_vectors(base_vectors[[1] * 90], 0.995, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *chain,
                dense_cluster,
                dense_cluster[[0] * 30],
                3 * base_vectors[2:3],
            ]
        )
    ).astype(np.float32)

    adjacency = unit(vectors.astype(float)) @ unit(vectors.astype(float)).T >= 0.95
    component_ids = components(np.argwhere(adjacency).tolist())
    expected = {
        vec_id: (sum(links) - 1, component_ids.get(vec_id, vec_id))
        for vec_id, links in enumerate(adjacency.tolist())
    }
    actual = cluster_embeddings(
        create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        members_per_part=16,
    ).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in actual} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(3)
    base_vectors = unit(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[:500], 0.9501, rng),
            rotate_vectors(base_vectors[500:], 0.9499, rng),
        ]
    )
    star = Star(
        spark,
        embeddings=create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
    )
    link_counts = keyed(embedding_duplicates(spark, star), "vec_id", "n_links")
    assert sum(link_counts[vec_id] for vec_id in range(500)) >= 0.97 * 500
    assert not any(link_counts[vec_id] for vec_id in range(500, 1000))


def test_invalid_vectors_have_no_links_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1.0, 2.01]),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows += [(None, [1.0, 2.0])]
    assert values(
        cluster_embeddings(
            with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows))
        )
    ) == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        *[
            (20, 1, 20, True),
            (20, 1, 20, True),
            (21, 1, 20, False),
            (22, 0, 22, True),
            (None, 0, None, True),
        ],
    ]
    assert values(cluster_embeddings(create_df(spark, EMBEDDINGS_SCHEMA, []))) == []


@pytest.mark.parametrize(("mean_cosine", "hashed"), [(0, 20_000), (0.7, 2000)])
def test_candidate_pairs_grow_subquadratically_at_fixed_recall(mean_cosine, hashed):
    """Evaluate the hash tuned for each row count on enough vectors to estimate the pairwise collision rate."""
    rng = np.random.default_rng(4)
    distance = math.sqrt(0.1)
    candidate_counts = []
    vectors = rotate_vectors(unit(np.ones((hashed, 64))), math.sqrt(mean_cosine), rng)
    for num_rows in (10_000, 160_000):
        lattice = tune_lattice_hash(vectors[:1500], num_rows, distance)
        cells, neighbour_cells = (
            lattice.cells(batch, distance)
            for batch in (vectors, rotate_vectors(vectors[:300], 0.9501, rng))
        )
        collisions = (cells[:300, :, :1] == neighbour_cells) | (
            neighbour_cells[..., :1] == cells[:300]
        )
        assert collisions.any(axis=(1, 2)).mean() > 0.96
        primary_cells = np.sort(cells[..., 0], axis=None)
        sample_collisions = (
            primary_cells.searchsorted(cells, "right")
            - primary_cells.searchsorted(cells)
        ).sum() - len(primary_cells)
        candidate_counts.append(sample_collisions * (num_rows / hashed) ** 2)
    assert candidate_counts[1] < 6 * 6 * candidate_counts[0]
