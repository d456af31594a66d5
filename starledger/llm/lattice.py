"""Locality-sensitive hashing (LSH) with the E8 lattice, the best known quantizer in eight dimensions."""

from __future__ import annotations

import math
from itertools import product
from typing import NamedTuple

import numpy as np

# The 240 shortest vectors of E8: the offsets from a Voronoi cell to the neighbours that share a face with it.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)
# Mean squared quantization error per coordinate for E8.
_SECOND_MOMENT = 929 / 12960

# Recall of a tuned hash for pairs exactly at the distance threshold. Closer pairs have higher recall.
TARGET_RECALL = 0.99
_BLOCKS = range(3, 17)
_CELL_WIDTHS = np.geomspace(4, 16, 40)
# Pairs within this multiple of the distance threshold are too expensive for any hash to separate from true matches.
_NEAR_MISS_FACTOR = 1.5


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis. E8 is the union of D8 and D8 + 1/2 (Conway and Sloane)."""
    integer = _nearest_d8_point(points)
    half_integer = _nearest_d8_point(points - 0.5) + 0.5
    is_integer_nearer = np.square(points - integer).sum(-1) <= np.square(
        points - half_integer
    ).sum(-1)
    return np.where(is_integer_nearer[..., None], integer, half_integer)


def _nearest_d8_point(points: np.ndarray) -> np.ndarray:
    """Round to integers with an even sum. If the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(-1)[..., None]
    return rounded + is_max_error * (rounded.sum(-1, keepdims=True) % 2) * np.where(
        error < 0, -1, 1
    )


class LatticeHash(NamedTuple):
    """Multi-probe LSH. Each table projects a unit vector to `blocks` * 8 dimensions and quantizes each block to E8.

    A vector also probes the `probes` neighbouring cells whose faces are nearest. `cell_width` is the lattice scale,
    as a multiple of the distance threshold. The defaults give 99% recall for pairs at the threshold, and more for
    closer pairs. Use `tune_lattice_hash` to fit the parameters to the data.
    """

    tables: int = 12
    blocks: int = 3
    probes: int = 3
    cell_width: float = 7.0
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, max_distance: float) -> np.ndarray:
        """Return 64-bit cell ids indexed by vector, table and probe. Probe 0 is the vector's own cell."""
        n_vectors, dimensions = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimensions])
        padded_dims = max(dimensions, 8 * self.blocks)
        face_normals = ROOTS.T.astype(np.float32)
        cell_ids = np.empty((n_vectors, self.tables, 1 + self.probes), np.int64)
        for table in range(self.tables):
            projection = np.linalg.qr(rng.normal(size=(padded_dims, 8 * self.blocks)))[
                0
            ][:dimensions]
            projected = (
                unit_vectors
                @ projection
                * (np.sqrt(padded_dims) / (self.cell_width * max_distance))
            )
            points = projected.reshape(n_vectors, self.blocks, 8) + rng.uniform(
                0, 2, (self.blocks, 8)
            )
            centres = nearest_e8_point(points)
            # A cell id is linear in the cell's centre, so each neighbour's id is a constant offset away.
            multipliers = rng.integers(-(2**63), 2**63, (self.blocks, 8))
            own_id = ((2 * centres).astype(np.int64) * multipliers).sum(
                (1, 2)
            ) + rng.integers(-(2**63), 2**63)
            id_offsets = (multipliers @ (2 * ROOTS).astype(np.int64).T).ravel()
            proximity = (
                (points - centres).reshape(-1, 8).astype(np.float32) @ face_normals
            ).reshape(n_vectors, -1)
            cell_ids[:, table, 0] = own_id
            for probe in range(1, 1 + self.probes):
                nearest = proximity.argmax(axis=1)
                cell_ids[:, table, probe], proximity[np.arange(n_vectors), nearest] = (
                    own_id + id_offsets[nearest],
                    -np.inf,
                )
        return cell_ids


def tune_lattice_hash(
    sample: np.ndarray, n_rows: int, max_distance: float, recall: float = TARGET_RECALL
) -> LatticeHash:
    """Return the cheapest hash that reaches `recall` for `n_rows` unit vectors distributed like `sample`.

    The cost counts the cells a vector probes and its false-positive collisions in those cells. Larger or denser
    datasets therefore get more blocks or narrower cells, plus enough extra tables to maintain the recall.
    """
    dimensions = sample.shape[1]
    probes = LatticeHash().probes
    collision_probs = _CollisionProbabilities()
    distances = (
        np.sqrt(
            np.maximum(2 - 2 * (sample @ sample.T)[np.triu_indices(len(sample), 1)], 0)
        )
        / max_distance
    )
    pair_counts, bin_edges = np.histogram(distances[distances > _NEAR_MISS_FACTOR], 200)
    non_matches = n_rows * pair_counts / max(len(distances), 1)
    bin_centres = (bin_edges[1:] + bin_edges[:-1]) / 2

    def evaluate_candidate(blocks: int, width: float) -> tuple[float, LatticeHash]:
        tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-collision_probs.in_one_table(1 / width, blocks, probes))
        )
        false_positives = non_matches @ collision_probs.in_one_table(
            bin_centres / width, blocks, probes
        )
        # One unit is sending an id to a cell. Quantizing a block costs about the same; a collision transfers a vector.
        cost = tables * (1 + probes + blocks + false_positives * (2 + dimensions / 6))
        return cost, LatticeHash(tables, blocks, probes, float(width))

    return min(
        evaluate_candidate(blocks, width)
        for blocks, width in product(_BLOCKS, _CELL_WIDTHS)
    )[1]


class _CollisionProbabilities:
    """Single-block Monte Carlo estimates of collision probability, by standard deviation of coordinate differences."""

    def __init__(self, trials: int = 4000):
        rng = np.random.default_rng(0)
        self._spreads = np.linspace(0, 0.6, 21)
        points = rng.uniform(0, 2, (trials, 8))
        points -= nearest_e8_point(points)
        perturbed = points + self._spreads[:, None, None] * rng.normal(
            size=points.shape
        )
        cell_offset = nearest_e8_point(perturbed)
        self._same = (~cell_offset.any(axis=-1)).mean(axis=1)
        # For adjacent cells, use whichever point is nearer to the shared face, since either may probe the other's cell.
        proximity = np.maximum(
            (points * cell_offset).sum(-1),
            ((cell_offset - perturbed) * cell_offset).sum(-1),
        )
        self._nearness = np.where(
            np.square(cell_offset).sum(-1) == 2, proximity, -np.inf
        )
        self._all_faces = np.sort(points @ ROOTS.T, axis=None)

    def in_one_table(
        self, std_dev: np.ndarray | float, blocks: int, probes: int
    ) -> np.ndarray:
        """Return the probability that all blocks match, or that only one differs and its cell is probed."""
        probe_threshold = self._all_faces[
            -len(self._all_faces) * probes // (blocks * len(ROOTS))
        ]
        probe_rate = (self._nearness > probe_threshold).mean(axis=1)
        log_prob = np.interp(
            std_dev,
            self._spreads,
            np.log(self._same ** (blocks - 1) * (self._same + blocks * probe_rate)),
        )
        # Beyond the simulated range, the probability decays like the peak density of a normal distribution.
        limit_variance, variance = (
            np.maximum(value, self._spreads[-1]) ** 2 + 2 * _SECOND_MOMENT
            for value in (0, std_dev)
        )
        return np.exp(log_prob) * (limit_variance / variance) ** (4 * blocks)
