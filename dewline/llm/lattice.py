"""Multi-probe locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice.

Each hash table randomly projects a unit vector to one or more blocks of eight coordinates, and
decodes each block to its nearest lattice point. Those points identify the vector's *home* cell. The
vector also probes the few neighbouring cells, out of 240 per block, whose boundaries are closest.
"""

import math
from dataclasses import dataclass, field, replace
from itertools import combinations, product

import numpy as np

# Target cell size for uniformly distributed vectors. At this size, multiplying the vectors costs
# about as much as shuffling them.
VECTORS_PER_CELL = 200
PROBES = 4
# Maximum number of cells per block. Beyond this, adding another block gives better recall.
CELLS_PER_BLOCK = 1000
_TRIAL_PAIRS = 4000


def shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from an E8 lattice point to its nearest neighbours."""
    axes = np.eye(8)
    integer_roots = [
        a * u + b * v
        for u, v in combinations(axes, 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: all integers or all half-integers, with an even sum."""
    integers = _round_to_even_sum(points)
    half_integers = _round_to_even_sum(points - 0.5) + 0.5
    is_integer_closer = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """A family of LSH tables. `scale` is the standard deviation of a projected coordinate."""

    tables: int
    blocks: int
    scale: float
    seed: int
    steps: np.ndarray = field(
        default_factory=shortest_vectors, repr=False, compare=False
    )
    drawn: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def tuned(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> "LatticeHash":
        """Tune tables for `num_vectors` vectors to reach `recall` on pairs exactly at `min_cosine`.

        The Gaussian projection of a pair depends only on its distance, so the per-table collision
        probability is estimated on simulated pairs and holds for any data.
        """
        num_cells = max(16.0, num_vectors / VECTORS_PER_CELL)
        num_blocks = math.ceil(math.log(num_cells, CELLS_PER_BLOCK))
        single_table = cls(
            1,
            num_blocks,
            math.sqrt(num_cells ** (1 / (4 * num_blocks)) / (4 * math.pi)),
            seed,
        )

        rng = np.random.default_rng(seed)
        shape = (_TRIAL_PAIRS, 8 * num_blocks)
        left = rng.uniform(0, 2, shape)
        right = left + rng.normal(
            0, single_table.scale * math.sqrt(2 - 2 * min_cosine), shape
        )
        left = single_table.decode(left)
        right = single_table.decode(right)
        collision_prob = ((probes(left, right) | probes(right, left)).sum() + 1) / (
            _TRIAL_PAIRS + 2
        )
        return replace(
            single_table,
            tables=max(2, math.ceil(math.log(1 - recall, 1 - collision_prob))),
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's home cell in `table`, followed by the cells it probes."""
        dim = unit_vectors.shape[1]
        if (table, dim) not in self.drawn:
            rng = np.random.default_rng([self.seed, table, dim])
            projection = rng.normal(0, self.scale, (dim, 8 * self.blocks))
            shift = rng.uniform(0, 2, 8 * self.blocks)
            self.drawn[table, dim] = _round_to_fixed_point(
                projection
            ), _round_to_fixed_point(shift)
        projection, shift = self.drawn[table, dim]
        # The fixed-point product is exact, so every task assigns a vector to the same cells.
        return self.decode(_round_to_fixed_point(unit_vectors) @ projection + shift)

    def decode(self, projected: np.ndarray) -> np.ndarray:
        """Return the home and probed cells of projected vectors, each identified by a linear hash."""
        points = projected.reshape(-1, 8)
        nearest = nearest_e8_points(points)
        weights = np.random.default_rng(self.seed).integers(
            1 << 62, size=(self.blocks, 8)
        )
        home_cells = (2 * nearest).astype(np.int64).reshape(
            projected.shape
        ) @ weights.ravel()
        hash_offsets = (weights @ (2 * self.steps).astype(np.int64).T).ravel()
        probe_scores = ((points - nearest) @ self.steps.T).reshape(len(projected), -1)
        num_probes = PROBES * self.blocks
        top_probes = np.argpartition(-probe_scores, num_probes, axis=1)[:, :num_probes]
        return np.column_stack(
            [home_cells, home_cells[:, None] + hash_offsets[top_probes]]
        )


def probes(query_cells: np.ndarray, candidate_cells: np.ndarray) -> np.ndarray:
    """Return, for each row, whether the query's cells include the candidate's home cell."""
    return (query_cells == candidate_cells[:, :1]).any(axis=1)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If a row's sum is odd, flip the rounding with the largest error."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = (points - rounded)[odd_rows]
    max_error_cols = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_cols]
    )
    return rounded


def _round_to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values * 2**20) / 2**20
