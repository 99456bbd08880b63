"""P-stable LSH tables and multiprobe query sequences (Lv et al., 2007).

Each hash function projects a vector onto a Gaussian direction and quantizes the result into slots. A table's bucket
key combines the slots of several such functions. A neighbour outside the query's bucket most likely lies just across
the slot boundaries closest to the query, so those perturbed buckets are probed first.
"""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class HashTables:
    """LSH functions for unit vectors, where the highest cosine similarity is the smallest Euclidean distance."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    width: float = 1.0

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, functions: int, probes: int, seed: int
    ) -> Self:
        """Generate `tables` random tables, each with `functions` hash functions and `probes` probes per query."""
        rng = np.random.default_rng(seed)
        shape = (tables, functions)
        # Integer shifts don't affect bucket membership, but keep the keys of different tables from colliding.
        shifts = rng.uniform(size=shape) + rng.integers(1 << 10, size=shape)
        multipliers = rng.integers(-(1 << 63), 1 << 63, shape) | 1
        directions = rng.normal(size=(dimensions, *shape))
        return cls(
            directions, shifts, multipliers, likeliest_perturbations(functions, probes)
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's 64-bit bucket key in each table."""
        return self._keys(self._positions(unit_vectors))

    def probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the keys to probe per query and table: the query's own bucket, then the rest by hit probability."""
        projections = self._positions(unit_vectors)
        slot_offsets = projections % 1
        closest_first = np.argsort(np.minimum(slot_offsets, 1 - slot_offsets))
        deltas = np.take_along_axis(
            np.where(slot_offsets < 0.5, -self.multipliers, self.multipliers),
            closest_first,
            -1,
        )
        return self._keys(projections)[..., None] + deltas @ self.perturbations.T

    def finds(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return whether each query probes a bucket that contains its paired target vector."""
        return (self.probes(queries) == self.keys(targets)[..., None]).any(axis=(1, 2))

    def _positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(unit_vectors, self.directions, 1) / self.width + self.shifts

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        return (np.floor(projections).astype(np.int64) * self.multipliers).sum(axis=-1)


def likeliest_perturbations(functions: int, count: int) -> np.ndarray:
    """Return up to `count` perturbation vectors, most likely first.

    Entries are 0 (same slot), 1 (cross the nearer boundary) or -1 (cross the farther one). Columns are the hash
    functions, ordered by distance to their nearer boundary.

    A bucket's hit probability decreases with the sum of squared distances to the boundaries crossed. Perturbation
    sets are popped from a min-heap keyed on the expected value of that sum. Each set generates two more: one replaces
    its last boundary with the next (shift), and the other appends the next boundary (expand).
    """
    rank = np.arange(1, functions + 1)
    near_costs = rank * (rank + 1) / (4 * (functions + 1) * (functions + 2))
    costs = np.concatenate(
        [near_costs, (1 - rank / (functions + 1) + near_costs)[::-1]]
    )
    boundaries = np.concatenate(
        [np.eye(functions, dtype=np.int64), -np.eye(functions, dtype=np.int64)[::-1]]
    )
    perturbations = [np.zeros(functions, np.int64)]
    heap = [(costs[0], [0])]
    while heap and len(perturbations) < count:
        _, crossed = heapq.heappop(heap)
        if np.count_nonzero(perturbation := boundaries[crossed].sum(axis=0)) == len(
            crossed
        ):
            perturbations.append(perturbation)
        if (successor := crossed[-1] + 1) < len(costs):
            for next_set in ([*crossed[:-1], successor], [*crossed, successor]):
                heapq.heappush(heap, (costs[next_set].sum(), next_set))
    return np.array(perturbations)
