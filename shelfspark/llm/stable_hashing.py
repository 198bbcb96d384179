"""p-stable locality-sensitive hashing (Datar et al., 2004) with query-directed multiprobe (Lv et al., 2007)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from shelfspark.llm.arrays import mix64


@dataclass(frozen=True)
class HashTables:
    """LSH tables that hash a point by quantizing its Gaussian projections into slots.

    Attributes:
        directions: projection vectors, with shape (tables, projections, dimensions).
        shifts: offsets as a fraction of the slot width, with shape (tables, projections).
        weights: odd multipliers that combine the slots of a table into one bucket id.
        perturbations: see :func:`perturbation_sets`.
        width: slot width; wider slots improve recall at a higher cost.
    """

    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    perturbations: np.ndarray
    width: float = 1.0

    @classmethod
    def draw(
        cls,
        n_dimensions: int,
        n_tables: int,
        n_projections: int,
        n_probes: int,
        seed: int,
    ) -> HashTables:
        """Generate random hash tables, deterministically for the given arguments."""
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_projections)
        weights = rng.integers(0, 2**64, shape, np.uint64) | 1
        directions = rng.standard_normal((*shape, n_dimensions))
        return cls(
            directions,
            rng.random(shape),
            weights,
            perturbation_sets(n_projections, n_probes),
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket id of each point in each table."""
        return mix64(self._locate(points)[0]).view(np.int64)

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per point and table: its own, then those most likely to hold neighbours."""
        base_hashes, fractions = self._locate(points)
        boundary_order = np.argsort(
            np.concatenate([fractions, 1 - fractions], axis=2), axis=2
        )
        hash_deltas = np.take_along_axis(
            np.hstack([-self.weights, self.weights])[None], boundary_order, axis=2
        )
        return mix64(base_hashes[:, :, None] + hash_deltas @ self.perturbations.T).view(
            np.int64
        )

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots, fractions = np.divmod(
            np.tensordot(points, self.directions, (1, 2)) / self.width + self.shifts, 1
        )
        return (slots.astype(np.int64).view(np.uint64) * self.weights).sum(
            axis=2
        ), fractions


def perturbation_sets(n_projections: int, n_probes: int) -> np.ndarray:
    """Return the ``n_probes`` most likely perturbation sets as 0/1 rows over bucket boundaries, nearest first.

    The probability that a neighbour lies across a set of boundaries decreases with the sum of their squared
    distances, which are estimated by their expected values. Boundaries ``j`` and ``2 * n_projections - 1 - j``
    are opposite sides of one slot and never appear in the same set. The first row is the empty perturbation.
    """
    n_boundaries = 2 * n_projections
    ranks = np.arange(1, n_projections + 1)
    squared_distances = (
        ranks * (ranks + 1) / (4 * (n_projections + 1) * (n_projections + 2))
    )
    costs = np.concatenate(
        [squared_distances, (1 - ranks / (n_projections + 1) + squared_distances)[::-1]]
    )
    selected, heap = [()], [(costs[0], (0,))]
    while heap and len(selected) < n_probes:
        _, perturbation = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            selected.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < n_boundaries:
            for successor in (
                (*perturbation[:-1], next_boundary),
                (*perturbation, next_boundary),
            ):
                heapq.heappush(heap, (costs[list(successor)].sum(), successor))
    return np.array(
        [np.isin(np.arange(n_boundaries), perturbation) for perturbation in selected],
        np.uint64,
    )
