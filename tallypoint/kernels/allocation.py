"""Capacity penalties for balancing clusters, and reassignment of points from full centers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallypoint.kernels.nearest import distances, nearest

_SINKHORN_ITERATIONS_PER_LEVEL = 100
_MAX_EXPONENT = 200
_COORDINATES_PER_BATCH = 2**18


class CapacityCutoff(NamedTuple):
    """Inclusive upper bound on ``(claim, point_id)`` for the center at ``position``."""

    position: int
    claim: float
    point_id: int


class AllocationRule(NamedTuple):
    """A rule that lets each task assign any point to its center independently."""

    centers: np.ndarray
    prices: np.ndarray
    closures: tuple[CapacityCutoff, ...] = ()

    def closed(self, cutoff: CapacityCutoff) -> AllocationRule:
        return self._replace(closures=(*self.closures, cutoff))

    def positions(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each point's assigned center and nearest center.

        Points beyond a center's cutoff are reassigned to the nearest open center.
        """
        nearest_position, _ = nearest(vectors, self.centers)
        position = nearest_position.copy()
        for step, cutoff in enumerate(self.closures):
            members = np.flatnonzero(position == cutoff.position)
            previous_rule = self._replace(closures=self.closures[:step])
            claim, fallback = previous_rule.claims(vectors[members], cutoff.position)
            is_tied = claim == cutoff.claim
            is_evicted = np.where(
                is_tied, ids[members] > cutoff.point_id, claim > cutoff.claim
            )
            position[members[is_evicted]] = fallback[is_evicted]
        return position, nearest_position

    def claims(
        self, vectors: np.ndarray, position: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's claim on an open center, and the index of its fallback center.

        A claim is a relative cost: the distance to this center minus the minimum penalized distance
        to any other open center. Lower values have higher priority.
        """
        excluded = [position, *(cutoff.position for cutoff in self.closures)]
        alternatives = np.delete(np.arange(len(self.centers)), excluded)
        claim = distances(vectors, self.centers[position])
        fallback = np.empty(len(vectors), int)
        step = max(1, _COORDINATES_PER_BATCH // self.centers.size)
        for start in range(0, len(vectors), step):
            dists = distances(
                vectors[start : start + step, None], self.centers[alternatives]
            )
            claim[start : start + step] -= (dists + self.prices[alternatives]).min(
                axis=1
            )
            fallback[start : start + step] = alternatives[dists.argmin(axis=1)]
        return claim, fallback


def compute_capacity_penalties(dists: np.ndarray, max_share: float) -> np.ndarray:
    """Compute penalties that limit each column of a distance matrix to ``max_share`` of the rows.

    Solves the dual of the optimal transport problem by Sinkhorn scaling with temperature annealing
    (Cuturi, 2013; Schmitzer, 2019). Columns with spare capacity get no penalty.
    """
    excess = dists - dists.min(axis=1, keepdims=True)
    penalties = np.zeros(dists.shape[1])
    gaps = np.where(excess > 0, excess, np.inf).min(axis=1)
    temperature = excess.max()
    min_temperature = max(np.median(gaps) / 1000, temperature * 1e-12)
    while temperature > min_temperature:
        costs = excess + penalties
        kernel = np.exp(
            ((costs.min(axis=1, keepdims=True) - costs) / temperature).clip(min=-400)
        )
        max_factors = np.exp(np.minimum(penalties / temperature, _MAX_EXPONENT))
        factors = np.ones(len(penalties))
        for _ in range(_SINKHORN_ITERATIONS_PER_LEVEL):
            factors = max_share * len(dists) / ((1 / (kernel @ factors)) @ kernel)
            factors = factors.clip(np.exp(-_MAX_EXPONENT), max_factors)
        penalties -= temperature * np.log(factors)
        temperature /= 2
    return penalties
