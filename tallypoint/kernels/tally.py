"""Per-cluster sufficient statistics for Lloyd iterations and scoring."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallypoint.kernels.block import PointBlock
from tallypoint.kernels.nearest import nearest


class ClusterStats(NamedTuple):
    """Sums over the points assigned to each center. Additive across disjoint blocks."""

    n: np.ndarray
    weight: np.ndarray
    moved: np.ndarray
    distance_sum: np.ndarray
    weighted_distance_sum: np.ndarray
    squared_error: np.ndarray
    vector_sum: np.ndarray

    @classmethod
    def empty(cls, centers: np.ndarray) -> ClusterStats:
        counts = np.zeros((3, len(centers)), dtype=np.int64)
        return cls(*counts, *np.zeros((3, len(centers))), np.zeros(centers.shape))

    @classmethod
    def of(
        cls,
        block: PointBlock,
        centers: np.ndarray,
        previous_centers: np.ndarray | None = None,
    ) -> ClusterStats:
        """Aggregate ``block`` by cluster; ``moved`` counts points reassigned since ``previous_centers``."""
        assignments, distance = nearest(block.vector, centers)
        reassigned = (
            previous_centers is not None
            and assignments != nearest(block.vector, previous_centers)[0]
        )
        return cls.per_point(block, distance, reassigned).summed_at(
            assignments, centers
        )

    @classmethod
    def per_point(
        cls,
        block: PointBlock,
        distance: np.ndarray,
        reassigned: np.ndarray | bool = False,
    ) -> ClusterStats:
        """Return each point's contribution to the statistics, given the ``distance`` to its center."""
        weighted_distance = block.weight * distance
        return cls(
            n=block.copies,
            weight=block.weight,
            moved=block.copies * reassigned,
            distance_sum=block.copies * distance,
            weighted_distance_sum=weighted_distance,
            squared_error=weighted_distance * distance,
            vector_sum=block.vector * block.weight.astype(float)[:, None],
        )

    def summed_at(self, assignments: np.ndarray, centers: np.ndarray) -> ClusterStats:
        """Sum these rows, grouped by their center index in ``assignments``."""
        total = ClusterStats.empty(centers)
        columns = zip(
            (*total[:-1], *total.vector_sum.T), (*self[:-1], *self.vector_sum.T)
        )
        for sums, values in columns:
            np.add.at(sums, assignments, values)
        return total

    def plus(self, other: ClusterStats) -> ClusterStats:
        return ClusterStats(*map(np.add, self, other))

    @property
    def objective(self) -> float | None:
        """Unweighted mean distance to the nearest center, or None if there are no points."""
        num_points = self.n.sum()
        return float(self.distance_sum.sum() / num_points) if num_points else None

    def centroids(
        self, centers: np.ndarray, carry_previous: bool = False
    ) -> np.ndarray:
        """Return the weighted mean of each cluster; a zero-weight cluster keeps its center.

        ``carry_previous`` adds the current center to the vector sum without increasing the weight.
        """
        if carry_previous:
            sums = centers + self.vector_sum
            update_mask = self.weight > 0
        else:
            # A center with zero weighted distance is already the mean; skip it to avoid rounding error.
            sums = self.vector_sum
            update_mask = (self.weight > 0) & (self.weighted_distance_sum != 0)
        return np.divide(
            sums, self.weight[:, None], out=centers.copy(), where=update_mask[:, None]
        )
