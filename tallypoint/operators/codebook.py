"""Approximate assignment to a large center set, comparing most points with only a few candidates."""

from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallypoint.arguments import require_fraction
from tallypoint.kernels.block import PointBlock, positions_by_key, to_finite_matrix
from tallypoint.kernels.nearest import CenterSearch, distances, nearest
from tallypoint.operators.assignment import Finder, assign_by_search
from tallypoint.operators.centers import Centers
from tallypoint.operators.fitting import FitSpec, fit_models, specs_by_model
from tallypoint.operators.scans import TaskScan

# Average number of shortlists that contain each center.
_OVERLAP = 6

_FARTHEST = np.finfo(float).max


class Shortlists:
    """An index of about ``sqrt(k)`` anchors, each with a shortlist of its nearest centers.

    Shortlists store indices into a shared center matrix, so the memory overhead is small.
    """

    def __init__(self, centers: np.ndarray):
        ones = np.ones(len(centers), dtype=np.int64)
        scan = TaskScan([(0, PointBlock(np.arange(len(centers)), ones, ones, centers))])
        (anchor_fit,) = fit_models(
            scan, specs_by_model([FitSpec(isqrt(len(centers)), iterations=5)])
        )
        self._anchors = CenterSearch(anchor_fit.centers)
        self._centers = centers
        self._members = []
        self._reach = []
        shortlist_size = min(_OVERLAP * isqrt(len(centers)), len(centers))
        for anchor in anchor_fit.centers:
            anchor_distances = np.append(
                distances(centers, anchor).clip(max=_FARTHEST), np.inf
            )
            order = np.argpartition(anchor_distances, shortlist_size)
            self._members.append(np.sort(order[:shortlist_size]).astype(np.int32))
            self._reach.append(anchor_distances[order[shortlist_size]])

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each vector's nearest center within the shortlist of its nearest anchor.

        Returns the center indices, the distances, and a lower bound (from the triangle inequality)
        on the distance to any center outside the shortlist.
        """
        anchor_idx, anchor_distances = self._anchors.nearest(vectors)
        center_idx = np.empty_like(anchor_idx)
        distance = np.empty_like(anchor_distances)
        for anchor, row_idx in positions_by_key(anchor_idx):
            candidates = self._members[anchor]
            nearest_idx, distance[row_idx] = nearest(
                vectors[row_idx], self._centers[candidates]
            )
            center_idx[row_idx] = candidates[nearest_idx]
        return center_idx, distance, np.take(self._reach, anchor_idx) - anchor_distances


def approx_assign_clusters(
    points: DataFrame, centers: DataFrame, tolerance: float
) -> DataFrame:
    """Like ``assign_clusters``, but allow up to ``1 + tolerance`` times the nearest distance.

    The bound holds for every point on any input: if the shortlist cannot guarantee it, the point
    falls back to an exact search. ``distance`` is the exact distance to the chosen center.
    """
    require_fraction("tolerance", tolerance)
    return assign_by_search(
        points, centers, partial(_make_approx_finder, tolerance=tolerance)
    )


def _make_approx_finder(centers: Centers, tolerance: float) -> Finder:
    cluster_numbers, center_vectors = centers
    shortlists = Shortlists(center_vectors)
    exact_search = CenterSearch(center_vectors)

    def find_approx_nearest(vectors: pa.Array) -> pa.Array:
        matrix = to_finite_matrix(vectors)
        center_idx, distance, lower_bound = shortlists.search(matrix)
        needs_fallback = ~(distance <= (1 + tolerance) * lower_bound)
        center_idx[needs_fallback], distance[needs_fallback] = exact_search.nearest(
            matrix[needs_fallback]
        )
        return pa.StructArray.from_arrays(
            [cluster_numbers[center_idx], distance], ["cluster_no", "distance"]
        )

    return find_approx_nearest
