"""Exact nearest-center search, accelerated by matrix multiplication."""

import numpy as np

# Batch size limits, chosen so that intermediate arrays fit in the CPU cache.
_PAIRS_PER_BATCH = 2**18
_COORDINATES_PER_BATCH = 2**16


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between matching rows, or from every row to a single vector.

    Squares are summed in dimension order, so results do not depend on a vector's array position.
    """
    squares = left - right
    if squares.shape[-1] == 1:
        return np.abs(squares[..., 0])
    squares *= squares
    total = squares[..., 0].copy()
    for dim in range(1, squares.shape[-1]):
        total += squares[..., dim]
    return np.sqrt(total)


def capped_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute ``distances`` over all but the last coordinate, which caps each point's distance."""
    return np.minimum(distances(points[..., :-1], centers[..., :-1]), points[..., -1])


def nearest(vectors: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest center index and distance, breaking ties by lowest index."""
    return CenterSearch(centers).nearest(vectors)


def update_nearest_centers(
    vectors: np.ndarray, page: np.ndarray, offset: int, previous: np.ndarray | None
) -> np.ndarray:
    """Return the best ``[indices, distances]`` after a ``page`` of centers at ``offset``."""
    position, distance = nearest(vectors, page)
    current = np.stack([position + offset, distance])
    return (
        current
        if previous is None
        else np.where(distance < previous[1], current, previous)
    )


class CenterSearch:
    """Finds the ``places`` nearest centers for each vector in a batch.

    A single-precision matrix product scores every pair as ``x.c - |c|^2 / 2``, which is highest
    for the nearest center. This is too imprecise to resolve near ties, so exact distances are
    computed for centers that score within the error bound of the best.

    The origin is shifted to the center closest to the mean. No top-ranked candidate is then much
    farther from the origin than the vector is, so distant centers do not widen the error bound.
    """

    def __init__(self, centers: np.ndarray, places: int = 1):
        self._centers, self._places = centers, places
        self._origin = centers[_squared_norms(centers - centers.mean(axis=0)).argmin()]
        shifted = centers - self._origin
        norms = _squared_norms(shifted)
        self._factors = np.vstack([shifted.T, -norms / 2]).astype(np.float32, order="C")
        self._reach = np.float32(np.partition(norms, places - 1)[places - 1])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        position, distance = self.ranked(vectors)
        return position[0], distance[0]

    def ranked(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the nearest centers, with one row per rank."""
        count, (center_count, dimension) = len(vectors), self._centers.shape
        if count and vectors.shape[1] != dimension:
            raise ValueError(
                f"points have {vectors.shape[1]} dimensions, centers {dimension}"
            )
        position = np.empty((self._places, count), dtype=np.int64)
        distance = np.empty(position.shape)
        step = max(
            16,
            min(_PAIRS_PER_BATCH // center_count, _COORDINATES_PER_BATCH // dimension),
        )
        for start in range(0, count, step):
            batch_slice = slice(start, start + step)
            points = vectors[batch_slice]
            scores, error_bound = self._score(points)
            for rank in range(self._places):
                best = self._best(
                    points, scores, error_bound, taken=position[:rank, batch_slice]
                )
                position[rank, batch_slice] = best
                distance[rank, batch_slice] = distances(
                    points, self._centers.take(best, axis=0)
                )
        return position, distance

    def _score(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a score per point-center pair and a rounding error bound per point."""
        count, dimension = points.shape
        augmented = np.ones((count, dimension + 1), dtype=np.float32)
        augmented[:, :-1] = points - self._origin
        magnitude = 8 * (_squared_norms(augmented[:, :-1]) + self._reach)
        finfo = np.finfo(np.float32)
        return augmented @ self._factors, (dimension + 4) * (
            finfo.eps * magnitude + finfo.tiny
        )

    def _best(
        self,
        points: np.ndarray,
        scores: np.ndarray,
        error_bound: np.ndarray,
        taken: np.ndarray,
    ) -> np.ndarray:
        """Return each point's nearest center, excluding those ``taken`` by earlier ranks."""
        rows = np.arange(len(points))
        scores[rows, taken] = -np.inf
        best = scores.argmax(axis=1)
        best_score = scores[rows, best]
        scores[rows, best] = -np.inf
        second_score = scores[rows, scores.argmax(axis=1)]
        scores[rows, best] = best_score

        # Negate the comparisons so that NaN scores caused by overflow also count as near ties.
        threshold = best_score - error_bound
        near_ties = np.flatnonzero(~(second_score < threshold))
        if len(near_ties):
            is_candidate = ~(scores[near_ties] < threshold[near_ties, None])
            is_candidate[np.arange(len(near_ties)), taken[:, near_ties]] = False
            row, center = np.divmod(np.flatnonzero(is_candidate), len(self._centers))
            order = np.lexsort(
                (distances(points[near_ties[row]], self._centers[center]), row)
            )
            best[near_ties] = center[
                order[np.searchsorted(row, np.arange(len(near_ties)))]
            ]
        return best


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
