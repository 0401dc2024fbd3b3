"""K-nearest-neighbor search between a block of queries and a block of targets."""

from collections.abc import Iterator

import numpy as np

from tallypoint.kernels.nearest import distances

_PAIRS_PER_BATCH = 2**18
_PAIRS_IN_CACHE = 2**17
_TARGETS_PER_BATCH = 16
_BISECTING_ITERATIONS = 5

# Upper bound on the relative error of a double-precision dot product.
_ROUNDING_TOLERANCE = 1e-10


def find_k_nearest(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest targets, unsorted.

    Neighbors are selected with a matrix product, and exact distances are computed only for them.
    """
    k = min(k, len(targets))
    origin = np.median(targets, axis=0)
    shifted = targets - origin
    factors = np.vstack([-2 * shifted.T, (shifted * shifted).sum(axis=1)])
    positions = np.empty((len(queries), k), int)
    dists = np.empty((len(queries), k))
    step = max(1, _PAIRS_PER_BATCH // len(targets))
    for start in range(0, len(queries), step):
        batch = queries[start : start + step]
        scores = np.column_stack([batch - origin, np.ones(len(batch))]) @ factors
        best = positions[start : start + step] = scores.argpartition(k - 1, axis=1)[
            :, :k
        ]
        dists[start : start + step] = distances(batch[:, None], targets[best])
    return positions, dists


def kth_neighbor_distance(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's distance to its ``k``-th nearest target, padded for rounding error.

    The result is accurate for queries near the first target.
    """
    offsets = queries - targets[0]
    shifted = targets - targets[0]
    factors = np.vstack([-2 * shifted.T, (shifted * shifted).sum(axis=1)])
    squares = (1 + _ROUNDING_TOLERANCE) * (offsets * offsets).sum(axis=1)
    step = _PAIRS_IN_CACHE // len(targets) + 1
    for start in range(0, len(offsets), step):
        batch = offsets[start : start + step]
        scores = np.column_stack([batch, np.ones(len(batch))]) @ factors
        scores.partition(k - 1, axis=1)
        squares[start : start + step] += scores[:, k - 1]
    return (1 + _ROUNDING_TOLERANCE) * np.sqrt(np.abs(squares))


class RadiusSearch:
    """Finds the targets within each query's radius using matrix products.

    Each radius is padded by the rounding error bound, so no target within it is missed. Single
    precision is used unless it would significantly inflate many of the radii.
    """

    def __init__(self, queries: np.ndarray, radii: np.ndarray):
        count, dimension = queries.shape
        self._origin = np.median(queries[:: 1 + count // 256], axis=0)
        shifted = queries - self._origin
        squared_radii = radii * radii
        self._norms = np.einsum("ij,ij->i", shifted, shifted)
        error_factor = 2 * (dimension + 4)
        error_bound = error_factor * np.finfo(np.float32).eps * self._norms + 1e-30
        is_imprecise = np.mean((100 * error_bound > squared_radii) & (radii > 0)) > 0.01
        may_overflow = (
            max(self._norms.max(), squared_radii.max(initial=0, where=radii < np.inf))
            > 1e30
        )
        finfo = np.finfo(np.float64 if is_imprecise or may_overflow else np.float32)
        self._error, self._floor = (
            error_factor * float(x) for x in (finfo.eps, finfo.tiny)
        )
        self._factors = np.ones((count, dimension + 2), finfo.dtype)
        self._factors[:, :dimension] = shifted
        self._all = np.arange(count)
        self.resize(self._all, radii)

    def resize(self, rows: np.ndarray, radii: np.ndarray) -> None:
        padded_squared_radii = (1 + self._error) * radii * radii + self._floor
        self._factors[rows, -1] = (1 - self._error) * self._norms[
            rows
        ] - padded_squared_radii

    def pairs(
        self, targets: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, target indices) for in-radius matches of ``rows``."""
        shifted = targets - self._origin
        norms = (1 - self._error) * np.einsum("ij,ij->i", shifted, shifted)
        factors = np.vstack([-2 * shifted.T, norms, np.ones(len(targets))])
        factors = factors.astype(self._factors.dtype, order="C")
        step = max(1, _PAIRS_IN_CACHE // max(factors.shape))
        buffer = []
        count = 0
        for start in range(0, len(rows), step):
            with np.errstate(invalid="ignore", over="ignore"):
                excess = (
                    self._factors.take(rows[start : start + step], axis=0) @ factors
                )
            # Negate the comparison so that NaN caused by overflow counts as within the radius.
            buffer.append(_sparse_flatnonzero(~(excess > 0)) + start * len(targets))
            count += len(buffer[-1])
            if count >= _PAIRS_IN_CACHE or start + step >= len(rows):
                row_offsets, positions = np.divmod(np.concatenate(buffer), len(targets))
                yield rows[row_offsets], positions
                buffer, count = [], 0

    def holding_any(self, targets: np.ndarray) -> np.ndarray:
        """Return the indices of queries with at least one of ``targets`` within their radius."""
        has_match = np.zeros(len(self._all), bool)
        for rows, _ in self.pairs(targets, self._all):
            has_match[rows] = True
        return np.flatnonzero(has_match)

    def holding_each(self, targets: np.ndarray) -> Iterator[np.ndarray]:
        """For each target, yield the indices of queries that have it within their radius."""
        for start in range(0, len(targets), _TARGETS_PER_BATCH):
            batch = targets[start : start + _TARGETS_PER_BATCH]
            rows, positions = map(np.concatenate, zip(*self.pairs(batch, self._all)))
            yield from (rows[positions == position] for position in range(len(batch)))


class Shortlists:
    """Unsorted indices (``positions``) and distances (``lengths``) of each query's best neighbors.

    An empty slot has index -1 and a distance threshold; only a closer target can fill it.
    """

    def __init__(
        self,
        queries: np.ndarray,
        targets: np.ndarray,
        positions: np.ndarray,
        dists: np.ndarray,
    ):
        self.positions = positions
        self.lengths = dists
        self.bounds = dists.max(axis=1)
        self._queries, self._targets = queries, targets
        self._balls = RadiusSearch(queries, self.bounds)

    def offer(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        """Update the neighbors of ``rows`` with target indices not yet evaluated for them."""
        step = max(1, _PAIRS_PER_BATCH // self._queries.shape[1])
        for query_rows, matches in self._balls.pairs(self._targets[candidates], rows):
            for start in range(0, len(query_rows), step):
                self._insert(
                    query_rows[start : start + step],
                    candidates[matches[start : start + step]],
                )

    def _insert(self, rows: np.ndarray, positions: np.ndarray) -> None:
        """Repeatedly replace each query's farthest neighbor with its best candidate, if closer."""
        dists = distances(
            self._queries.take(rows, axis=0), self._targets.take(positions, axis=0)
        )
        order = dists.argsort()
        order = order[rows[order].argsort(kind="stable")]
        while len(order := order[dists[order] < self.bounds[rows[order]]]):
            query_rows = rows[order]
            is_first = np.ones(len(order), bool)
            is_first[1:] = query_rows[1:] != query_rows[:-1]
            query_rows = query_rows[is_first]
            selected = order[is_first]
            order = order[~is_first]
            farthest = query_rows, self.lengths.take(query_rows, axis=0).argmax(axis=1)
            self.positions[farthest], self.lengths[farthest] = (
                positions[selected],
                dists[selected],
            )
            self.bounds[query_rows] = self.lengths.take(query_rows, axis=0).max(axis=1)
        self._balls.resize(rows, self.bounds[rows])


def group_nearby_centers(
    centers: np.ndarray, sizes: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Bisect center indices with 2-means until each group has one center or fits ``capacity``."""
    groups, pending = [], [np.arange(len(centers))]
    while pending:
        group = pending.pop()
        if len(group) == 1 or sizes[group].sum() <= capacity:
            groups.append(group)
            continue
        vectors, weights = centers[group], sizes[group]
        axis = np.subtract(*np.quantile(vectors, [0.9, 0.1], axis=0)).argmax()
        is_left = vectors[:, axis].argsort().argsort() < len(group) // 2
        for _ in range(_BISECTING_ITERATIONS):
            left, right = (
                np.average(vectors[mask], 0, weights[mask])
                for mask in (is_left, ~is_left)
            )
            is_nearer_left = distances(vectors, left) < distances(vectors, right)
            if 0 < is_nearer_left.sum() < len(group):
                is_left = is_nearer_left
        pending += [group[is_left], group[~is_left]]
    return groups


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero``, packing bits to skip eight false entries at a time."""
    packed = np.packbits(mask.ravel())
    nonzero_bytes = np.flatnonzero(packed != 0)
    bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return 8 * nonzero_bytes[bits >> 3] + (bits & 7)
