"""Bipartite matching between two sets of centers that minimizes total distance."""

import numpy as np

from tallypoint.kernels.nearest import distances


def min_cost_matching(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Return the index of each ``old`` vector's match in ``new``, which must be the same length.

    Uses the Hungarian algorithm with shortest augmenting paths. Distances are computed one row at
    a time, so memory is linear rather than quadratic in the number of centers.
    """
    size = len(old)
    matches = np.full(size, -1)
    old_potentials = np.zeros(size)
    new_potentials = np.zeros(size)
    for root in range(size):
        slack = np.full(size, np.inf)
        predecessors = np.full(size, -1)
        is_visited = np.zeros(size, bool)
        new_index = root
        old_index = -1
        while new_index >= 0:
            reduced_costs = (
                distances(old, new[new_index])
                - new_potentials[new_index]
                - old_potentials
            )
            is_shorter = ~is_visited & (reduced_costs < slack)
            slack[is_shorter], predecessors[is_shorter] = (
                reduced_costs[is_shorter],
                old_index,
            )
            old_index = np.flatnonzero(~is_visited)[slack[~is_visited].argmin()]
            delta = slack[old_index]
            new_potentials[[root, *matches[is_visited]]] += delta
            old_potentials[is_visited] -= delta
            slack -= delta
            is_visited[old_index], new_index = True, matches[old_index]
        while old_index >= 0:
            previous = predecessors[old_index]
            matches[old_index], old_index = (
                matches[previous] if previous >= 0 else root
            ), previous
    return matches
