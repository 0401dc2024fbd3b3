"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin id; ids are consecutive from 0. Genes are whole bins, so offspring
inherit groups of items that pack well together.
"""

from bisect import bisect_left, bisect_right, insort

import numpy as np

# Per-crossover limits: bins injected from the donor, and emptiest and random bins removed from the host.
_INJECTED_BINS = 12
_EMPTIEST_BINS = 3
_RANDOM_BINS = 8

# Maximum sizes sampled when searching for two items that fill a bin in an initial packing.
_PAIR_TRIALS = 24


class Island:
    """Evolves packings of items with positive ``sizes`` into bins of ``capacity``."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self._sizes = sizes
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = bin_count_lower_bound(sizes, capacity)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomized greedy packings.

        Including best-fit decreasing guarantees that no result is worse than that baseline.
        Stops early once a packing is provably optimal.
        """
        population = [self.best_fit(np.full(len(self._sizes), -1))]
        while len(population) < population_size and not self.is_optimal(population[-1]):
            population.append(self._filled_in_turn())
        return population

    def is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() + 1 == self._fewest_bins

    def evolve(
        self, population: list[np.ndarray], num_offspring: int
    ) -> list[np.ndarray]:
        """Evolve by tournament selection, replacing the worst member. Return the population best first."""
        ranked = sorted(
            ((self.cost(member), member) for member in population), key=_get_cost
        )
        for _ in range(num_offspring):
            if self.is_optimal(ranked[0][1]):
                break
            host, donor = self._random.integers(len(ranked), size=(2, 2)).min(axis=1)
            child = self.crossover(ranked[host][1], ranked[donor][1])
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=_get_cost)
                ranked.pop()
        return [member for _, member in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, which are closer to freeing a bin."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins from ``donor`` into ``host`` and repack the displaced items.

        Prefers donor bins that are much fuller than their items' host bins. Host bins that lose an
        item are removed, as are the emptiest ones and, as a mutation, a few random underfilled ones.
        """
        host_loads = self._loads(host)
        donor_loads = self._loads(donor)
        gains = np.bincount(donor, donor_loads[donor] - host_loads[host])
        injection_scores = (
            gains
            * (donor_loads >= np.median(donor_loads))
            * self._random.random(len(gains))
        )
        injected_bins = np.argsort(-injection_scores)[
            : self._random.integers(1, _INJECTED_BINS + 1)
        ]
        is_inherited = np.isin(donor, injected_bins)
        mutation_scores = (self._capacity - host_loads) * self._random.random(
            len(host_loads)
        ) ** 4
        is_removed = np.zeros(len(host_loads), bool)
        is_removed[host[is_inherited]] = True
        is_removed[np.argsort(host_loads)[:_EMPTIEST_BINS]] = True
        is_removed[
            np.argsort(-mutation_scores)[: self._random.integers(_RANDOM_BINS + 1)]
        ] = True
        child = np.where(is_removed[host], -1, host)
        child[is_inherited] = len(host_loads) + donor[is_inherited]
        return self.best_fit(child)

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Place each unassigned item (marked -1), largest first, in the fullest bin that has room."""
        packing = packing.copy()
        unassigned = np.flatnonzero(packing < 0)
        unassigned = unassigned[np.argsort(-self._sizes[unassigned], kind="stable")]
        loads = self._loads(packing + 1)[1:]
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[open_bin_ids]).tolist(), open_bin_ids.tolist())
        )
        num_bins = len(loads)
        for item, size in zip(unassigned.tolist(), self._sizes[unassigned].tolist()):
            best_index = bisect_left(open_bins, (size, 0))
            if best_index < len(open_bins):
                free_space, bin_id = open_bins.pop(best_index)
            else:
                free_space = self._capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._sizes).astype(np.int64)

    def _filled_in_turn(self) -> np.ndarray:
        """Fill one bin at a time, starting with the largest item and ending with one or two tight fits."""
        items_by_size: dict[int, list[int]] = {}
        order = self._random.permutation(len(self._sizes))
        for item, size in zip(order.tolist(), self._sizes[order].tolist()):
            items_by_size.setdefault(size, []).append(item)
        sizes = sorted(items_by_size)
        packing = np.empty(len(order), np.int64)
        bin_id, free_space = 0, self._capacity
        while sizes:
            num_fitting = bisect_right(sizes, free_space)
            if not num_fitting:
                bin_id, free_space = bin_id + 1, self._capacity
                continue
            size = sizes[num_fitting - 1]
            if size < free_space < self._capacity:
                size = self._tightest(sizes, num_fitting, free_space)
            packing[items_by_size[size].pop()] = bin_id
            free_space -= size
            if not items_by_size[size]:
                del items_by_size[size], sizes[bisect_left(sizes, size)]
        return packing

    def _tightest(self, sizes: list[int], num_fitting: int, free_space: int) -> int:
        """Return the largest size that fits, or a sampled size that leaves less slack as part of a pair."""
        best_size = sizes[num_fitting - 1]
        min_slack = free_space - sizes[num_fitting - 1]
        num_pairable = bisect_right(sizes, free_space - sizes[0])
        for draw in self._random.random(min(_PAIR_TRIALS, num_pairable)).tolist():
            size = sizes[int(draw * num_pairable)]
            slack = (
                free_space - size - sizes[bisect_right(sizes, free_space - size) - 1]
            )
            if slack < min_slack:
                best_size, min_slack = size, slack
            if not slack:
                break
        return best_size


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    sorted_sizes = np.sort(sizes)
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_sizes)])
    thresholds = np.unique(np.append(sorted_sizes[2 * sorted_sizes <= capacity], 0))
    starts = np.searchsorted(sorted_sizes, thresholds)
    ends = np.searchsorted(sorted_sizes, capacity - thresholds, side="right")
    bounds = (
        len(sorted_sizes) - ends - (prefix_sums[starts] - prefix_sums[ends]) // capacity
    )
    return int(max(bounds.max(), (2 * sorted_sizes > capacity).sum()))


def _get_cost(entry: tuple) -> tuple[int, int]:
    return entry[0]
