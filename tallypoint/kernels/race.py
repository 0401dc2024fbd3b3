"""Distance-proportional seeding that uses an exponential race to select many centers per scan.

Each point draws an exponentially distributed budget, seeded by its id, and consumes it at the rate
``weight * distance to the nearest center``. The first point to exhaust its budget becomes the next
center. The exponential distribution is memoryless, so the selection probability is exactly
proportional to that rate (Makarychev, Reddy and Shan, "Improved Guarantees for k-means++ and
k-means++ Parallel", 2020).

Adding a center can only lower the other points' rates. The leaders (the points with the earliest
finish times) therefore determine every selection up to the time the last of them would have
finished. The result does not depend on the number of leaders or on how the points are partitioned.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np

from tallypoint.kernels.block import PointBlock
from tallypoint.kernels.nearest import distances

# Cap for distances whose square overflows, so that every rate stays finite.
_MAX_DISTANCE = 1e280

# Shifts and multipliers of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

# Computes the distances from points to selected centers.
DistanceFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def derive_seed(*parts: object) -> int:
    """Hash ``parts`` into an independent 63-bit seed that is deterministic across processes."""
    digest = hashlib.blake2b("/".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXING_STEPS:
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    return bits


def uniform_draws(ids: np.ndarray, seed: int) -> np.ndarray:
    """Return a deterministic uniform sample from the open interval (0, 1) for each id."""
    bits = _mix_bits(_mix_bits(ids.astype(np.uint64)) + np.uint64(seed))
    return ((bits >> np.uint64(12)) + 0.5) / 2**52


def _exponential_draws(ids: np.ndarray, seed: int) -> np.ndarray:
    return -np.log(uniform_draws(ids, seed))


class SeedingState:
    """Tracks the selection of ``k`` centers, optionally starting from ``given`` centers.

    ``vectors`` holds all centers; ``point_ids`` and ``weights`` cover only the sampled ones.
    """

    def __init__(
        self,
        k: int,
        seed: int,
        given: Iterable[np.ndarray] = (),
        measure: DistanceFunction = distances,
    ):
        self.k = k
        self.seed = seed
        self.measure = measure
        self.leader_count = 12 * k + 128
        self.point_ids: list[int] = []
        self.weights: list[int] = []
        self.vectors: list[np.ndarray] = list(given)
        self.finished = len(self.vectors) >= k
        self._waits = [0.0] * len(self.vectors)

    @property
    def wanted_leaders(self) -> int:
        """Number of leaders ``advance`` needs next; one for the uniformly sampled first center."""
        return self.leader_count if self.vectors else 1

    def time_left(self, block: PointBlock) -> np.ndarray:
        """Return each point's time to finish given the current centers; infinite at rate zero."""
        if not self.vectors:
            return (
                _exponential_draws(block.point_id, derive_seed(self.seed, "first"))
                / block.copies
            )
        return time_to_finish(*self._standing(block))

    def leaders(self, block: PointBlock) -> PointBlock:
        """Return the points in ``block`` with the earliest finish times, earliest first."""
        return block.take(
            select_earliest_rows(block, self.time_left(block), self.wanted_leaders)
        )

    def replays(self, page_size: int) -> Iterator[Callable]:
        """Yield functions that each replay up to ``page_size`` center selections.

        Apply them in order to compute a block's budgets and rates.
        """
        for start in range(0, len(self.vectors), page_size):
            page = slice(start, start + page_size)
            yield partial(
                _replay_picks,
                self.seed,
                self.measure,
                self.vectors[page],
                self._waits[page],
            )

    def advance(self, leaders: PointBlock | None) -> None:
        """Select every center the global leaders determine; at least one if there are leaders."""
        if leaders is None or not leaders.size:
            self.finished = True
            return
        if not self.vectors:
            self._pick(leaders, 0, 0.0)
            return
        budget, rate = self._standing(leaders)
        may_be_truncated = leaders.size == self.wanted_leaders
        horizon = time_to_finish(budget, rate).max() if may_be_truncated else np.inf
        while not self.finished:
            times = time_to_finish(budget, rate)
            row = times.argmin()
            wait = times[row]
            if wait > horizon or wait == np.inf:
                self.finished = not may_be_truncated
                return
            horizon -= wait
            self._pick(leaders, row, wait)
            distance = self.measure(leaders.vector, self.vectors[-1])
            budget, rate = _apply_pick(leaders, budget, rate, distance, wait)

    def _pick(self, block: PointBlock, row: int, wait: float) -> None:
        self.point_ids.append(int(block.point_id[row]))
        self.weights.append(int(block.weight[row]))
        self.vectors.append(block.vector[row].copy())
        self._waits.append(wait)
        self.finished = len(self.vectors) == self.k

    def _standing(self, block: PointBlock) -> tuple[np.ndarray, np.ndarray]:
        return _replay_picks(self.seed, self.measure, self.vectors, self._waits, block)


def select_earliest_rows(
    block: PointBlock, times: np.ndarray, limit: int
) -> np.ndarray:
    """Return the row indices of the ``limit`` smallest finite ``times``, earliest first."""
    rows = np.flatnonzero(np.isfinite(times))
    if len(rows) > limit:
        rows = np.flatnonzero(times <= np.partition(times, limit)[limit])
    return rows[np.lexsort((block.point_id[rows], times[rows]))[:limit]]


def _replay_picks(
    seed: int,
    measure: DistanceFunction,
    vectors: list[np.ndarray],
    waits: list[float],
    block: PointBlock,
    standing: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's remaining budget and current rate after adding the given centers."""
    if standing is None:
        standing = (
            _exponential_draws(block.point_id, derive_seed(seed, "later")),
            block.weight * _MAX_DISTANCE,
        )
    budget, rate = standing
    for vector, wait in zip(vectors, waits):
        budget, rate = _apply_pick(
            block, budget, rate, measure(block.vector, vector), wait
        )
    return budget, rate


def _apply_pick(
    block: PointBlock,
    budget: np.ndarray,
    rate: np.ndarray,
    distance: np.ndarray,
    wait: float,
) -> tuple[np.ndarray, np.ndarray]:
    distance = np.minimum(distance, _MAX_DISTANCE)
    return np.maximum(budget - wait * rate, 0), np.minimum(
        rate, block.weight * distance
    )


def time_to_finish(budget: np.ndarray, rate: np.ndarray) -> np.ndarray:
    return np.divide(budget, rate, out=np.full(len(rate), np.inf), where=rate > 0)
