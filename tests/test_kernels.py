from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallypoint.functions import evaluation
from tallypoint.kernels.block import PointBlock, to_finite_matrix
from tallypoint.kernels.nearest import CenterSearch, distances, nearest
from tallypoint.kernels.race import SeedingState
from tallypoint.kernels.tally import ClusterStats
from tests import brute_force

SQUARE = np.array([[0.0, 0], [0, 2], [10, 0], [10, 2]])


def make_block(vectors, weights=None, copies=None):
    ones = np.ones(len(vectors), dtype=np.int64)
    copies = ones if copies is None else np.array(copies)
    weights = copies if weights is None else np.array(weights)
    return PointBlock(
        np.arange(len(vectors)), copies, weights, np.array(vectors, dtype=float)
    )


def sample_point_ids(block, k, seed, leader_count=None):
    state = SeedingState(k, seed)
    state.leader_count = leader_count or state.leader_count
    while not state.finished:
        state.advance(state.leaders(block))
    return tuple(state.point_ids)


def grid_points(least):
    return arrays(
        float,
        st.tuples(st.integers(least, 30), st.just(3)),
        elements=st.integers(-3, 3),
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@settings(deadline=None, max_examples=300, database=None)
@given(
    grid_points(0),
    grid_points(2),
    st.sampled_from([1e-170, 1e-30, 1e-21, 0.1, 1, 1e18, 1e19, 1e30, 1e170]),
    st.sampled_from([0, 1e9]),
)
def test_prefiltering_preserves_two_nearest_centers(points, centers, scale, offset):
    points = (points + offset) * scale
    centers = (centers + offset) * scale
    distance_matrix = distances(points[:, None], centers[None])
    ranking = np.argsort(distance_matrix, axis=1, kind="stable")[:, :2]
    position, distance = CenterSearch(centers, places=2).ranked(points)
    assert np.array_equal(position.T, ranking)
    assert np.array_equal(
        distance.T, np.take_along_axis(distance_matrix, ranking, axis=1)
    )


def test_nearest_distinguishes_centers_beyond_float32_precision():
    rng = np.random.default_rng(0)
    centers = np.repeat(rng.normal(0, 1e4, (40, 16)), 25, axis=0)
    centers += rng.normal(0, 1e-3, centers.shape)
    points = centers[rng.integers(1000, size=3000)] + rng.normal(0, 1e-3, (3000, 16))
    assert np.array_equal(
        nearest(points, centers)[0], brute_force.nearest(points, centers)[0]
    )


@pytest.mark.parametrize(
    "bad", [None, [1.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
)
def test_rejects_invalid_vectors(bad):
    with pytest.raises(ValueError, match="vectors must"):
        to_finite_matrix(pa.array([[0.0, 0.0], bad]))


@pytest.mark.parametrize("leader_count", [None, 2])
def test_sampled_sequences_match_exact_probabilities(leader_count):
    weights, num_trials = np.array([1, 3, 1, 1]), 6000
    block = make_block(SQUARE, weights)
    counts = Counter(
        sample_point_ids(block, 3, seed, leader_count) for seed in range(num_trials)
    )
    for point_ids in permutations(range(4), 3):
        probability = 1 / 4
        for step in (1, 2):
            mass = (
                weights * brute_force.nearest(SQUARE, SQUARE[list(point_ids[:step])])[1]
            )
            probability *= mass[point_ids[step]] / mass.sum()
        assert abs(counts[point_ids] - num_trials * probability) < 4 * np.sqrt(
            num_trials * probability
        )


def test_first_center_sampling_counts_duplicates_but_ignores_weights():
    block = make_block([[0], [1]], weights=[0, 50], copies=[3, 1])
    first_ids = [sample_point_ids(block, 1, seed)[0] for seed in range(4000)]
    assert first_ids.count(0) / 4000 == pytest.approx(0.75, abs=0.03)


def test_seeding_is_independent_of_candidate_count():
    rng = np.random.default_rng(0)
    block = make_block(rng.standard_cauchy((2000, 4)), rng.integers(0, 9, 2000))
    assert (
        len({sample_point_ids(block, 25, 7, count) for count in (1, 5, 100, 5000)}) == 1
    )


def test_seeding_stops_when_all_sampling_weights_are_zero():
    block = make_block([[0], [0], [1], [1], [2]], weights=[1, 1, 1, 1, 0])
    for seed in range(30):
        point_ids = sample_point_ids(block, 5, seed)
        assert len(point_ids) == (3 if point_ids[0] == 4 else 2)


def test_seeding_extends_existing_centers_without_duplicates():
    state = SeedingState(4, seed=0, given=SQUARE[:3])
    state.advance(state.leaders(make_block(SQUARE)))
    assert state.finished and state.point_ids == [3]


def test_weighted_row_is_equivalent_to_repeated_rows():
    weighted = ClusterStats.of(make_block(SQUARE, copies=[1, 3, 1, 1]), SQUARE[[0, 2]])
    repeated = ClusterStats.of(make_block(SQUARE[[0, 1, 1, 1, 2, 3]]), SQUARE[[0, 2]])
    assert all(map(np.array_equal, weighted, repeated))


def test_centroid_of_identical_points_is_exact():
    center = np.array([[0.1, 0.7]])
    stats = ClusterStats.of(make_block(np.repeat(center, 1000, axis=0)), center)
    assert np.array_equal(stats.centroids(center), center)


def test_map_in_bursts_bounds_read_ahead_and_yields_all_results(monkeypatch):
    monkeypatch.setattr(evaluation, "BURST_BYTES", 24)
    consumed = []

    def get_first_value(batch):
        consumed.append(batch)
        return batch[0].as_py()

    results = evaluation.map_in_bursts(
        get_first_value, (pa.array([number]) for number in range(8))
    )
    assert [(value, len(consumed)) for value in results] == list(
        enumerate([3, 3, 3, 6, 6, 6, 8, 8])
    )


def test_map_in_bursts_flushes_large_results_early():
    one_mib_batch = pa.array(np.zeros(2**17))
    consumed = []

    def passthrough(batch):
        consumed.append(batch)
        return batch

    results = evaluation.map_in_bursts(passthrough, [one_mib_batch] * 100)
    buffer_sizes = [
        len(consumed) - num_yielded for num_yielded, _ in enumerate(results)
    ]
    assert len(buffer_sizes) == 100 and max(buffer_sizes) == 16
