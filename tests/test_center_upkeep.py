"""Tests for scoring, pruning and refreshing cluster centers."""

from itertools import permutations

import numpy as np
import pytest

from tallypoint import limits
from tallypoint.jobs.center_refresh import CenterStore
from tallypoint.kernels.pairing import min_cost_matching
from tallypoint.operators.pruning import prune_centers
from tallypoint.plans import clustering, diagnostics
from tallypoint.plans.inputs import center_set, read_unweighted_points
from tests import brute_force
from tests.brute_force import pairwise_distances
from tests.support import (
    SimulatedCrash,
    assert_rows,
    make_centers_df,
    make_points_df,
    setting,
    crash_at_commit,
    get_test_data_dir,
)


def exact_silhouette(points, centers):
    _, labels = np.unique(brute_force.nearest(points, centers)[0], return_inverse=True)
    sizes = np.bincount(labels)
    rows = np.arange(len(points))
    if len(sizes) < 2:
        return len(sizes), None
    distance_sums = pairwise_distances(points, points) @ np.eye(len(sizes))[labels]
    a = distance_sums[rows, labels] / np.maximum(sizes[labels] - 1, 1)
    distance_sums[rows, labels] = np.inf
    b = (distance_sums / sizes).min(axis=1)
    return len(sizes), np.mean((sizes[labels] > 1) * (b - a) / np.maximum(a, b))


def expected_pruning_steps(points, centers, k):
    distances = pairwise_distances(points, centers)
    remaining = list(range(len(centers)))
    yield 0, None, None, len(remaining), distances.min(axis=1).mean()
    for step in range(1, len(centers) - k + 1):
        costs = [
            distances[:, np.setdiff1d(remaining, i)].min(axis=1).sum()
            for i in remaining
        ]
        drop_idx = max(np.flatnonzero(costs == min(costs)))
        num_moved = (distances[:, remaining].argmin(axis=1) == drop_idx).sum()
        yield step, remaining.pop(drop_idx), num_moved, len(remaining), costs[
            drop_idx
        ] / len(points)


def load_points_and_centers(spark, set_name):
    data_dir = get_test_data_dir("sf0.001")
    points = read_unweighted_points(spark, data_dir).collect()
    centers = center_set(spark, data_dir, set_name).orderBy("cluster_no").collect()
    return np.array([row.vector for row in points]), np.array(
        [row.center for row in centers]
    )


def test_silhouette_score_is_exact_for_small_input(spark):
    for row in diagnostics.silhouette_score(
        spark, get_test_data_dir("sf0.001")
    ).collect():
        points, centers = load_points_and_centers(spark, row.set_name)
        assert row.total_points == len(points)
        assert (row.clusters, row.silhouette) == pytest.approx(
            exact_silhouette(points, centers)
        )


def test_pruning_matches_sequential_greedy_removal(spark, store):
    steps = diagnostics.prune_centers(spark, get_test_data_dir("sf0.001"), output=store)
    points, centers = load_points_and_centers(spark, "fine")
    expected = list(expected_pruning_steps(points, centers, 10))
    assert_rows(steps, expected)
    remaining = set(range(64)) - {step[1] for step in expected}
    assert_rows(
        spark.read.parquet(store), [(i, centers[i].tolist()) for i in remaining]
    )


@pytest.mark.parametrize("limit", [4_000_000, 10])
def test_prunes_duplicate_and_unused_centers_first_and_highest_cluster_no_on_ties(
    spark, limit
):
    points = make_points_df(spark, [[0], [0], [4], [10]])
    centers = make_centers_df(spark, [[0], [99], [0], [4], [10]], [1, 3, 5, 7, 9])
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, limit):
        steps, remaining = prune_centers(points, centers, 1)
    removals = [(1, 5, 0, 4, 0), (2, 3, 0, 3, 0), (3, 7, 1, 2, 1), (4, 9, 1, 1, 3.5)]
    assert_rows(steps, [(0, None, None, 5, 0), *removals])
    assert_rows(remaining, [(1, [0])])
    assert_rows(prune_centers(points, remaining, 3)[0], [(0, None, None, 1, 3.5)])
    with pytest.raises(ValueError, match="k must be"):
        prune_centers(points, centers, 0)


@pytest.mark.parametrize("size", range(1, 7))
def test_min_cost_matching_is_optimal(size):
    for old, new in (
        np.random.default_rng(size).integers(5, size=(20, 2, size, 2)).astype(float)
    ):
        distances, matching = pairwise_distances(old, new), min_cost_matching(old, new)
        min_cost = min(
            distances[range(size), order].sum() for order in permutations(range(size))
        )
        assert sorted(matching) == list(range(size))
        assert distances[range(size), matching].sum() == pytest.approx(min_cost)


def test_refresh_publishes_improved_centers_atomically_and_keeps_cluster_numbers(
    spark, store
):
    points = make_points_df(spark, [[0], [2], [100], [102]])
    CenterStore(spark, store).start_from(make_centers_df(spark, [[103], [98]], [4, 8]))
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        CenterStore(spark, store).refresh(points)
    center_store = CenterStore(spark, store)
    assert_rows(center_store.current(), [(4, [103]), (8, [98])])
    assert_rows(center_store.moves(), [])

    expected_report = [
        (4, [101], 2, 1, 2, 1, 49.25, 1, True),
        (8, [1], 97, 3, 2, 2, 49.25, 1, True),
    ]
    assert_rows(center_store.refresh(points), expected_report)
    assert_rows(
        center_store.refresh(points).select("shift", "published"), [(0, False)] * 2
    )
    assert_rows(CenterStore(spark, store).current(), [(4, [101]), (8, [1])])
    assert_rows(CenterStore(spark, store).moves(), [(2, 8, 4)])


def test_refresh_duplicates_centers_with_fewer_than_k_distinct_points(spark, store):
    center_store = CenterStore(spark, store)
    center_store.start_from(make_centers_df(spark, [[1], [2]]))
    report = center_store.refresh(make_points_df(spark, [[5], [5]]))
    assert_rows(
        report.select("cluster_no", "center", "new_n"), [(0, [5], 2), (1, [5], 0)]
    )


def test_refreshed_base_centers_are_scored_on_all_points(spark):
    rows = sorted(
        clustering.center_refresh_job(spark, get_test_data_dir("sf0.001")).collect()
    )
    points, old_centers = load_points_and_centers(spark, "base")
    new_centers = [row.center for row in rows]
    assert rows[0].old_objective == pytest.approx(
        brute_force.objective(points, old_centers)
    )
    assert rows[0].new_objective == pytest.approx(
        brute_force.objective(points, new_centers)
    )
    assert [row.new_n for row in rows] == brute_force.cluster_weights(
        points, new_centers
    )
