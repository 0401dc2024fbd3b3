import numpy as np
import pytest

from tallypoint import limits
from tallypoint.operators import lloyd
from tallypoint.operators.medians import median_refine
from tests import brute_force
from tests.support import assert_rows, make_centers_df, make_points_df, setting


@pytest.fixture
def points(spark):
    return make_points_df(
        spark, [[0, 0], [0, 2], [10, 0], [10, 2], [90, 90]], [1, 3, 1, 1, 0]
    )


@pytest.fixture
def centers(spark):
    return make_centers_df(spark, [[0, 0], [10, 0], [100, 100]], numbers=[2, 5, 9])


def test_update_uses_weighted_means_and_preserves_zero_weight_centers(points, centers):
    expected = [(2, [0, 1.5], 4), (5, [10, 1], 2), (9, [100, 100], 0)]
    assert_rows(lloyd.update_centroids(points, centers), expected)


@pytest.mark.parametrize(
    "iterations, carry_previous, first, second",
    [
        (0, True, [0, 0], [10, 0]),
        (1, True, [0, 1.5], [10, 1]),
        (2, False, [0, 1.5], [10, 1]),
        (2, True, [0, 1.875], [15, 1.5]),
        (2**31 - 1, False, [0, 1.5], [10, 1]),
    ],
)
def test_refine_with_and_without_carry_previous(
    points, centers, iterations, carry_previous, first, second
):
    refined = lloyd.lloyd_refine(points, centers, iterations, carry_previous)
    assert_rows(refined, [(2, first), (5, second), (9, [100, 100])])


def test_carry_previous_continues_when_first_iteration_leaves_centers_unchanged(spark):
    points = make_points_df(spark, [[4], [4]])
    centers = make_centers_df(spark, [[4]])
    assert_rows(
        lloyd.lloyd_refine(points, centers, 3, carry_previous=True), [(0, [7.0])]
    )


def test_centers_above_broadcast_limit_are_refined_by_joins(spark, points, centers):
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, 4):
        refined = lloyd.lloyd_refine(points, centers, 2, carry_previous=True)
    assert_rows(refined, [(2, [0, 1.875]), (5, [15, 1.5]), (9, [100, 100])])


def test_rejects_negative_iterations(points, centers):
    with pytest.raises(ValueError, match="iterations must be"):
        lloyd.lloyd_refine(points, centers, -1)


def test_normalization_lets_small_scale_feature_determine_clusters(spark):
    points = make_points_df(
        spark, [[900, 0, 0], [1000, 0, 0], [900, 1, 0], [1000, 1, 0]]
    )
    centers = make_centers_df(spark, [[900, 0, 0], [1000, 1, 0]])
    expected = [
        (cluster_no, dim, divisor, coordinate)
        for cluster_no, center in enumerate([[950, 0, 0], [950, 1, 0]])
        for dim, (divisor, coordinate) in enumerate(zip([1000, 1, 1], center))
    ]
    assert_rows(lloyd.lloyd_on_normalized_points(points, centers, 3), expected)


def test_median_step_is_damped_by_weight_of_points_at_center(points, centers):
    expected = [(2, [0, 4 / 3]), (5, [10, 0]), (9, [100, 100])]
    assert_rows(median_refine(points, centers, 1), expected)


def test_median_refine_lowers_cost_when_outlier_makes_lloyd_raise_it(spark):
    vectors = np.vstack([np.random.default_rng(0).normal(size=(50, 2)), [[1e4, 0]]])
    points = make_points_df(spark, vectors)
    centers = make_centers_df(spark, [[2, 2]])

    def compute_cost(refined):
        return brute_force.objective(vectors, [row.center for row in refined.collect()])

    costs = [
        compute_cost(median_refine(points, centers, iterations))
        for iterations in range(3)
    ]
    assert (
        compute_cost(lloyd.lloyd_refine(points, centers, 1))
        > costs[0]
        > costs[1]
        > costs[2]
    )
