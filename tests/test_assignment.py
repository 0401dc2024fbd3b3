from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import expr, lit

from tallypoint import limits
from tallypoint.operators import assignment, diagnostics
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.points import (
    get_dimension,
    select_point_columns,
    filter_valid_vectors,
)
from tests.support import assert_rows, make_centers_df, make_points_df, rows_of, setting

SQUARE = [[0, 0], [0, 2], [10, 0], [10, 2]]
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [None, 1.0],
    [nan, 1.0],
    [1.0, -inf],
]


def make_raw_points_df(spark, vectors):
    return rows_to_df(
        spark, enumerate(vectors), "point_id bigint, vector array<double>"
    )


def test_sizes_and_objective_ignore_weights(spark):
    points = make_points_df(spark, SQUARE, weights=[1, 3, 1, 1])
    centers = make_centers_df(spark, [[0, 0], [10, 0], [100, 100]])
    assert_rows(assignment.cluster_sizes(points, centers), [(0, 2), (1, 2), (2, 0)])
    assert_rows(assignment.kmedian_objective(points, centers), [(1.0,)])


def test_breaks_ties_by_lowest_cluster_no_regardless_of_row_order(spark):
    centers = make_centers_df(spark, [[0, 0], [10, 0], [0, 0]], numbers=[8, 5, 3])
    points = make_points_df(spark, [[5, 0], [0, 1]])
    assigned = assignment.assign_clusters(points, centers, runner_up=True).drop(
        "vector"
    )
    assert_rows(assigned, [(0, 3, 5.0, 5, 5.0), (1, 3, 1.0, 8, 1.0)])


def test_reassignment_overwrites_previous_assignment(spark):
    assigned = assignment.assign_clusters(
        make_points_df(spark, [[1]]), make_centers_df(spark, [[0]])
    )
    reassigned = assignment.assign_clusters(
        assigned, make_centers_df(spark, [[4]], numbers=[7])
    )
    assert_rows(reassigned, [(0, [1], 7, 3)])


def test_single_center_has_null_runner_up_and_empty_centers_return_no_rows(spark):
    points = make_raw_points_df(spark, [None, [3.0, 4.0], None])
    assigned = assignment.assign_clusters(
        points, make_centers_df(spark, [[0, 0]]), runner_up=True
    )
    nulls = (None,) * 4
    assert_rows(
        assigned.drop("vector"), [(0, *nulls), (1, 0, 5.0, None, None), (2, *nulls)]
    )
    assert_rows(
        assignment.assign_clusters(points, make_centers_df(spark, [], dimension=2)), []
    )


@pytest.mark.parametrize("runner_up", [False, True])
def test_paged_assignment_matches_single_broadcast(spark, runner_up):
    grid = np.random.default_rng(0).integers(4, size=(107, 2))
    points = make_points_df(spark, grid[7:])
    centers = make_centers_df(spark, grid[:7])
    expected = rows_of(assignment.assign_clusters(points, centers, runner_up))
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, 6):
        assert_rows(assignment.assign_clusters(points, centers, runner_up), expected)


@pytest.mark.parametrize("limit", [4, 1000])
def test_center_set_scores_are_independent_of_broadcast_limit(spark, limit):
    set_name = expr("if(cluster_no < 2, 'pair', 'single')")
    center_sets = make_centers_df(spark, [[0, 0], [10, 0], [5, 1]]).withColumn(
        "set_name", set_name
    )
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, limit):
        scores = assignment.score_center_sets(
            make_points_df(spark, SQUARE), center_sets
        )
    assert_rows(scores, [("pair", 2, 4, 1.0), ("single", 1, 4, 26**0.5)])


@pytest.mark.parametrize("limit", [2, 1000])
def test_cluster_migration_is_independent_of_broadcast_limit(spark, limit):
    base = make_centers_df(spark, [[5, 1]])
    alt = make_centers_df(spark, [[0, 0], [10, 2]])
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, limit):
        migrations = diagnostics.cluster_migration(
            make_points_df(spark, SQUARE), base, alt
        )
    assert_rows(
        migrations, [(0, alt_cluster, 2, 0.5, 26**0.5, 1.0) for alt_cluster in (0, 1)]
    )


def test_filters_out_invalid_vectors(spark):
    points = filter_valid_vectors(
        make_raw_points_df(spark, [[1.0, 2.0], *INVALID_VECTORS]), 2
    )
    assert_rows(points, [(0, [1.0, 2.0])])


@pytest.mark.parametrize("vector", INVALID_VECTORS)
def test_strict_validation_fails_on_invalid_vector(spark, vector):
    with pytest.raises(SparkRuntimeException, match="not 2 finite values"):
        filter_valid_vectors(
            make_raw_points_df(spark, [[1.0, 2.0], vector]), 2, strict=True
        ).count()


def test_rejects_dimension_mismatch(spark):
    points = make_raw_points_df(spark, [[1.0, 2.0, 3.0]])
    centers = make_centers_df(spark, [[0, 0]])
    assert get_dimension(points) == 3
    with pytest.raises(PythonException, match="points have 3 dimensions, centers 2"):
        assignment.assign_clusters(points, centers).collect()


def test_rejects_fractional_weights_instead_of_truncating(spark):
    with pytest.raises(TypeError, match="weight must be an integer"):
        select_point_columns(
            make_points_df(spark, SQUARE).withColumn("weight", lit(0.5))
        )


def test_separation_is_zero_for_duplicate_centers_and_null_for_single_center(spark):
    points = make_points_df(spark, [[0, 0]])
    assert_rows(
        diagnostics.cluster_profile(points, make_centers_df(spark, [[0, 0], [0, 0]])),
        [(0, 1, 0.0, 0.0, 0.0, 0.0), (1, 0, None, None, None, None)],
    )
    single_center_profile = diagnostics.cluster_profile(
        points, make_centers_df(spark, [[3, 4]])
    )
    assert_rows(single_center_profile, [(0, 1, 5.0, 5.0, 25.0, None)])


def test_outlier_threshold_is_exclusive(spark):
    points = make_points_df(spark, [[0], [0], [3], [100], [100], [100], [104], [200]])
    outliers = diagnostics.cluster_outliers(
        points, make_centers_df(spark, [[0], [100], [200]]), 3
    )
    assert_rows(outliers, [(6, 1, 4.0, 4.0)])
