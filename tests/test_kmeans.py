from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, timestamp_seconds

from tallypoint import limits
from tallypoint.operators import kmeans, scans, seeding, selection
from tests import brute_force
from tests.support import assert_rows, make_centers_df, make_points_df, rows_of, setting

SQUARE = [[0, 0], [0, 2], [10, 0], [10, 2]]


@pytest.fixture(scope="module")
def cloud(spark):
    """Return 600 weighted points in skewed groups: half in group 0 and only one in group 9."""
    rng = np.random.default_rng(0)
    points = make_points_df(
        spark, rng.normal(size=(600, 2)), rng.integers(0, 5, 600).tolist()
    )
    group_expr = "CASE WHEN point_id = 1 THEN 9 WHEN point_id % 2 = 0 THEN 0 ELSE -(point_id % 6) END"
    return points.withColumn("team", expr(f"int({group_expr})"))


def test_fewer_distinct_points_than_k_gives_fewer_centers(spark):
    model = kmeans.weighted_kmeans(make_points_df(spark, SQUARE * 3), k=5, iterations=2)
    assert_rows(
        model.select("center", "n", "objective"),
        [(center, 3, 0.0) for center in SQUARE],
    )


@pytest.mark.parametrize("k, iterations", [(0, 1), (2, -1), (2.0, 1), (None, 1)])
def test_rejects_invalid_arguments(cloud, k, iterations):
    with pytest.raises(ValueError, match="must be an integer"):
        kmeans.weighted_kmeans(cloud, k, iterations)


def test_seeding_rejects_k_below_one(cloud):
    with pytest.raises(ValueError, match="k must be"):
        seeding.seed_centers(cloud, 0)


def test_result_depends_on_seed_but_not_partitioning(spark, cloud, monkeypatch):
    expected = rows_of(kmeans.weighted_kmeans(cloud, 5, 2, seed=1))
    assert_rows(kmeans.weighted_kmeans(cloud.repartition(3), 5, 2, seed=1), expected)
    monkeypatch.setattr(scans, "DIRECT_FAN_IN", 1)
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, 20):
        assert_rows(
            kmeans.weighted_kmeans(cloud.repartition(9), 5, 2, seed=1), expected
        )
    assert rows_of(kmeans.weighted_kmeans(cloud, 5, 2, seed=2)) != expected


def test_model_above_broadcast_limit_is_paged(spark, cloud):
    expected = rows_of(kmeans.weighted_kmeans(cloud, 5, 1))
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, 4):
        assert_rows(kmeans.weighted_kmeans(cloud.coalesce(2), 5, 1), expected)


def test_cost_by_k_runs_lloyd_iterations_on_all_points(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 2))
    points = make_points_df(spark, vectors)
    seeded, refined = (
        selection.cost_by_k(points, [2, 5], n_iter).collect() for n_iter in (0, 2)
    )
    for start, end in zip(seeded, refined):
        assert np.array(end.centers) == pytest.approx(
            brute_force.run_lloyd(vectors, start.centers, 2)
        )


@pytest.mark.parametrize(
    "task_rows, broadcast_values",
    [(200, 10**6), (50, 10**6), (50, 18)],
    ids=["one hot group", "several large groups", "more large groups than one wave"],
)
def test_groups_above_task_capacity_produce_same_model(
    spark, cloud, task_rows, broadcast_values
):
    expected = rows_of(kmeans.kmeans_per_group(cloud, "team", k=3, iterations=1))
    assert len(expected) == 4 * 3 + 1
    with (
        setting(spark, limits.MAX_TASK_VALUES.setting, task_rows * 5),
        setting(spark, limits.MAX_BROADCAST_VALUES.setting, broadcast_values),
    ):
        assert kmeans.task_capacity(cloud) == task_rows
        assert_rows(kmeans.kmeans_per_group(cloud, "team", k=3, iterations=1), expected)


def test_fitting_leaves_no_persisted_rdds(spark, cloud):
    kmeans.weighted_kmeans(cloud, 2, 0).collect()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_probabilities_are_null_when_all_sampling_weights_are_zero(spark):
    points = make_points_df(spark, [[1], [2]], weights=[5, 0])
    centers = make_centers_df(spark, [[1]])
    assert_rows(
        seeding.seeding_probabilities(points, centers), [(0, 0.0, None), (1, 1.0, None)]
    )
    assert_rows(seeding.distance_weighted_sample(points, centers, 10), [])


def test_distance_weighted_sample_is_independent_of_partitioning(spark, cloud):
    centers = make_centers_df(spark, [[0, 0]])
    expected = rows_of(seeding.distance_weighted_sample(cloud.coalesce(1), centers, 50))
    assert 25 < len(expected) < 75
    assert_rows(
        seeding.distance_weighted_sample(cloud.repartition(7), centers, 50), expected
    )


def test_holdout_points_do_not_affect_centers(cloud):
    def compute_scores(points):
        timestamped = points.withColumn("time", timestamp_seconds("point_id"))
        return selection.holdout_scores(
            timestamped, "time", timedelta(seconds=100), k=3
        ).collect()

    perturbed_vector = expr("if(point_id >= 500, array(50D, 50D), vector)")
    before = compute_scores(cloud)
    after = compute_scores(cloud.withColumn("vector", perturbed_vector))
    assert [row.center for row in before] == [row.center for row in after]
    assert (after[0].train_points, after[0].test_points) == (500, 100)
    assert after[0].test_objective > 10 * before[0].test_objective
