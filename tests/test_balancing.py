import math

import numpy as np
import pytest

from tallypoint import limits
from tallypoint.kernels.allocation import (
    AllocationRule,
    CapacityCutoff,
    compute_capacity_penalties,
)
from tallypoint.operators.balancing import assign_balanced
from tallypoint.operators.order_statistics import row_at_rank
from tallypoint.plans import assignment
from tests import brute_force
from tests.brute_force import pairwise_distances
from tests.support import make_centers_df, make_points_df, setting, get_test_data_dir


def min_assignment_cost(distances, capacity):
    """Compute the exact minimum cost by adding each point along its shortest augmenting path."""
    labels = np.full(len(distances), -1)
    k = distances.shape[1]
    for point in range(len(distances)):
        costs = distances[point].copy()
        paths = [[(point, target)] for target in range(k)]
        for source in list(set(labels[:point])) * k:
            members = np.flatnonzero(labels == source)
            new_costs = (
                costs[source] + distances[members] - distances[members, source, None]
            )
            for target in np.flatnonzero(new_costs.min(axis=0) < costs - 1e-9):
                move = members[new_costs[:, target].argmin()], target
                costs[target], paths[target] = new_costs[:, target].min(), [
                    *paths[source],
                    move,
                ]
        has_capacity = np.bincount(labels[:point], minlength=k) < capacity
        for moved_point, target in paths[
            np.where(has_capacity, costs, np.inf).argmin()
        ]:
            labels[moved_point] = target
    return distances[np.arange(len(distances)), labels].sum()


def assert_balanced(distances, labels, capacity, least):
    sizes = np.bincount(labels, minlength=distances.shape[1])
    assigned_distances = distances[np.arange(len(distances)), labels]
    assert (
        sizes.max() <= capacity
        and least - 1e-6 <= assigned_distances.sum() <= 1.02 * least
    )
    assert not (
        distances[:, sizes < capacity] < assigned_distances[:, None] - 1e-9
    ).any()


def random_case(rng, num_points, k):
    vectors = rng.normal(size=(num_points, 3)) * rng.choice(
        [0.3, 1, 3], (num_points, 1)
    )
    centers = rng.normal(size=(k, 3)) * 1.5
    vectors[: num_points // 3], centers[-1] = vectors[0], centers[0]
    return vectors, centers


@pytest.mark.parametrize("points, k", [(3, 5), (10, 10), (40, 4), (120, 10)])
def test_capping_clusters_in_penalty_order_is_near_optimal(points, k):
    rng = np.random.default_rng(points)
    ids = np.arange(points)
    for slack in [1, 1.1] * 5:
        (vectors, centers), capacity = random_case(rng, points, k), math.ceil(
            slack * points / k
        )
        distances = pairwise_distances(vectors, centers)
        rule = AllocationRule(
            centers, compute_capacity_penalties(distances, capacity / points)
        )
        while (
            sizes := np.bincount(labels := rule.positions(ids, vectors)[0])
        ).max() > capacity:
            cluster = max(np.flatnonzero(sizes > capacity), key=rule.prices.__getitem__)
            ranks = zip(
                rule.claims(vectors[labels == cluster], cluster)[0],
                ids[labels == cluster],
            )
            rule = rule.closed(CapacityCutoff(cluster, *sorted(ranks)[capacity - 1]))
        assert_balanced(
            distances, labels, capacity, min_assignment_cost(distances, capacity)
        )


def test_splits_duplicate_points_across_clusters_without_collecting_a_cluster(spark):
    vectors, centers = random_case(np.random.default_rng(0), 400, 4)
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, "240"):
        balanced = assign_balanced(
            make_points_df(spark, vectors), make_centers_df(spark, centers), 100
        )
    labels = balanced.orderBy("point_id").toArrow()["cluster_no"].to_numpy()
    distances = pairwise_distances(vectors, centers)
    assert_balanced(distances, labels, 100, min_assignment_cost(distances, 100))


@pytest.mark.parametrize("rank", [1, 1700, 3000])
def test_row_at_rank_is_exact_with_many_ties(spark, rank):
    df = spark.range(3000, numPartitions=3).selectExpr("double(id % 7) AS claim", "id")
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, "600"):
        assert row_at_rank(df, rank, 3000) == sorted(df.collect())[rank - 1]


def test_rejects_insufficient_capacity(spark):
    with pytest.raises(ValueError, match="cannot hold"):
        assign_balanced(
            make_points_df(spark, [[0], [1], [2]]),
            make_centers_df(spark, [[0], [1]]),
            1,
        )


def test_balanced_assignment_job_partitions_output_by_cluster(spark, store):
    data_dir = get_test_data_dir("sf0.01")
    points = brute_force.load_valid_points(data_dir)
    centers = brute_force.center_sets(data_dir)["alt"]
    vectors = points["vector"][points["point_id"].argsort()]
    distances = pairwise_distances(vectors, centers.values())
    capacity = -(-11 * len(vectors) // 100)
    result = assignment.balanced_assignment_job(spark, data_dir, output=store).orderBy(
        "point_id"
    )
    ids, labels, assigned_distances, nearest, capacities = map(
        np.array, result.toArrow().columns
    )
    assert ids.tolist() == sorted(points["point_id"]) and set(capacities) == {capacity}
    assert assigned_distances == pytest.approx(
        distances[np.arange(len(distances)), labels]
    )
    assert (nearest == distances.argmin(axis=1)).all() and (nearest != labels).any()
    # Any non-negative penalties give a Lagrangian lower bound on the optimal cost.
    penalties = compute_capacity_penalties(distances, capacity / len(distances)).clip(
        min=0
    )
    lower_bound = (distances + penalties).min(axis=1).sum() - capacity * penalties.sum()
    assert_balanced(distances, labels, capacity, lower_bound)
    partition = spark.read.parquet(f"{store}/cluster_no=3").orderBy("point_id")
    assert [row.vector for row in partition.collect()] == vectors[labels == 3].tolist()
