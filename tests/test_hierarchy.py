from itertools import combinations

import numpy as np
import pytest

from tallypoint import limits
from tallypoint.operators.hierarchy import cluster_hierarchy, cut_hierarchy
from tallypoint.plans import diagnostics
from tests import brute_force
from tests.support import (
    assert_rows,
    make_centers_df,
    make_points_df,
    setting,
    get_test_data_dir,
)


def brute_force_merges(points, weights, centers):
    """Yield reference Ward merges, computing each candidate's weighted SSE from its points."""

    def compute_sse(members):
        mean = np.average(points[members], axis=0, weights=weights[members])
        return weights[members] @ ((points[members] - mean) ** 2).sum(axis=1)

    def merge_cost(first, second):
        return compute_sse(first + second) - compute_sse(first) - compute_sse(second)

    labels = np.array(list(centers))[brute_force.nearest(points, centers.values())[0]]
    groups = {no: np.flatnonzero(labels == no).tolist() for no in centers}
    groups = {no: members for no, members in groups.items() if weights[members].sum()}
    costs = {
        (a, b): merge_cost(groups[a], groups[b]) for a, b in combinations(groups, 2)
    }
    for step in range(1, len(groups)):
        increase, (a, b) = min((costs[pair], pair) for pair in combinations(groups, 2))
        groups[a] += groups.pop(b)
        costs |= {
            (min(a, no), max(a, no)): merge_cost(groups[a], other)
            for no, other in groups.items()
        }
        yield step, a, b, weights[groups[a]].sum(), increase, sum(
            map(compute_sse, groups.values())
        )


def test_hierarchy_query_matches_brute_force(spark):
    data_dir = get_test_data_dir("sf0.001")
    table = brute_force.load_valid_points(data_dir, True)
    centers = brute_force.center_sets(data_dir)
    expected = list(
        brute_force_merges(table["vector"], table["weight"], centers["fine"])
    )
    assert len(expected) > 30
    assert_rows(diagnostics.cluster_hierarchy(spark, data_dir), expected)


@pytest.fixture(scope="module")
def merges(spark):
    vectors = [[0], [2], [4], [6], [50], [90]]
    centers = make_centers_df(spark, [*vectors, [2]], [7, 3, 5, 9, 1, 2, 8])
    return cluster_hierarchy(
        make_points_df(spark, vectors[:5], [1, 1, 1, 1, 0]), centers
    )


def test_breaks_ties_by_lowest_pair_and_excludes_zero_weight_clusters(merges):
    assert_rows(
        merges,
        [(1, 3, 5, 2, 2.0, 2.0), (2, 3, 7, 3, 6.0, 8.0), (3, 3, 9, 4, 12.0, 20.0)],
    )


@pytest.mark.parametrize(
    "groups, names", [(1, [3, 3, 3, 3]), (3, [3, 3, 7, 9]), (9, [3, 5, 7, 9])]
)
def test_cut_hierarchy_supports_any_group_count(merges, groups, names):
    assert_rows(cut_hierarchy(merges, groups), zip([3, 5, 7, 9], names))


def test_cut_hierarchy_resolves_long_merge_chain(spark):
    merge_exprs = (
        "int(id) AS step",
        "int(9 - id) AS cluster_no",
        "int(10 - id) AS merged_cluster_no",
    )
    groups = cut_hierarchy(spark.range(1, 10).selectExpr(*merge_exprs), 3)
    assert_rows(groups, [(no, min(no, 2)) for no in range(10)])


def test_distributed_merges_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 2))
    weights = rng.integers(0, 9, 300)
    centers = [*rng.normal(size=(14, 2)), np.array([50.0, 50.0])]
    points = make_points_df(spark, vectors, weights.tolist())
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, "21"):
        actual = cluster_hierarchy(points, make_centers_df(spark, centers))
    assert_rows(actual, brute_force_merges(vectors, weights, dict(enumerate(centers))))


def test_distributed_merges_match_local_tie_breaking(spark, merges):
    vectors = [[0], [2], [4], [6], [50], [90]]
    centers = make_centers_df(spark, [*vectors, [2]], [7, 3, 5, 9, 1, 2, 8])
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, "6"):
        actual = cluster_hierarchy(
            make_points_df(spark, vectors[:5], [1, 1, 1, 1, 0]), centers
        )
        assert cluster_hierarchy(make_points_df(spark, vectors[:1]), centers).isEmpty()
    assert actual.dtypes == merges.dtypes
    assert_rows(actual, merges.collect())


def test_single_group_has_no_merges(spark):
    assert cluster_hierarchy(
        make_points_df(spark, [[0]]), make_centers_df(spark, [[0], [9]])
    ).isEmpty()
