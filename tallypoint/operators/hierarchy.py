"""Agglomerative clustering with Ward linkage (Ward, 1963).

Each merge minimizes the increase in squared error. That increase depends only on the two groups'
weights and means, so one pass over the points is enough. If there are too many groups to collect,
they stay distributed and are merged in rounds.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallypoint.arguments import require_integer
from tallypoint.operators.agglomeration import merge_costs, reciprocal_merges
from tallypoint.operators.assignment import assign_clusters
from tallypoint.operators.centers import CenterTable, materialize_centers
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.lloyd import cluster_sums
from tallypoint.operators.points import select_point_columns
from tallypoint.operators.ranks import running_totals
from tallypoint.operators.scans import ModelKey, SparkScan
from tallypoint.storage.scratch import ScratchTable

_SCHEMA = (
    "step int, cluster_no int, merged_cluster_no int, weight bigint, increase double, "
    "squared_error double"
)


def cluster_hierarchy(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Merge the clusters with positive weight until one remains, returning one row per merge.

    At each ``step`` (starting at 1), ``merged_cluster_no`` is merged into the lower-numbered
    ``cluster_no``, which keeps its number. ``weight`` is the combined weight, ``increase`` is the
    increase in weighted squared distances to the group means, and ``squared_error`` is the new
    total. Ties are broken by the lowest pair of cluster numbers.
    """
    materialized = materialize_centers(centers)
    rows = []
    if isinstance(materialized, CenterTable):
        return _build_hierarchy_distributed(points, materialized)
    if materialized.size > 1:
        (stats,) = (
            SparkScan.once(points).tallies({ModelKey(): materialized.vectors}).values()
        )
        means = stats.centroids(materialized.vectors)
        has_weight = stats.weight > 0
        cluster_sse = stats.squared_error - stats.weight * _squared_norms(
            means - materialized.vectors
        )
        total_sse = cluster_sse.clip(min=0).sum()
        cluster_numbers = materialized.numbers[has_weight]
        merges = _generate_merges(means[has_weight], stats.weight[has_weight])
        for step, (target, source, weight, increase) in enumerate(merges, 1):
            total_sse += increase
            rows.append(
                (
                    step,
                    cluster_numbers[target],
                    cluster_numbers[source],
                    weight,
                    increase,
                    total_sse,
                )
            )
    return rows_to_df(points.sparkSession, rows, _SCHEMA)


def cut_hierarchy(merges: DataFrame, groups: int) -> DataFrame:
    """Cut a ``cluster_hierarchy`` into ``groups`` groups, mapping ``cluster_no`` to ``group_no``.

    Uses pointer jumping: every merged cluster points to its parent, and each self-join doubles the
    number of hops covered, until every pointer resolves to a root cluster.
    """
    require_integer("groups", groups, 1)
    num_steps = merges.count()
    scratch = ScratchTable()
    parent_expr = f"if(step <= {num_steps + 1 - groups}, cluster_no, merged_cluster_no) AS group_no"
    root = merges.filter(f"step = {num_steps}").selectExpr(
        "cluster_no", "cluster_no AS group_no"
    )
    links = root.union(merges.selectExpr("merged_cluster_no", parent_expr))
    links = scratch.replace(
        links.withColumn("has_arrived", expr("cluster_no = group_no"))
    )
    while not (unresolved_links := links.filter("NOT has_arrived")).isEmpty():
        parent_links = links.withColumnRenamed("cluster_no", "via")
        updated_links = unresolved_links.selectExpr(
            "cluster_no", "group_no AS via"
        ).join(parent_links, "via")
        links = scratch.replace(
            links.filter("has_arrived").unionByName(updated_links.drop("via"))
        )
    return links.drop("has_arrived")


def _build_hierarchy_distributed(points: DataFrame, centers: CenterTable) -> DataFrame:
    squared_diffs_expr = "zip_with(centroid, center, (x, y) -> (x - y) * (x - y))"
    sse_expr = f"around_center - weight * aggregate({squared_diffs_expr}, 0D, (total, x) -> total + x)"
    with ScratchTable() as scratch:
        assigned = assign_clusters(
            select_point_columns(points), centers, scratch=scratch
        )
        sums = cluster_sums(
            assigned, centers.frame, around_center="sum(weight * pow(distance, 2))"
        )
        nonempty_clusters = scratch.replace(sums.filter("weight > 0"))
        initial_sse = (
            nonempty_clusters.agg(expr(f"sum(greatest({sse_expr}, 0))")).first()[0]
            or 0.0
        )
        merges = reciprocal_merges(
            nonempty_clusters.withColumnRenamed("centroid", "mean"), centers.dimension
        )
    merges_with_cost = merges.withColumn("value", col("level.increase"))
    return running_totals(merges_with_cost, ties=["level", "round_no"]).select(
        col("rank").cast("int").alias("step"),
        "cluster_no",
        "merged_cluster_no",
        "weight",
        col("value").alias("increase"),
        (initial_sse + col("running_total")).alias("squared_error"),
    )


def _generate_merges(
    means: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, int, int, float]]:
    """Yield ``(target, source, weight, increase)`` for each merge, in order.

    Each group tracks only its lowest-cost neighbor at a higher index, avoiding a pairwise matrix.
    """
    neighbors = np.zeros(len(means), np.int64)
    costs = np.full(len(means), np.inf)

    def compute_costs(group: int, candidates: slice) -> np.ndarray:
        return merge_costs(
            means[candidates], weights[candidates], means[group], weights[group]
        )

    def update_neighbor(group: int) -> None:
        candidate_costs = np.append(
            compute_costs(group, slice(group + 1, None)), np.inf
        )
        neighbors[group], costs[group] = (
            group + 1 + candidate_costs.argmin(),
            candidate_costs.min(),
        )

    stale_groups, increase = range(len(means)), 0.0
    for _ in range(len(means) - 1):
        for group in stale_groups:
            update_neighbor(group)
        target = costs.argmin()
        # Merge costs are non-decreasing, except for floating-point rounding.
        source = neighbors[target]
        increase = max(increase, costs[target])
        weights[target] += weights[source]
        means[target] += (means[source] - means[target]) * (
            weights[source] / weights[target]
        )
        weights[source], costs[source] = 0, np.inf
        yield target, source, weights[target], increase
        is_stale = np.isin(neighbors, (target, source))
        is_stale[:target] |= compute_costs(target, slice(target)) <= costs[:target]
        stale_groups = np.flatnonzero(is_stale & (weights > 0))


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=1)
