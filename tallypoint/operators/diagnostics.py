"""Cluster quality reports for fixed centers. Every row counts once; weights are ignored.

Each report pre-aggregates the points per cluster before any shuffle, so skewed cluster sizes add
no extra cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallypoint.arguments import require_integer
from tallypoint.functions.vectors import vector_sum
from tallypoint.operators.assignment import assign_clusters, assign_to_two_center_sets
from tallypoint.operators.frames import GroupTotals
from tallypoint.operators.points import declare_dimension, get_dimension
from tallypoint.storage.scratch import eager_checkpoint


def cluster_profile(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute summary statistics for each ``cluster_no``.

    Returns ``n``, ``mean_distance``, ``radius``, ``sum_of_squares`` and ``separation``. Separation
    is the mean of ``(b - a) / b``, where ``a`` and ``b`` are the distances to the nearest and
    second-nearest centers. The ratio is 0 when ``b`` is 0, and null if there is only one center.
    """
    separation_expr = (
        "if(second_distance = 0, 0, (second_distance - distance) / second_distance)"
    )
    profiles = (
        assign_clusters(points, centers, runner_up=True)
        .groupBy("cluster_no")
        .agg(
            expr("count(*) AS n"),
            expr("avg(distance) AS mean_distance"),
            expr("max(distance) AS radius"),
            expr("sum(distance * distance) AS sum_of_squares"),
            expr(f"avg({separation_expr}) AS separation"),
        )
    )
    return (
        centers.select("cluster_no").join(profiles, "cluster_no", "left").fillna(0, "n")
    )


def cluster_outliers(points: DataFrame, centers: DataFrame, factor: float) -> DataFrame:
    """Return points whose distance to their center exceeds ``factor`` times the cluster's mean.

    The columns are ``point_id``, ``cluster_no``, ``distance`` and its ``ratio`` to that mean.
    """
    assigned = assign_clusters(points, centers).select(
        "point_id", "cluster_no", "distance"
    )
    assigned = eager_checkpoint(assigned)
    mean_distances = GroupTotals(
        assigned, ["cluster_no"], mean_distance="avg(distance)"
    )
    return (
        mean_distances.joined_to(assigned)
        .filter(col("distance") > factor * col("mean_distance"))
        .selectExpr(
            "point_id", "cluster_no", "distance", "distance / mean_distance AS ratio"
        )
    )


def cluster_representatives(
    points: DataFrame, centers: DataFrame, limit: int
) -> DataFrame:
    """Return each cluster's ``limit`` points closest to its center, breaking ties by id.

    Each task applies the limit locally before the shuffle. The columns are ``cluster_no``,
    ``rank``, ``point_id`` and ``distance``.
    """
    require_integer("limit", limit, 1)
    rank_expr = (
        "row_number() OVER (PARTITION BY cluster_no ORDER BY distance, point_id)"
    )
    return (
        assign_clusters(points, centers)
        .selectExpr("cluster_no", f"{rank_expr} AS rank", "point_id", "distance")
        .filter(f"rank <= {limit}")
    )


def cluster_migration(points: DataFrame, base: DataFrame, alt: DataFrame) -> DataFrame:
    """Report how points would be reassigned if the ``alt`` centers replaced the ``base`` centers.

    Returns one row per ``base_cluster`` and ``alt_cluster`` with ``n``, its ``share`` of the base
    cluster, and the mean ``base_distance`` and ``alt_distance``.
    """
    transitions = (
        assign_to_two_center_sets(points, base, alt)
        .selectExpr(
            "*", "first.cluster_no AS base_cluster", "second.cluster_no AS alt_cluster"
        )
        .groupBy("base_cluster", "alt_cluster")
        .agg(
            expr("count(*) AS n"),
            expr("avg(first.distance) AS base_distance"),
            expr("avg(second.distance) AS alt_distance"),
        )
    )
    share_expr = "n / sum(n) OVER (PARTITION BY base_cluster) AS share"
    return transitions.selectExpr(
        "base_cluster", "alt_cluster", "n", share_expr, "base_distance", "alt_distance"
    )


def cluster_mix(points: DataFrame, centers: DataFrame, by: str) -> DataFrame:
    """Summarize how each group of points is distributed across the clusters.

    Returns one row per group with ``n``, ``objective``, ``top_cluster`` (the lowest on ties),
    ``top_share``, and the ``overlap`` of its cluster distribution with the overall distribution
    (1 if they are identical).
    """
    group_cluster_stats = eager_checkpoint(
        assign_clusters(points, centers)
        .groupBy(by, "cluster_no")
        .agg(expr("count(*) AS n"), expr("sum(distance) AS distance_sum"))
    )
    return (
        GroupTotals(group_cluster_stats, ["cluster_no"], cluster_n="sum(n)")
        .joined_to(group_cluster_stats)
        .withColumn(
            "overall_share",
            col("cluster_n") / group_cluster_stats.agg(F.sum("n")).scalar(),
        )
        .withColumn("share", expr(f"n / sum(n) OVER (PARTITION BY `{by}`)"))
        .groupBy(by)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(distance_sum) / sum(n) AS objective"),
            expr("min_by(cluster_no, (-n, cluster_no)) AS top_cluster"),
            expr("max(share) AS top_share"),
            expr("least(sum(least(share, overall_share)), 1D) AS overlap"),
        )
    )


def label_centroid_confusion(points: DataFrame) -> DataFrame:
    """Compute the confusion matrix of the integer ``label`` against the nearest label centroid.

    Returns one row per ``label`` and ``nearest_label`` with ``n``, its ``share`` of the label, and
    ``mean_distance``.
    """
    labelled = points.filter("label IS NOT NULL")
    dimension = get_dimension(points)
    centroids = (
        labelled.groupBy("label")
        .agg(expr("count(*) AS n"), vector_sum("vector", dimension).alias("sums"))
        .selectExpr(
            "label AS cluster_no", "transform(sums, total -> total / n) AS center"
        )
    )
    label_pairs = (
        assign_clusters(labelled, declare_dimension(centroids, dimension, "center"))
        .groupBy("label", expr("cluster_no AS nearest_label"))
        .agg(expr("count(*) AS n"), expr("avg(distance) AS mean_distance"))
    )
    share_expr = "n / sum(n) OVER (PARTITION BY label) AS share"
    return label_pairs.selectExpr(
        "label", "nearest_label", "n", share_expr, "mean_distance"
    )
