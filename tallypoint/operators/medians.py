"""k-median refinement: move centers towards the geometric medians of their assigned points.

The mean minimises squared distances, so a Lloyd iteration can increase the k-median cost. The
Weiszfeld step used here never does, and distant outliers have no more influence than other points.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallypoint.arguments import require_integer
from tallypoint.functions.vectors import vector_sum
from tallypoint.operators.assignment import assign_clusters
from tallypoint.operators.points import (
    declare_dimension,
    get_dimension,
    select_point_columns,
)
from tallypoint.storage.scratch import eager_checkpoint


def median_refine(points: DataFrame, centers: DataFrame, iterations: int) -> DataFrame:
    """Return ``cluster_no`` and ``center`` after ``iterations`` assignment and Weiszfeld steps."""
    require_integer("iterations", iterations, 0)
    centers = centers.select("cluster_no", "center")
    for _ in range(iterations):
        centers = eager_checkpoint(_weiszfeld_step(points, centers))
    return centers


def _weiszfeld_step(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Update the centers once, weighting each point by ``weight / distance``.

    Points that coincide with their center damp the update instead. This is Weiszfeld's step as
    corrected by Vardi and Zhang ("The multivariate L1-median and associated data depth", 2000).
    """
    dimension = get_dimension(points)
    cluster_stats = (
        assign_clusters(select_point_columns(points), centers)
        .withColumn("pull", expr("if(distance > 0, weight / distance, 0)"))
        .groupBy("cluster_no")
        .agg(
            expr("sum(pull) AS pull"),
            expr("sum(if(distance > 0, 0, weight)) AS resistance"),
            vector_sum("vector", dimension, "pull").alias("sums"),
        )
    )
    neg_gradient_sql = "zip_with(sums, center, (total, x) -> total - pull * x)"
    gradient_norm_sql = "sqrt(aggregate(force, 0D, (total, f) -> total + f * f))"
    update_sql = (
        "zip_with(center, force, (x, f) -> x + (1 - resistance / strength) * f / pull)"
    )
    updated_centers = (
        centers.join(cluster_stats, "cluster_no", "left")
        .withColumn("force", expr(neg_gradient_sql))
        .withColumn("strength", expr(gradient_norm_sql))
        .selectExpr(
            "cluster_no", f"if(strength > resistance, {update_sql}, center) AS center"
        )
    )
    return declare_dimension(updated_centers, dimension, "center")
