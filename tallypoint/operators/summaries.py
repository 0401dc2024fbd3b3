"""Fixed-size weighted summaries of points.

Seed points are sampled by weight and distance, and each is replaced by the centroid of the points
nearest to it. A summary is itself a points DataFrame that preserves the count, weight and mean of
its input, so a union of summaries can be summarized again.
"""

from pyspark.sql import DataFrame

from tallypoint.operators.kmeans import kmeans_per_group, weighted_kmeans
from tallypoint.operators.points import declare_dimension, get_dimension


def summarize_points(
    points: DataFrame, max_rows: int, seed: int = 0, by: str | None = None
) -> DataFrame:
    """Return up to ``max_rows`` weighted centroids, overall or grouped by integer column ``by``."""
    if by is None:
        clusters = weighted_kmeans(points, max_rows, iterations=0, seed=seed)
        group_cols = []
    else:
        clusters = kmeans_per_group(points, by, max_rows, iterations=0, seed=seed)
        group_cols = [by]
    summary = clusters.selectExpr(
        *group_cols,
        "start_point_id AS point_id",
        "centroid AS vector",
        "n AS copies",
        "weight"
    )
    return declare_dimension(summary, get_dimension(points))
