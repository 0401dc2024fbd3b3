"""Jobs that write balanced cluster assignments and nearest neighbors for downstream use."""

from pyspark.sql import DataFrame

from tallypoint.operators.balancing import assign_balanced
from tallypoint.operators.neighbors import nearest_neighbors


def write_balanced_clusters(
    points: DataFrame,
    centers: DataFrame,
    output: str,
    capacity: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write the ``assign_balanced`` result, including vectors, to a new directory and read it back.

    The output is partitioned by cluster into ``cluster_no=N`` subdirectories.
    """
    assigned = assign_balanced(
        points.select("point_id", "vector"), centers, capacity, seed=seed
    )
    assigned.write.partitionBy("cluster_no").parquet(output)
    return (
        points.sparkSession.read.schema(assigned.schema)
        .parquet(output)
        .select(assigned.columns)
    )


def write_neighbors(
    points: DataFrame, output: str, k: int = 5, seed: int = 0
) -> DataFrame:
    """Write the ``nearest_neighbors`` result to a new directory and read it back.

    Rows are sorted by ``point_id``, so a lookup can skip all files except the one with that point.
    """
    neighbors = nearest_neighbors(points, k, seed=seed)
    neighbors.sortWithinPartitions("point_id", "rank").write.parquet(output)
    return points.sparkSession.read.schema(neighbors.schema).parquet(output)
