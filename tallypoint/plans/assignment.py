"""Queries that measure the points against the supplied center sets."""

from pyspark.sql import DataFrame, SparkSession

from tallypoint.jobs import point_tables
from tallypoint.operators import assignment, codebook, sampled_scores
from tallypoint.plans.inputs import (
    HEAVY_BYTES_PER_TASK,
    SEED,
    WITH_UNIT_POINTS_SQL,
    center_set,
    center_sets,
    read_unweighted_points,
)
from tallypoint.sources.tables import read_table
from tallypoint.storage.scratch import new_scratch_folder

_ASSIGNMENT = ("point_id", "cluster_no", "distance")


def assign_clusters(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Every point with its nearest base center; with ``strict``, an invalid vector is an error."""
    points = read_unweighted_points(spark, data_dir, strict=strict)
    return assignment.assign_clusters(points, center_set(spark, data_dir)).select(
        *_ASSIGNMENT
    )


ASSIGN_CLUSTERS_SQL = (
    f"{WITH_UNIT_POINTS_SQL} SELECT point_id, cluster_no, distance FROM assigned"
)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of points nearest each base center."""
    return assignment.cluster_sizes(
        read_unweighted_points(spark, data_dir), center_set(spark, data_dir)
    )


CLUSTER_SIZES_SQL = f"""{WITH_UNIT_POINTS_SQL}
SELECT cluster_no, count(point_id) AS n
FROM centers LEFT JOIN assigned USING (cluster_no) WHERE set_name = 'base' GROUP BY cluster_no
"""


def kmedian_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every center set scored by the mean distance of the points to their nearest center."""
    points = read_unweighted_points(spark, data_dir, HEAVY_BYTES_PER_TASK)
    return assignment.score_center_sets(points, center_sets(spark, data_dir))


KMEDIAN_OBJECTIVE_SQL = f"""{WITH_UNIT_POINTS_SQL},
nearest AS (
    SELECT set_name, point_id, count(*) AS k, min(list_distance(vector, center)) AS distance
    FROM centers LEFT JOIN points ON true GROUP BY set_name, point_id)
SELECT set_name, k::INTEGER AS k, count(point_id) AS total_points, avg(distance) AS objective
FROM nearest GROUP BY set_name, k
"""


def approx_kmedian_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every center set's score to within 2%, from a sample of the points."""
    points = read_unweighted_points(spark, data_dir, work=None)
    sets = center_sets(spark, data_dir)
    rows = read_table(spark, data_dir, "weighted_points").count()
    return sampled_scores.approx_score_center_sets(
        points, sets, 0.02, SEED, expected_points=rows
    )


def assign_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with its nearest codebook center and the runner-up."""
    points = read_unweighted_points(spark, data_dir, HEAVY_BYTES_PER_TASK)
    centers = center_set(spark, data_dir, "codebook")
    assigned = assignment.assign_clusters(points, centers, runner_up=True)
    return assigned.select(*_ASSIGNMENT, "second_cluster_no", "second_distance")


ASSIGN_CODEBOOK_SQL = f"""{WITH_UNIT_POINTS_SQL},
best AS (
    SELECT point_id, min({{distance: list_distance(vector, center), no: cluster_no}}, 2) AS two
    FROM points JOIN centers ON set_name = 'codebook' GROUP BY point_id)
SELECT point_id, two[1].no AS cluster_no, two[1].distance AS distance,
       two[2].no AS second_cluster_no, two[2].distance AS second_distance
FROM best
"""


def approx_assign_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with a codebook center that is at most 1% farther than its nearest."""
    points = read_unweighted_points(spark, data_dir)
    centers = center_set(spark, data_dir, "codebook")
    return codebook.approx_assign_clusters(points, centers, tolerance=0.01).select(
        *_ASSIGNMENT
    )


def balanced_assignment_job(
    spark: SparkSession,
    data_dir: str,
    capacity: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Every point with an alt center, none taking over ``capacity``; clusters go to ``output``.

    By default that is a tenth more than an even share.
    """
    points = read_unweighted_points(spark, data_dir)
    centers = center_set(spark, data_dir, "alt")
    output = output or str(new_scratch_folder(spark, "balanced-clusters"))
    stored = point_tables.write_balanced_clusters(
        points, centers, output, capacity, SEED
    )
    return stored.drop("vector")


def nearest_neighbors_job(
    spark: SparkSession, data_dir: str, k: int = 5, output: str | None = None
) -> DataFrame:
    """Every point's ``k`` nearest or nearly nearest other points, as stored in ``output``."""
    output = output or str(new_scratch_folder(spark, "neighbors"))
    return point_tables.write_neighbors(
        read_unweighted_points(spark, data_dir), output, k, SEED
    )
