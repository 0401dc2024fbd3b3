"""Queries for center seeding, distance-weighted sampling and merging duplicate points."""

from pyspark.sql import DataFrame, SparkSession

from tallypoint.operators import points, seeding
from tallypoint.plans.inputs import (
    SEED,
    WITH_WEIGHTED_POINTS_SQL,
    center_set,
    read_unweighted_points,
    weighted_points,
)


def seed_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten well-separated initial centers, with their selection probabilities."""
    return seeding.seed_centers(weighted_points(spark, data_dir), k=10, seed=SEED)


def extend_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five additional centers, favouring points far from the base centers."""
    base_centers = center_set(spark, data_dir)
    return seeding.seed_centers(
        weighted_points(spark, data_dir), k=5, seed=SEED, existing=base_centers
    )


def seed_many_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 initial centers in three passes over the points."""
    return seeding.seed_many_centers(
        read_unweighted_points(spark, data_dir), k=200, seed=SEED
    )


def seeding_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's probability of being selected as the next center of the base set."""
    centers = center_set(spark, data_dir)
    return seeding.seeding_probabilities(weighted_points(spark, data_dir), centers)


SEEDING_PROBABILITIES_SQL = f"""{WITH_WEIGHTED_POINTS_SQL}
SELECT point_id, distance,
       weight * distance / nullif(sum(weight * distance) OVER (), 0) AS probability
FROM assigned
"""


def distance_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 200 points, favouring those far from the base centers."""
    candidates = weighted_points(spark, data_dir)
    centers = center_set(spark, data_dir)
    return seeding.distance_weighted_sample(candidates, centers, size=200, seed=SEED)


def collapse_repeated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate points by vector, summing their weights."""
    collapsed = points.collapse_repeated_points(weighted_points(spark, data_dir))
    return collapsed.withColumnRenamed("copies", "n")


COLLAPSE_REPEATED_POINTS_SQL = f"""{WITH_WEIGHTED_POINTS_SQL}
SELECT min(point_id) AS point_id, list_transform(vector, lambda x: if(x = 0, 0, x)) AS vector,
       count(*) AS n, sum(weight)::BIGINT AS weight
FROM points GROUP BY 2
"""
