"""Queries that iteratively refine the supplied cluster centers."""

from pyspark.sql import DataFrame, SparkSession

from tallypoint.jobs.refinement import CenterRefinementJob
from tallypoint.operators import lloyd, medians
from tallypoint.operators.centers import explode_coordinates
from tallypoint.plans.inputs import (
    POINT_DIMENSION,
    WITH_UNIT_POINTS_SQL,
    WITH_WEIGHTED_POINTS_SQL,
    center_set,
    read_unweighted_points,
    utc_day_sql,
    weighted_points,
)
from tallypoint.storage.scratch import new_scratch_folder

_BASE_CENTERS_SQL = "(SELECT * FROM centers WHERE set_name = 'base')"
_COORDINATES_SQL = f"""
    cluster_no, unnest(range({POINT_DIMENSION}))::INTEGER AS dim, unnest(center) AS coordinate"""


def _lloyd_steps_sql(
    last_step: str,
    centers: str = _BASE_CENTERS_SQL,
    points: str = "points ON true",
    carried: str = "0",
) -> str:
    """Build the recursive CTE ``steps`` with each iteration's centers and cluster weights."""
    return f"""
steps(step, cluster_no, center, total_weight) AS (
    SELECT 0, cluster_no, center, 0::BIGINT FROM {centers}
    UNION ALL
    SELECT step + 1, cluster_no, list(if(w > 0, ({carried} + s) / w, old) ORDER BY dim), w::BIGINT
    FROM (SELECT step, cluster_no, dim, center[dim] AS old,
                 sum(won * vector[dim]) AS s, coalesce(sum(won), 0) AS w
          FROM (SELECT step, cluster_no, center, vector,
                       weight * (1 = row_number() OVER (
                           PARTITION BY point_id
                           ORDER BY list_distance(vector, center), cluster_no))::INTEGER AS won
                FROM steps LEFT JOIN {points} WHERE step < {last_step}),
               generate_series(1, {POINT_DIMENSION}) AS dims(dim)
          GROUP BY ALL)
    GROUP BY step, cluster_no, w)"""


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each base center once to the weighted mean of its assigned points."""
    points = weighted_points(spark, data_dir)
    centers = center_set(spark, data_dir)
    return explode_coordinates(lloyd.update_centroids(points, centers))


UPDATE_CENTROIDS_SQL = f"""{WITH_WEIGHTED_POINTS_SQL}, {_lloyd_steps_sql("1")}
SELECT {_COORDINATES_SQL}, total_weight FROM steps WHERE step = 1
"""


def lloyd_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the base centers with three Lloyd iterations."""
    points = weighted_points(spark, data_dir)
    centers = center_set(spark, data_dir)
    return explode_coordinates(lloyd.lloyd_refine(points, centers, iterations=3))


LLOYD_REFINE_SQL = f"""{WITH_WEIGHTED_POINTS_SQL}, {_lloyd_steps_sql("3")}
SELECT {_COORDINATES_SQL} FROM steps WHERE step = 3
"""


def lloyd_refine_carry_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three iterations of the Lloyd variant that adds the previous center to each sum."""
    points = weighted_points(spark, data_dir)
    centers = center_set(spark, data_dir)
    return explode_coordinates(
        lloyd.lloyd_refine(points, centers, iterations=3, carry_previous=True)
    )


LLOYD_REFINE_CARRY_PREVIOUS_SQL = f"""{WITH_WEIGHTED_POINTS_SQL},
{_lloyd_steps_sql("3", carried="if(step > 0, old, 0)")}
SELECT {_COORDINATES_SQL} FROM steps WHERE step = 3
"""


def lloyd_until_stable(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refine the base centers to convergence, resuming from ``store``, and return the history."""
    store = store or str(new_scratch_folder(spark, "refinement"))
    job = CenterRefinementJob(center_set(spark, data_dir), store)
    job.run_until_stable(weighted_points(spark, data_dir), 0.001, most_iterations=20)
    return job.history()


LLOYD_UNTIL_STABLE_SQL = f"""{WITH_WEIGHTED_POINTS_SQL}, {_lloyd_steps_sql("20")},
nearest AS (
    SELECT step, point_id, weight, cluster_no, list_distance(vector, center) AS distance
    FROM steps JOIN points ON true
    QUALIFY row_number() OVER (PARTITION BY step, point_id ORDER BY distance, cluster_no) = 1),
history AS (
    SELECT step AS round_no, sum(weight * distance * distance) AS squared_error,
           avg(distance) AS objective, sum((cluster_no != earlier)::INTEGER)::BIGINT AS moved,
           lag(squared_error) OVER (ORDER BY step) AS last_error
    FROM (SELECT *, lag(cluster_no) OVER (PARTITION BY point_id ORDER BY step) AS earlier
          FROM nearest)
    GROUP BY step)
SELECT * EXCLUDE (last_error) FROM history
WHERE round_no <= (SELECT coalesce(min(round_no), 20) FROM history
                   WHERE last_error - squared_error <= 0.001 * last_error)
"""


def lloyd_on_normalized_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the alt centers for three iterations, scaling each dimension by its maximum."""
    points = read_unweighted_points(spark, data_dir)
    centers = center_set(spark, data_dir, "alt")
    return lloyd.lloyd_on_normalized_points(points, centers, iterations=3)


LLOYD_ON_NORMALIZED_POINTS_SQL = f"""{WITH_UNIT_POINTS_SQL},
scale AS (
    SELECT list(divisor ORDER BY dim) AS divisors
    FROM (SELECT dim, coalesce(nullif(max(vector[dim]), 0), 1) AS divisor
          FROM generate_series(1, {POINT_DIMENSION}) AS dims(dim) LEFT JOIN points ON true
          GROUP BY dim)),
scaled_points AS (
    SELECT point_id, weight, list_transform(vector, lambda x, i: x / divisors[i]) AS vector
    FROM points, scale),
scaled_centers AS (
    SELECT cluster_no, list_transform(center, lambda x, i: x / divisors[i]) AS center
    FROM centers, scale WHERE set_name = 'alt'),
{_lloyd_steps_sql("3", "scaled_centers", "scaled_points ON true")}
SELECT cluster_no, dim, divisor, coordinate * divisor AS coordinate
FROM (SELECT {_COORDINATES_SQL}, unnest(divisors) AS divisor FROM steps, scale WHERE step = 3)
"""


def median_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three geometric median iterations on the base centers, never increasing the cost."""
    points = weighted_points(spark, data_dir)
    centers = center_set(spark, data_dir)
    return explode_coordinates(medians.median_refine(points, centers, iterations=3))


def daily_center_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the base centers over time, applying one Lloyd update per day."""
    points = weighted_points(spark, data_dir)
    centers = center_set(spark, data_dir)
    return explode_coordinates(lloyd.track_centers_daily(points, centers, "created_at"))


DAILY_CENTER_TRACKING_SQL = f"""{WITH_WEIGHTED_POINTS_SQL},
dated AS MATERIALIZED (
    SELECT *, {utc_day_sql("created_at")} AS day, dense_rank() OVER (ORDER BY day) AS day_no
    FROM points WHERE created_at IS NOT NULL),
{_lloyd_steps_sql("(SELECT max(day_no) FROM dated)", points="dated ON day_no = step + 1")}
SELECT day, {_COORDINATES_SQL}, total_weight AS day_weight
FROM steps JOIN (SELECT DISTINCT day, day_no FROM dated) ON day_no = step
"""
