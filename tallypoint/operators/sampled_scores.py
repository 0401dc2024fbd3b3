"""Approximate scoring of center sets, growing the sample until the error bound is met."""

from math import log, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tallypoint.arguments import require_fraction, require_integer
from tallypoint.functions.draws import uniform
from tallypoint.operators.assignment import distances_to_sets, score_center_sets
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.points import sample_points

_SCHEMA = "set_name string, total_points bigint, points_used bigint, objective double"

# Probability that the error of an accepted estimate exceeds the tolerance.
_FAILURE_PROBABILITY = 1e-4
_SAMPLE_GROWTH = 8

# Uniform sample used to estimate the mean and variance. A poor estimate costs time, not accuracy.
_PILOT_SAMPLE_SIZE = 1000


def approx_score_center_sets(
    points: DataFrame,
    center_sets: DataFrame,
    tolerance: float,
    seed: int = 0,
    first_sample: int = 25_000,
    expected_points: int | None = None,
) -> DataFrame:
    """Estimate each center set's objective to within a relative ``tolerance``.

    Returns ``total_points``, ``points_used`` and ``objective`` per ``set_name``.

    A point's sampling probability is half uniform and half proportional to its squared distance
    from the mean (Bachem, Lucic and Krause, "Scalable k-Means Clustering via Lightweight Coresets",
    2018). This bounds each point's contribution to the error, even for outliers. A set whose
    Bernstein bound is too wide is rescored on a larger sample, and eventually on all points.

    One scan estimates the mean. A second both counts and samples, given an approximate
    ``expected_points`` such as the table's row count.
    """
    require_fraction("tolerance", tolerance)
    require_integer("first_sample", first_sample, 1)
    num_points = points.count() if expected_points is None else expected_points
    rate = first_sample / max(num_points, 1)
    pilot_df = sample_points(
        points, _PILOT_SAMPLE_SIZE if rate < 1 else 0, num_points, seed + 1
    )
    pilot = [row.vector for row in pilot_df.select("vector").collect()]
    accepted = []
    while pilot and rate < 1:
        estimates = _estimate_objectives(
            points, center_sets, np.array(pilot), rate, seed
        )
        is_close = f"error <= {tolerance}D * (objective - error) AS is_close"
        results = estimates.selectExpr("* EXCEPT (error)", is_close).collect()
        accepted += [row[:-1] for row in results if row.is_close]
        if all(row.is_close for row in results):
            return rows_to_df(points.sparkSession, accepted, _SCHEMA)
        center_sets = center_sets.filter(
            ~col("set_name").isin([row[0] for row in accepted])
        )
        rate *= _SAMPLE_GROWTH
    exact_scores = score_center_sets(points, center_sets).selectExpr(
        "set_name", "total_points", "total_points AS points_used", "objective"
    )
    return exact_scores.unionByName(rows_to_df(points.sparkSession, accepted, _SCHEMA))


def _estimate_objectives(
    points: DataFrame, center_sets: DataFrame, pilot: np.ndarray, rate: float, seed: int
) -> DataFrame:
    """Compute each set's ratio estimate from a sample, along with its ``error`` bound.

    Unsampled points are aggregated into one row at the mean, with a null ``chance``. That row
    holds their count, and its distance bounds theirs by the triangle inequality.
    """
    mean_literals = [f"double('{x}')" for x in pilot.mean(axis=0)]
    variance = max(pilot.var(axis=0).sum(), np.finfo(float).tiny)
    squared_distance = " + ".join(
        f"pow(vector[{dim}] - {x}, 2)" for dim, x in enumerate(mean_literals)
    )
    probability = f"least(1D, {rate / 2}D * (1 + ({squared_distance}) / double('{variance}'))) AS chance"
    is_sampled = uniform(seed, "point_id") < col("chance")
    sample = (
        points.selectExpr("point_id", "vector", probability)
        .groupBy(
            *(when(is_sampled, col(name)).alias(name) for name in ("vector", "chance"))
        )
        .agg(expr("count(*) AS n"))
        .withColumn("vector", expr(f"nvl(vector, array({', '.join(mean_literals)}))"))
    )
    variance_weight = "n * (1 - chance) / (chance * chance)"
    totals = (
        distances_to_sets(sample, center_sets)
        .groupBy("set_name")
        .agg(
            expr("sum(n) AS total_points"),
            expr("sum(nvl2(chance, n, 0)) AS points_used"),
            expr("sum(n * distance / chance) / sum(n / chance) AS objective"),
            expr("max(nvl2(chance, 0, distance)) AS from_middle"),
            expr(f"sum({variance_weight}) AS noise_0"),
            expr(f"sum({variance_weight} * distance) AS noise_1"),
            expr(f"sum({variance_weight} * distance * distance) AS noise_2"),
        )
    )
    sampling_variance = "greatest(noise_2 - 2 * objective * noise_1 + objective * objective * noise_0, 0)"
    max_term = (
        f"(double('{sqrt(variance)}') + 2 * abs(from_middle - objective)) / {rate}D"
    )
    confidence_term = log(2 / _FAILURE_PROBABILITY)
    error = f"(sqrt({2 * confidence_term}D * {sampling_variance}) + {confidence_term}D * {max_term}) / total_points"
    return totals.selectExpr(
        "set_name", "total_points", "points_used", "objective", f"{error} error"
    )
