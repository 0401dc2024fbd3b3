"""Model selection for clustering: random restarts, cost by k, and holdout evaluation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_divide

from tallypoint.operators.fitting import FitSpec, fit_points, refine_best_seedings
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.scans import ModelKey, SparkScan


def best_of_restarts(
    points: DataFrame, k: int, iterations: int, restarts: int, seed: int = 0
) -> DataFrame:
    """Run independent ``weighted_kmeans`` restarts that share scans of the points.

    Returns one row per ``run_no`` with ``start_point_ids``, ``centers``, ``total_points``,
    ``objective`` and a ``best`` flag for the lowest objective. Ties go to the earliest run.
    """
    fits = fit_points(points, FitSpec(k, iterations, seed).restarted(restarts))
    best_fit = min(fits, key=lambda fit: fit.tally.objective, default=None)
    rows = [
        (
            fit.model.run,
            fit.start_point_ids,
            fit.centers.tolist(),
            fit.tally.n.sum(),
            fit.tally.objective,
            fit is best_fit,
        )
        for fit in fits
    ]
    schema = (
        "run_no int, start_point_ids array<bigint>, centers array<array<double>>, "
        "total_points bigint, objective double, best boolean"
    )
    return rows_to_df(points.sparkSession, rows, schema)


def cost_by_k(
    points: DataFrame,
    k_values: Sequence[int],
    iterations: int = 10,
    seed: int = 0,
    num_seedings: int = 5,
) -> DataFrame:
    """Fit each ``k`` on all points in shared scans, using the best of ``num_seedings`` seedings.

    Returns one row per ``k`` with ``centers``, ``total_points``, ``objective`` and ``cost_ratio``,
    the objective divided by that of the smallest ``k`` (null if the divisor is 0).
    """
    specs = [FitSpec(k, iterations, seed) for k in sorted(set(k_values))]
    if not specs:
        raise ValueError("at least one value of k is required")
    with SparkScan.cached(points) as scan:
        fits = refine_best_seedings(scan, specs, num_seedings)
    baseline_objective = fits[0].tally.objective if fits else None
    rows = [
        (spec.k, fit.centers.tolist(), fit.tally.n.sum(), fit.tally.objective)
        for spec, fit in zip(specs, fits)
    ]
    schema = (
        "k int, centers array<array<double>>, total_points bigint, objective double"
    )
    costs = rows_to_df(points.sparkSession, rows, schema)
    return costs.withColumn(
        "cost_ratio", try_divide("objective", lit(baseline_objective))
    )


def holdout_scores(
    points: DataFrame,
    timestamp_col: str,
    holdout_period: timedelta,
    k: int,
    iterations: int = 10,
    seed: int = 0,
    num_seedings: int = 5,
) -> DataFrame:
    """Train on the points before the final ``holdout_period`` and score both splits separately.

    Returns one row per center with ``cluster_no``, ``center``, ``train_n``, ``test_n``, and the
    overall ``train_points``, ``test_points``, ``train_objective`` and ``test_objective``. Points
    with a null ``timestamp_col`` are excluded.
    """
    micros_expr = f"unix_micros(`{timestamp_col}`)"
    timestamped_points = points.filter(f"`{timestamp_col}` IS NOT NULL")
    max_micros = (
        timestamped_points.selectExpr(f"max({micros_expr})").collect()[0][0] or 0
    )
    is_test = (
        f"{micros_expr} > {max_micros - holdout_period // timedelta(microseconds=1)}"
    )

    rows = []
    with SparkScan.cached(timestamped_points, group=is_test, groups=2) as scan:
        for fit in refine_best_seedings(
            scan, [FitSpec(k, iterations, seed)], num_seedings, group=0
        ):
            centers_by_split = {
                ModelKey(group=0): fit.centers,
                ModelKey(group=1): fit.centers,
            }
            train, test = scan.tallies(centers_by_split).values()
            totals = (train.n.sum(), test.n.sum(), train.objective, test.objective)
            rows = [
                (*cluster, *totals)
                for cluster in zip(range(k), fit.centers, train.n, test.n)
            ]
    schema = (
        "cluster_no int, center array<double>, train_n bigint, test_n bigint, "
        "train_points bigint, test_points bigint, train_objective double, test_objective double"
    )
    return rows_to_df(points.sparkSession, rows, schema)
