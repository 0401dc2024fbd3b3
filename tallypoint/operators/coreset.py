"""k-median using a weighted coreset (Guha et al., "Clustering Data Streams", 2003).

The points are split into parts, each part is reduced to ``k`` weighted centers, and those centers
are then clustered. Seeding and scoring use unsquared distances; center updates use weighted means.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, try_divide, when

from tallypoint.arguments import require_integer
from tallypoint.functions.draws import random_bucket, uniform
from tallypoint.operators.assignment import distances_to_sets, score_center_sets
from tallypoint.operators.fitting import (
    Fit,
    FitSpec,
    fit_models,
    fits_to_df,
    rescore_fits,
)
from tallypoint.operators.kmeans import fit_groups, fit_in_tasks, task_capacity
from tallypoint.operators.points import (
    count_points,
    declare_dimension,
    get_dimension,
    select_point_columns,
)
from tallypoint.operators.scans import ModelKey, SparkScan, scan_summary
from tallypoint.settings import get_shuffle_partitions
from tallypoint.stopwatch import Stopwatch

# Default number of coordinates per part: 8 MB, well within a task's capacity.
_PART_COORDINATES = 2**20

# Target number of points per bundle. Random buckets of this size vary by less than 1%.
_BUNDLE_POINTS = 2**14


def default_num_parts(points: int, dimension: int) -> int:
    """Return the default part count: one per ``2 ** 20`` coordinates, with a minimum of two."""
    return max(2, ceil(points * dimension / _PART_COORDINATES))


def split_into_parts(
    points: DataFrame, parts: int, seed: int = 0, total: int | None = None
) -> DataFrame:
    """Add a random ``part_no`` that gives parts of nearly equal size, using one shuffle.

    Hashing alone only balances large parts, so points are hashed to a ``bundle`` of parts and then
    distributed round-robin within it. The ``copies`` of a duplicate point are spread across parts.
    ``total`` is the point count, if already known.
    """
    require_integer("parts", parts, 1)
    total = count_points(points) if total is None else total
    num_bundles = max(1, min(parts, total // _BUNDLE_POINTS))
    # Partition directly by bundle id; hash partitioning would give some tasks twice the load.
    num_partitions = min(num_bundles, get_shuffle_partitions(points.sparkSession))
    bundled = (
        _hash_into_parts(points, parts, seed)
        .withColumn("bundle", expr(f"int(bigint(part_no) * {num_bundles} div {parts})"))
        .repartitionById(num_partitions, "bundle")
    )
    start_part, end_part = (
        f"(((bundle + {n}L) * {parts} + {num_bundles - 1}) div {num_bundles})"
        for n in (0, 1)
    )
    bundle_window = Window.partitionBy("bundle").orderBy(
        "is_in_all", uniform(seed + 1, "point_id")
    )
    round_robin_part = expr(start_part) + row_number().over(bundle_window) % expr(
        f"{end_part} - {start_part}"
    )
    part_no = when(col("is_in_all"), col("part_no")).otherwise(
        round_robin_part.cast("int")
    )
    return bundled.withColumn("part_no", part_no).drop("is_in_all")


def _hash_into_parts(points: DataFrame, parts: int, seed: int) -> DataFrame:
    """Assign ``part_no`` by hash. ``is_in_all`` flags points with enough copies for every part."""
    first_part = random_bucket(parts, seed, "point_id")
    if "copies" not in points.columns:
        return points.withColumns(
            {"part_no": first_part.cast("int"), "is_in_all": lit(False)}
        )
    num_splits = f"least(copies, {parts})"
    return (
        select_point_columns(points)
        .withColumn("first_part", first_part)
        .withColumn("share", expr(f"explode(sequence(0, {num_splits} - 1))"))
        .selectExpr(
            f"int((first_part + share) % {parts}) AS part_no",
            f"copies >= {parts} AS is_in_all",
            "point_id",
            f"(copies + share) div {num_splits} AS copies",
            f"(weight + share) div {num_splits} AS weight",
            "vector",
        )
    )


def build_coreset(
    points: DataFrame,
    k: int,
    parts: int,
    iterations: int,
    seed: int = 0,
    carry_previous: bool = False,
) -> DataFrame:
    """Reduce each part (``point_id`` modulo ``parts``) to at most ``k`` weighted centers.

    Returns one row per ``part_no`` and ``cluster_no`` with positive ``weight``, including its
    ``start_point_id`` (the initial center), ``center`` and ``part_points``. Parts can be any size.
    """
    spec = FitSpec(k, iterations, seed, carry_previous)
    require_integer("parts", parts, 1)
    points_with_part = points.withColumn(
        "part_no", expr(f"int(pmod(point_id, {parts}))")
    )
    return (
        fit_groups(points_with_part, "part_no", [spec])
        .filter("weight > 0")
        .withColumnRenamed("total_points", "part_points")
        .select(
            "part_no", "cluster_no", "start_point_id", "center", "weight", "part_points"
        )
    )


def coreset_distortion(
    points: DataFrame, coreset: DataFrame, center_sets: DataFrame
) -> DataFrame:
    """Measure how well a ``build_coreset`` result approximates the points when scoring centers.

    Returns one row per ``set_name`` with ``k``, the true ``objective``, the weighted
    ``coreset_objective`` and their ``ratio``. The ratio tends to be below 1 because replacing
    points with their mean discards their spread.
    """
    weighted_points = coreset.selectExpr("center AS vector", "weight")
    estimates = (
        distances_to_sets(weighted_points, center_sets)
        .groupBy("set_name")
        .agg(expr("sum(weight * distance) / sum(weight) AS coreset_objective"))
    )
    scores = (
        score_center_sets(points, center_sets)
        .drop("total_points")
        .join(estimates, "set_name")
    )
    return scores.withColumn("ratio", try_divide("coreset_objective", "objective"))


def coreset_kmedian(
    points: DataFrame,
    k: int,
    parts: int | None,
    iterations: int,
    seed: int = 0,
    carry_previous: bool = False,
) -> DataFrame:
    """Fit centers on a coreset and score them on all points.

    Returns one row per center with ``cluster_no``, ``center``, its point count ``n``, ``parts``,
    ``total_points`` and ``objective``. ``parts=None`` uses ``default_num_parts``.
    """
    spec = FitSpec(k, iterations, seed, carry_previous)
    if parts is not None:
        require_integer("parts", parts, 1)
    total = count_points(points)
    parts = parts or default_num_parts(total, get_dimension(points))
    return coreset_fit_to_df(
        points, fit_through_coresets(points, [spec], parts, total), parts
    )


def fit_through_coresets(
    points: DataFrame,
    specs: Sequence[FitSpec],
    parts: int,
    total: int,
    stopwatch: Stopwatch | None = None,
) -> list[Fit]:
    """Return one coreset-based fit per spec, or an empty list if there are no points.

    All specs share one shuffle and one scoring pass. ``total`` is the point count, including copies.
    """
    stopwatch = stopwatch or Stopwatch()
    with ExitStack() as stack:
        with stopwatch.step("summarising"):
            coresets = _build_coresets_by_run(points, specs, parts, total)
            max_rows = [min(spec.k * parts, total) for spec in specs]
            max_distance_evals = sum(map(FitSpec.most_distances, specs, max_rows))
            scan = stack.enter_context(
                scan_summary(coresets, sum(max_rows), max_distance_evals, "run_no")
            )
        with stopwatch.step("final fit"):
            model_specs = {
                ModelKey(group=run): spec.reseeded("final")
                for run, spec in enumerate(specs)
            }
            fits = fit_models(scan, model_specs)
    with stopwatch.step("scoring"):
        return rescore_fits(SparkScan.once(points), fits)


def _build_coresets_by_run(
    points: DataFrame, specs: Sequence[FitSpec], parts: int, total: int
) -> DataFrame:
    """Return all parts' weighted centers as a points DataFrame, with each spec's ``run_no``."""
    seed = specs[0].seed
    mean_part_size = total / parts
    # In practice no random part exceeds the mean by ten standard deviations, so skip counting them.
    if mean_part_size + 10 * sqrt(mean_part_size) + 30 <= task_capacity(points):
        points_with_part = split_into_parts(points, parts, seed, total)
        centers = fit_in_tasks(points_with_part, "part_no", specs, within=["bundle"])
    elif mean_part_size < _BUNDLE_POINTS:
        centers = fit_groups(
            split_into_parts(points, parts, seed, total), "part_no", specs
        )
    else:
        # A part this large fills a whole bundle, so no shuffle is needed to balance it.
        centers = fit_groups(_hash_into_parts(points, parts, seed), "part_no", specs)
    coresets = centers.filter("weight > 0").selectExpr(
        "run_no",
        "shiftleft(bigint(part_no), 32) + cluster_no AS point_id",
        "center AS vector",
        "weight",
    )
    return declare_dimension(coresets, get_dimension(points))


def coreset_fit_to_df(points: DataFrame, fits: list[Fit], parts: int) -> DataFrame:
    """Convert the fit, if any, to a DataFrame with the ``coreset_kmedian`` output schema."""
    return fits_to_df(points.sparkSession, fits).selectExpr(
        "cluster_no",
        "center",
        "n",
        f"int({parts}) AS parts",
        "total_points",
        "objective",
    )
