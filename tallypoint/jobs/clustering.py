"""Clustering jobs for text files of points.

A line that does not consist of ``dimension`` finite numbers is counted as ``rejected``, or fails
the job if ``strict``. If ``dimension`` is omitted, an extra pass infers the most common one. Apart
from that, the files are scanned once and the raw text is never shuffled. Sampling is keyed on line
position, so the same files, splits and seed give the same result.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    isnull,
    lit,
    monotonically_increasing_id,
)

from tallypoint.arguments import require_integer
from tallypoint.operators.coreset import (
    default_num_parts,
    fit_through_coresets,
    coreset_fit_to_df,
)
from tallypoint.operators.fitting import FitSpec, fit_models, fits_to_df, specs_by_model
from tallypoint.operators.points import declare_dimension, get_dimension
from tallypoint.operators.scans import SparkScan
from tallypoint.sources.text_files import infer_dimension, read_lines, read_vectors
from tallypoint.stopwatch import Stopwatch
from tallypoint.storage.scratch import cached

_log = logging.getLogger(__name__)


def kmeans_job(
    spark: SparkSession,
    path: str,
    k: int,
    iterations: int,
    seed: int = 0,
    *,
    dimension: int | None = None,
    strict: bool = False,
    carry_previous: bool = False,
) -> DataFrame:
    """Initialize and refine ``k`` centers over all points.

    Returns one row per center: ``cluster_no``, ``start_point``, ``center``, the point count ``n``,
    and the overall ``total_points``, ``rejected`` and ``objective``.
    """
    spec = FitSpec(k, iterations, seed, carry_previous)
    lines = _read_point_lines(spark, path, dimension, strict)
    dimension = get_dimension(lines)
    # Cache rejected lines as a second group of zero vectors, used only to count them.
    vector = coalesce("vector", array_repeat(lit(0.0), dimension))
    flagged = lines.withColumns({"is_rejected": isnull("vector"), "vector": vector})
    with SparkScan.cached(
        declare_dimension(flagged, dimension), "is_rejected", groups=2
    ) as scan:
        fits = fit_models(scan, specs_by_model([spec]))
        rejected_count = scan.count(group=1)
    return fits_to_df(spark, fits).selectExpr(
        "cluster_no",
        "start_point",
        "center",
        "n",
        "total_points",
        f"{rejected_count}L AS rejected",
        "objective",
    )


def coreset_kmedian_job(
    spark: SparkSession,
    path: str,
    k: int,
    parts: int | None,
    iterations: int,
    seed: int = 0,
    *,
    dimension: int | None = None,
    strict: bool = False,
    carry_previous: bool = False,
    stopwatch: Stopwatch | None = None,
) -> DataFrame:
    """Reduce the points to a weighted coreset, cluster it, and evaluate the centers on all points.

    Returns one row per center: ``cluster_no``, ``center``, the point count ``n``, and the overall
    ``parts``, ``total_points``, ``rejected`` and ``objective``. ``parts=None`` uses
    ``default_num_parts``. The three steps after parsing are timed with ``stopwatch`` and logged
    along with the point count and the parameters.
    """
    spec = FitSpec(k, iterations, seed, carry_previous)
    if parts is not None:
        require_integer("parts", parts, 1)
    with cached(
        _read_point_lines(spark, path, dimension, strict).select("vector")
    ) as lines:
        ((line_count, point_count),) = lines.selectExpr(
            "count(*)", "count(vector)"
        ).collect()
        # Assign ids after filtering, so rejected lines do not affect sampling.
        valid_lines = lines.filter("vector IS NOT NULL")
        points = valid_lines.withColumn("point_id", monotonically_increasing_id())
        parts = parts or default_num_parts(point_count, get_dimension(points))
        fits = fit_through_coresets(points, [spec], parts, point_count, stopwatch)
    _log.info("clustered %d points in %d parts with %s", point_count, parts, spec)
    return coreset_fit_to_df(points, fits, parts).selectExpr(
        "* EXCEPT (objective)", f"{line_count - point_count}L AS rejected", "objective"
    )


def _read_point_lines(
    spark: SparkSession, path: str, dimension: int | None, strict: bool
) -> DataFrame:
    """Read each line as a ``point_id`` (its position) and a ``vector`` (null if rejected)."""
    if dimension is None:
        dimension = infer_dimension(read_lines(spark, path))
    return read_vectors(spark, path, dimension, strict).select("point_id", "vector")
