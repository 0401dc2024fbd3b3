"""k-means with distance-proportional seeding, over all points or within groups of any size.

Results have one row per center and follow ``fitting.FIT_SCHEMA``.
"""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tallypoint import limits
from tallypoint.functions.draws import random_bucket
from tallypoint.kernels.race import derive_seed
from tallypoint.operators.fitting import (
    FIT_SCHEMA,
    FitSpec,
    fit_models,
    fit_points,
    fits_to_df,
    specs_by_model,
)
from tallypoint.operators.points import get_dimension, select_point_columns
from tallypoint.operators.scans import SparkScan, TaskScan
from tallypoint.storage.scratch import new_scratch_folder

# With more groups per pass, each task's per-group blocks would be too small to be efficient.
_MAX_GROUPS_PER_WAVE = 1024


def weighted_kmeans(
    points: DataFrame,
    k: int,
    iterations: int,
    seed: int = 0,
    carry_previous: bool = False,
) -> DataFrame:
    """Initialize, refine and score ``k`` centers in about ``iterations + 3`` passes for any k."""
    fits = fit_points(points, [FitSpec(k, iterations, seed, carry_previous)])
    return fits_to_df(points.sparkSession, fits).drop("group_no", "run_no")


def kmeans_per_group(
    points: DataFrame, key: str, k: int, iterations: int, seed: int = 0
) -> DataFrame:
    """Run ``weighted_kmeans`` for each value of the non-null integer column ``key``."""
    return fit_groups(points, key, [FitSpec(k, iterations, seed)]).drop("run_no")


def task_capacity(points: DataFrame) -> int:
    """Return the maximum number of these points that one task may hold in memory."""
    return max(limits.MAX_TASK_VALUES.of(points) // (get_dimension(points) + 3), 1)


def fit_groups(points: DataFrame, key: str, specs: Sequence[FitSpec]) -> DataFrame:
    """Fit every spec to every group, with ``run_no`` as the index of the spec.

    A group within ``task_capacity`` is shuffled to a single task. Larger groups stay distributed
    and are fitted together in shared passes over the data. Both strategies select the same
    initial centers.
    """
    points = select_point_columns(points, key)
    capacity = task_capacity(points)
    center_values = sum(s.k for s in specs) * get_dimension(points)
    batch_size = (
        min(
            limits.MAX_BROADCAST_VALUES.of(points) // center_values,
            _MAX_GROUPS_PER_WAVE,
        )
        or 1
    )
    group_sizes = points.groupBy(key).count()
    top_groups = group_sizes.orderBy(desc("count")).take(batch_size + 1)
    large_groups = [group for group, count in top_groups if count > capacity]
    if not large_groups:
        return fit_in_tasks(points, key, specs)
    if None in large_groups:
        raise ValueError(f"too many points have a null {key}")
    if len(large_groups) > batch_size:
        num_batches = ceil(
            2 * group_sizes.filter(f"count > {capacity}").count() / batch_size
        )
        return _fit_in_batches(points, key, specs, num_batches)
    is_large = expr(f"(`{key}` IN ({', '.join(map(str, large_groups))})) IS TRUE")
    fits = _fit_large_groups(points.filter(is_large), key, large_groups, specs)
    if len(large_groups) == len(top_groups):
        return fits
    return fits.unionByName(fit_in_tasks(points.filter(~is_large), key, specs))


def fit_in_tasks(
    points: DataFrame, key: str, specs: Sequence[FitSpec], within: Sequence[str] = ()
) -> DataFrame:
    """Fit like ``fit_groups``, assuming that every group is within ``task_capacity``.

    No shuffle is needed if the points are already partitioned by the coarser keys in ``within``.
    """

    def fit_group(table: pa.Table) -> pa.Table:
        group = table[key][0]
        group_specs = [spec.reseeded(group.as_py()) for spec in specs]
        fits = fit_models(
            TaskScan.of_table(table.drop_columns(key)), specs_by_model(group_specs)
        )
        result = pa.Table.from_batches([fit.to_batch() for fit in fits])
        return result.append_column(key, pa.repeat(group, result.num_rows))

    schema = f"{FIT_SCHEMA}, `{key}` {dict(points.dtypes)[key]}"
    return (
        select_point_columns(points, *within, key)
        .groupBy(*within, key)
        .applyInArrow(fit_group, schema)
    )


def _fit_large_groups(
    points: DataFrame, key: str, groups: list[int], specs: Sequence[FitSpec]
) -> DataFrame:
    model_specs = {}
    for group in groups:
        model_specs |= specs_by_model([spec.reseeded(group) for spec in specs], group)
    with SparkScan.cached(points, f"`{key}`", len(groups)) as scan:
        fits = fits_to_df(points.sparkSession, fit_models(scan, model_specs))
    group = col("group_no").cast(points.schema[key].dataType)
    return fits.withColumn("group_no", group).withColumnRenamed("group_no", key)


def _fit_in_batches(
    points: DataFrame, key: str, specs: Sequence[FitSpec], num_batches: int
) -> DataFrame:
    """Hash-partition the groups into ``num_batches`` batches on disk and fit them sequentially."""
    spark = points.sparkSession
    results_folder = new_scratch_folder(spark, "group-fits")
    with new_scratch_folder(spark, "points-by-wave") as folder:
        # Use a new seed per call so that a batch with too many large groups is split differently.
        batch_no = random_bucket(num_batches, derive_seed(folder.name), key)
        points.withColumn("wave_no", batch_no).write.partitionBy("wave_no").parquet(
            str(folder)
        )
        for name in folder.names():
            if name.startswith("wave_no="):
                batch_df = spark.read.schema(points.schema).parquet(str(folder / name))
                fit_groups(batch_df, key, specs).write.mode("append").parquet(
                    str(results_folder)
                )
    return spark.read.parquet(str(results_folder))
