"""Lloyd's algorithm: move existing centers to the weighted means of their assigned points.

A center whose points have zero total weight is left unchanged. Cluster numbers are preserved.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallypoint import limits
from tallypoint.arguments import require_integer
from tallypoint.functions.times import epoch_day_to_date, utc_day
from tallypoint.functions.vectors import vector_sum
from tallypoint.operators.assignment import assign_clusters
from tallypoint.operators.centers import (
    Centers,
    CenterTable,
    TooManyCenters,
    collect_centers,
    materialize_centers,
)
from tallypoint.operators.fitting import FitSpec, refine_models, specs_by_model
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.points import (
    declare_dimension,
    get_dimension,
    select_point_columns,
)
from tallypoint.operators.scans import PACKED_SCHEMA, ModelKey, SparkScan, pack_blocks
from tallypoint.storage.paths import HadoopPath
from tallypoint.storage.scratch import (
    ScratchTable,
    eager_checkpoint,
    materialize_union,
    new_scratch_folder,
)

# A packed row holds thousands of points, so check row group sizes often to keep files splittable.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

_TRACK_SCHEMA = "day date, cluster_no int, center array<double>, day_weight bigint"


def cluster_sums(
    assigned: DataFrame, centers: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Add each cluster's ``weight``, ``vector_sum`` and ``centroid`` to all ``centers``.

    ``assigned`` must have all point columns. ``extra_aggs`` maps additional column names to SQL
    aggregates. Map-side partial aggregation keeps large clusters from becoming hot keys.
    """
    sums = assigned.groupBy("cluster_no").agg(
        expr("sum(weight) AS weight"),
        expr("bool_or(weight > 0 AND distance > 0) AS is_pulled"),
        vector_sum("vector", get_dimension(centers, "center"), "weight").alias(
            "vector_sum"
        ),
        *(expr(sql).alias(name) for name, sql in extra_aggs.items()),
    )
    centroid = expr(
        "if(is_pulled, transform(vector_sum, total -> total / weight), center)"
    )
    centers_with_sums = centers.join(sums, "cluster_no", "left").fillna(
        0, ["weight", *extra_aggs]
    )
    return centers_with_sums.withColumn("centroid", centroid).drop("is_pulled")


def update_centroids(
    points: DataFrame, centers: DataFrame, carry_previous: bool = False
) -> DataFrame:
    """Run one iteration and return the new ``center`` and ``total_weight`` per ``cluster_no``."""
    sums = (
        assign_clusters(select_point_columns(points), centers)
        .groupBy("cluster_no")
        .agg(
            expr("sum(weight) AS weight"),
            vector_sum("vector", get_dimension(points), "weight").alias("sums"),
        )
    )
    total_sql = "(old + total)" if carry_previous else "total"
    mean_sql = f"zip_with(center, sums, (old, total) -> {total_sql} / weight)"
    return centers.join(sums, "cluster_no", "left").selectExpr(
        "cluster_no",
        f"if(weight > 0, {mean_sql}, center) AS center",
        "coalesce(weight, 0) AS total_weight",
    )


def lloyd_refine(
    points: DataFrame, centers: DataFrame, iterations: int, carry_previous: bool = False
) -> DataFrame:
    """Return ``cluster_no`` and ``center`` after exactly ``iterations`` Lloyd iterations.

    See ``FitSpec`` for the meaning of ``carry_previous``.
    """
    require_integer("iterations", iterations, 0)
    try:
        initial_centers = collect_centers(centers)
    except TooManyCenters:
        for i in range(iterations):
            centers = eager_checkpoint(
                update_centroids(points, centers, carry_previous and i > 0)
            )
        return centers.select("cluster_no", "center")
    if not initial_centers.size or not iterations:
        return initial_centers.to_frame(points.sparkSession)
    specs = specs_by_model(
        [FitSpec(initial_centers.size, iterations, carry_previous=carry_previous)]
    )
    with SparkScan.cached(points) as scan:
        (refined,) = refine_models(
            scan, {ModelKey(): initial_centers.vectors}, specs
        ).values()
    return initial_centers.moved_to(refined).to_frame(points.sparkSession)


def lloyd_on_normalized_points(
    points: DataFrame, centers: DataFrame, iterations: int
) -> DataFrame:
    """Refine centers with each dimension divided by its signed maximum, so no scale dominates.

    Returns one row per ``cluster_no`` and ``dim``, with the ``divisor`` (1 if the maximum is zero
    or null) and the ``coordinate`` in the original units.
    """
    dims = range(get_dimension(centers, "center"))
    maxima = points.selectExpr(*(f"max(vector[{dim}])" for dim in dims)).collect()[0]
    divisors = [f"{maximum or 1.0!r}D" for maximum in maxima]

    def normalize(df: DataFrame, column: str) -> DataFrame:
        scaled_sql = ", ".join(f"{column}[{dim}] / {divisors[dim]}" for dim in dims)
        scaled_df = df.withColumn(column, expr(f"array({scaled_sql})"))
        return declare_dimension(scaled_df, len(dims), column)

    refined = lloyd_refine(
        normalize(points, "vector"), normalize(centers, "center"), iterations
    )
    return refined.selectExpr(
        "*", f"posexplode(array({', '.join(divisors)})) AS (dim, divisor)"
    ).selectExpr("cluster_no", "dim", "divisor", "center[dim] * divisor AS coordinate")


def track_centers_daily(
    points: DataFrame, centers: DataFrame, time_column: str
) -> DataFrame:
    """Track center drift by running one iteration per UTC day from the previous day's centers.

    Returns ``center`` and ``day_weight`` per ``cluster_no`` for each ``day`` that has points. Days
    must be processed in order, so the points are partitioned by day and each partition is read
    once. Neither the centers nor the result need to fit in driver memory.
    """
    initial_centers = materialize_centers(centers)
    if not initial_centers.size:
        return rows_to_df(points.sparkSession, [], _TRACK_SCHEMA)
    dated = points.filter(f"`{time_column}` IS NOT NULL").withColumn(
        "day", utc_day(time_column)
    )
    with new_scratch_folder(points.sparkSession, "points-by-day") as folder:
        track_fn = (
            _track_collected if isinstance(initial_centers, Centers) else _track_paged
        )
        return track_fn(dated, initial_centers, folder)


def _track_collected(dated: DataFrame, given: Centers, folder: HadoopPath) -> DataFrame:
    spark = dated.sparkSession
    dimension = get_dimension(dated)
    writer = pack_blocks(dated, "unix_date(day)").write.options(**_SMALL_ROW_GROUPS)
    writer.partitionBy("group_no").parquet(str(folder))
    staged_df = spark.read.schema(PACKED_SCHEMA).parquet(str(folder))
    days = _list_partition_days(folder)

    def iter_daily_rows() -> Iterator[Iterable[tuple]]:
        cluster_ids, vectors = given
        for day_no in days:
            scan = SparkScan.of_packed(
                staged_df.filter(f"group_no = {day_no}"), dimension
            )
            (stats,) = scan.tallies({ModelKey(day_no): vectors}).values()
            vectors = stats.centroids(vectors)
            yield zip(
                repeat(epoch_day_to_date(day_no)), cluster_ids, vectors, stats.weight
            )

    if len(days) * given.vectors.size <= limits.MAX_BROADCAST_VALUES.of(dated):
        return rows_to_df(spark, chain.from_iterable(iter_daily_rows()), _TRACK_SCHEMA)
    daily_dfs = (rows_to_df(spark, rows, _TRACK_SCHEMA) for rows in iter_daily_rows())
    return materialize_union(spark, daily_dfs, _TRACK_SCHEMA)


def _track_paged(dated: DataFrame, given: CenterTable, folder: HadoopPath) -> DataFrame:
    spark = dated.sparkSession
    points = select_point_columns(dated, "unix_date(day) AS day_no")
    points.write.partitionBy("day_no").parquet(str(folder))
    staged_df = spark.read.schema(points.schema).parquet(str(folder))

    def iter_daily_dfs(
        scratch: ScratchTable, checkpoint: ScratchTable
    ) -> Iterator[DataFrame]:
        centers = given
        for day_no in _list_partition_days(folder):
            assigned = assign_clusters(
                staged_df.filter(f"day_no = {day_no}"), centers, scratch=scratch
            )
            updated_centers = checkpoint.replace(
                cluster_sums(assigned, centers.frame).selectExpr(
                    f"date_from_unix_date({day_no}) AS day",
                    "cluster_no",
                    "centroid AS center",
                    "weight AS day_weight",
                )
            )
            centers = centers.moved_to(updated_centers.select("cluster_no", "center"))
            yield updated_centers

    with ScratchTable() as scratch, ScratchTable() as checkpoint:
        return materialize_union(
            spark, iter_daily_dfs(scratch, checkpoint), _TRACK_SCHEMA
        )


def _list_partition_days(folder: HadoopPath) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in folder.names() if "=" in name)
