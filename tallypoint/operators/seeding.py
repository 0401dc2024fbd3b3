"""Center seeding: sample points in proportion to their mass (weight times unsquared distance)."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, expr, least, lit, try_divide

from tallypoint.arguments import require_integer
from tallypoint.functions.draws import uniform
from tallypoint.kernels.block import to_batch
from tallypoint.kernels.nearest import capped_distances, distances
from tallypoint.kernels.race import DistanceFunction, SeedingState
from tallypoint.operators.assignment import assign_clusters
from tallypoint.operators.centers import (
    Centers,
    MaterializedCenters,
    materialize_centers,
)
from tallypoint.operators.fitting import (
    FitSpec,
    fit_best_of_restarts,
    fits_to_df,
    run_seeding_races,
)
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.points import (
    declare_dimension,
    get_dimension,
    select_point_columns,
)
from tallypoint.operators.scans import Batches, Blocks, ModelKey, SparkScan
from tallypoint.storage.scratch import ScratchTable, eager_checkpoint

_SEED_SCHEMA = (
    "cluster_no int, point_id bigint, center array<double>, distance double, "
    "probability double, total_points bigint"
)


class SeedPoint(NamedTuple):
    """An output row of ``seed_centers``, before its ``cluster_no`` is assigned."""

    point_id: int
    center: np.ndarray
    distance: float | None
    probability: float
    total_points: int


def seed_centers(
    points: DataFrame, k: int, seed: int = 0, existing: DataFrame | None = None
) -> DataFrame:
    """Sample ``k`` seed points sequentially: the first uniformly, the rest in proportion to mass.

    Returns one row per seed point: ``cluster_no``, ``point_id``, ``center``, the ``distance`` to the
    nearest earlier center, its selection ``probability``, and ``total_points``. Sampling stops
    early when the total mass is zero. ``existing`` centers count as already selected, and numbering
    continues after them; as with any centers argument, an empty set returns no rows.
    """
    require_integer("k", k, 1)
    empty_centers = Centers.numbered([], get_dimension(points))
    initial_centers = (
        empty_centers if existing is None else materialize_centers(existing)
    )
    if existing is not None and not initial_centers.size:
        return rows_to_df(points.sparkSession, [], _SEED_SCHEMA)
    if isinstance(initial_centers, Centers):
        max_cluster_no = max(initial_centers.numbers.tolist(), default=-1)
    else:
        (max_cluster_no,) = initial_centers.frame.agg(F.max("cluster_no")).first()
    seed_points = enumerate(
        draw_seed_points(points, k, seed, initial_centers), start=max_cluster_no + 1
    )
    return rows_to_df(
        points.sparkSession,
        ((cluster_no, *point) for cluster_no, point in seed_points),
        _SEED_SCHEMA,
    )


def draw_seed_points(
    points: DataFrame, k: int, seed: int, initial_centers: MaterializedCenters
) -> list[SeedPoint]:
    """Sample up to ``k`` seed points in addition to ``initial_centers``.

    Only each point's distance to the nearest initial center matters. If there are too many to
    broadcast, that distance is computed once and appended to the point's vector, and one center
    serves as a placeholder for all of them.
    """
    if isinstance(initial_centers, Centers):
        return _run_seeding_race(points, k, seed, initial_centers.vectors, distances)
    placeholder_center = np.array([[*initial_centers.frame.first()["center"], 0.0]])
    augmented_vector = array_append(
        "vector", least("distance", lit(sys.float_info.max))
    )
    with ScratchTable() as scratch:
        assigned = assign_clusters(
            select_point_columns(points), initial_centers, scratch=scratch
        )
        augmented_df = declare_dimension(
            assigned.withColumn("vector", augmented_vector),
            initial_centers.dimension + 1,
        )
        seed_points = _run_seeding_race(
            augmented_df, k, seed, placeholder_center, capped_distances
        )
    return [point._replace(center=point.center[:-1]) for point in seed_points]


def _run_seeding_race(
    points: DataFrame,
    k: int,
    seed: int,
    initial_centers: np.ndarray,
    distance_fn: DistanceFunction,
) -> list[SeedPoint]:
    state = SeedingState(len(initial_centers) + k, seed, initial_centers, distance_fn)
    seed_points = []
    with SparkScan.cached(points) as scan:
        run_seeding_races(scan, {ModelKey(): state})
        centers = np.array(state.vectors)
        totals = (
            _total_mass_per_step(scan, centers, distance_fn) if state.point_ids else []
        )
    for step, (point_id, weight) in enumerate(
        zip(state.point_ids, state.weights), start=len(initial_centers)
    ):
        distance = distance_fn(centers[step], centers[:step]).min() if step else None
        probability = (weight * distance if step else 1) / totals[step]
        seed_points.append(
            SeedPoint(point_id, centers[step], distance, probability, int(totals[0]))
        )
    return seed_points


def _total_mass_per_step(
    scan: SparkScan, centers: np.ndarray, distance_fn: DistanceFunction
) -> list[float]:
    """Compute the total mass of every seeding step in one pass; at step 0, each point has mass 1."""

    def sum_partition_masses(blocks: Blocks) -> Batches:
        masses = np.zeros(len(centers))
        for _, block in blocks:
            masses[0] += block.copies.sum()
            min_distance = np.inf
            for step, center in enumerate(centers[:-1], start=1):
                min_distance = np.minimum(
                    min_distance, distance_fn(block.vector, center)
                )
                masses[step] += block.weight @ min_distance
        yield to_batch(turn=np.arange(len(centers)), mass=masses)

    partials = scan.map(sum_partition_masses, "turn bigint, mass double")
    totals = scan.collect(partials.groupBy("turn").agg(expr("sum(mass) AS mass")))
    return totals.sort_by("turn")["mass"].to_pylist()


def seed_many_centers(
    points: DataFrame, k: int, seed: int = 0, attempts: int = 2
) -> DataFrame:
    """Return the best of ``attempts`` runs of ``seed_centers``, in three passes even for large ``k``.

    One row per center: ``cluster_no``, ``point_id``, ``center``, ``total_points`` and ``objective``.
    """
    spec = FitSpec(k, 0, seed)
    with SparkScan.cached(points) as scan:
        fits = fit_best_of_restarts(scan, [spec], attempts)
    return fits_to_df(points.sparkSession, fits).selectExpr(
        "cluster_no",
        "start_point_id AS point_id",
        "center",
        "total_points",
        "objective",
    )


def seeding_probabilities(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return each ``point_id`` with its ``distance`` and ``probability`` of being the next center.

    All probabilities are null if the total mass is zero.
    """
    masses = eager_checkpoint(_compute_sampling_masses(points, centers).drop("weight"))
    total_mass = masses.agg(F.sum("mass")).scalar()
    return masses.select(
        "point_id", "distance", try_divide("mass", total_mass).alias("probability")
    )


def distance_weighted_sample(
    points: DataFrame, centers: DataFrame, size: int, seed: int = 0
) -> DataFrame:
    """Sample each point independently with ``probability = min(1, size * mass / total mass)``.

    Returns one row per sampled point: ``point_id``, ``distance``, ``probability`` and the unbiased
    ``sample_weight``. The points are read once: a task's running mass never exceeds the total, so
    a point rejected against the running mass would also be rejected against the total.
    """
    require_integer("size", size, 1)

    def prefilter_partition(batches: Batches) -> Batches:
        running_mass = 0.0
        for batch in batches:
            mass = batch["mass"].to_numpy()
            running_mass += mass.sum()
            is_candidate = batch["draw"].to_numpy() * running_mass < size * mass
            yield batch.filter(is_candidate)
            # Preserve the total by emitting the rejected points' mass in an otherwise null row.
            yield pa.RecordBatch.from_pylist(
                [{"mass": mass[~is_candidate].sum()}], batch.schema
            )

    draws_df = _compute_sampling_masses(points, centers).withColumn(
        "draw", uniform(seed, "point_id")
    )
    schema = "point_id bigint, weight bigint, distance double, mass double, draw double"
    candidates = eager_checkpoint(draws_df.mapInArrow(prefilter_partition, schema))
    return (
        candidates.withColumn("total", candidates.agg(F.sum("mass")).scalar())
        .filter(f"draw * total < {size} * mass")
        .withColumn("probability", expr(f"least(1D, {size} * mass / total)"))
        .selectExpr(
            "point_id",
            "distance",
            "probability",
            "weight / probability AS sample_weight",
        )
    )


def _compute_sampling_masses(points: DataFrame, centers: DataFrame) -> DataFrame:
    assigned = assign_clusters(select_point_columns(points), centers)
    return assigned.selectExpr(
        "point_id", "weight", "distance", "weight * distance AS mass"
    )
