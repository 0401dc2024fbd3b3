"""Capacity-constrained assignment of points to fixed centers.

Over-capacity clusters are closed one at a time, highest penalty first. Each retains the points with
the highest reassignment cost, up to its capacity, and the rest move to their nearest open center.
The cost includes the other centers' penalties, which account for the points that a reassigned point
would displace. Exact penalties would minimize the total distance. Here they are estimated from a
sample, so the total distance is near-optimal while the capacity is enforced exactly.

Points are never shuffled or collected: closing a cluster needs one cutoff, found in a few passes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tallypoint import limits
from tallypoint.arguments import require_integer
from tallypoint.functions.evaluation import apply_arrow_udf
from tallypoint.kernels.allocation import (
    AllocationRule,
    CapacityCutoff,
    compute_capacity_penalties,
)
from tallypoint.kernels.block import to_batch, to_finite_matrix
from tallypoint.kernels.nearest import distances
from tallypoint.operators.centers import Centers, collect_centers
from tallypoint.operators.order_statistics import row_at_rank
from tallypoint.operators.points import sample_points
from tallypoint.storage.scratch import cached

_ASSIGNMENT_FIELDS = "cluster_no: int, distance: double, nearest_cluster_no: int"
_PRICING_SAMPLE_SIZE = 20_000


def assign_balanced(
    points: DataFrame,
    centers: DataFrame,
    capacity: int | None = None,
    slack_percent: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Assign points to clusters of at most ``capacity`` rows.

    Adds ``cluster_no``, ``distance``, ``nearest_cluster_no`` and ``capacity``. The capacity defaults
    to the mean cluster size plus ``slack_percent``, rounded up. Raises ``ValueError`` if it is too
    small to fit all rows. A point is assigned to a center only if all nearer centers are full.
    Weights are ignored, and identical vectors may end up in different clusters. The result is empty
    if there are no centers.
    """
    require_integer("slack_percent", slack_percent, 0)
    if capacity is not None:
        require_integer("capacity", capacity, 1)
    local_centers = collect_centers(centers)
    allocation = AllocationRule(local_centers.vectors, np.zeros(local_centers.size))
    points = points.filter(lit(local_centers.size > 0))
    with cached(points.select("point_id", "vector")) as cached_points:
        if num_points := cached_points.count():
            capacity = capacity or -(
                -(100 + slack_percent) * num_points // (100 * local_centers.size)
            )
            if capacity * local_centers.size < num_points:
                raise ValueError(
                    f"{local_centers.size} clusters of {capacity} cannot hold {num_points} points"
                )
            allocation = _allocate(
                cached_points, num_points, local_centers, capacity, seed
            )

    def assign_batch(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        assigned_idx, nearest_idx = allocation.positions(ids, vectors)
        return {
            "cluster_no": local_centers.numbers[assigned_idx],
            "distance": distances(vectors, local_centers.vectors[assigned_idx]),
            "nearest_cluster_no": local_centers.numbers[nearest_idx],
        }

    return _with_fields(points, assign_batch, _ASSIGNMENT_FIELDS).withColumn(
        "capacity", lit(capacity).cast("long")
    )


def _allocate(
    points: DataFrame, num_points: int, centers: Centers, capacity: int, seed: int
) -> AllocationRule:
    max_sample_size = limits.MAX_BROADCAST_VALUES.of(points) // max(
        centers.size, centers.dimension
    )
    sample_df = sample_points(
        points, min(_PRICING_SAMPLE_SIZE, max(max_sample_size, 1)), num_points, seed
    )
    sample = to_finite_matrix(sample_df.toArrow()["vector"])
    distance_matrix = np.column_stack(
        [distances(sample, center) for center in centers.vectors]
    )
    allocation = AllocationRule(
        centers.vectors,
        compute_capacity_penalties(distance_matrix, capacity / num_points),
    )
    while over_capacity := _find_over_capacity_clusters(points, allocation, capacity):
        center_idx = max(sorted(over_capacity), key=allocation.prices.__getitem__)
        cutoff_row = row_at_rank(
            _claims(points, allocation, center_idx), capacity, over_capacity[center_idx]
        )
        allocation = allocation.closed(CapacityCutoff(center_idx, *cutoff_row))
    return allocation


def _find_over_capacity_clusters(
    points: DataFrame, allocation: AllocationRule, capacity: int
) -> dict[int, int]:
    def compute_positions(
        ids: np.ndarray, vectors: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {"position": allocation.positions(ids, vectors)[0]}

    cluster_sizes = (
        _with_fields(points, compute_positions, "position: bigint")
        .groupBy("position")
        .count()
    )
    return dict(cluster_sizes.filter(col("count") > capacity).collect())


def _claims(
    points: DataFrame, allocation: AllocationRule, center_idx: int
) -> DataFrame:
    """Return the retention sort key ``claim, point_id`` of each point assigned to an open center."""

    def compute_claims(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        is_assigned = allocation.positions(ids, vectors)[0] == center_idx
        claim = np.zeros(len(ids))
        claim[is_assigned], _ = allocation.claims(vectors[is_assigned], center_idx)
        return {"is_there": is_assigned, "claim": claim}

    claims = _with_fields(points, compute_claims, "is_there: boolean, claim: double")
    return claims.filter("is_there").select("claim", "point_id")


def _with_fields(
    points: DataFrame, compute_fields: Callable[..., dict], fields: str
) -> DataFrame:
    """Add ``fields`` as columns by applying ``compute_fields`` to each batch's ids and vectors."""

    def process_batch(batch: pa.StructArray) -> pa.Array:
        ids, vectors = batch.flatten()
        return to_batch(
            **compute_fields(ids.to_numpy(), to_finite_matrix(vectors))
        ).to_struct_array()

    struct_df = points.withColumn("found", struct("point_id", "vector"))
    struct_df = struct_df.withColumn(
        "found", apply_arrow_udf(process_batch, "found", f"struct<{fields}>")
    )
    field_names = struct_df.schema["found"].dataType.names
    return struct_df.withColumns(
        {name: col("found")[name] for name in field_names}
    ).drop("found")
