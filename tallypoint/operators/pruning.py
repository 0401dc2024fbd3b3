"""Greedy center pruning: repeatedly remove the center with the lowest removal cost.

Each pass aggregates the points by their top few nearest centers. The aggregates give a center's
exact removal cost while the next-nearest center of its points is known, and a lower bound after
that. Pruning continues without another pass as long as the lowest cost is exact.

While there are too many centers to broadcast, each point's nearest centers are stored in a table
instead, and only the lowest-cost centers are collected. A removal never lowers another center's
cost and only affects its neighbours, so centers are removed in cost order, stopping at the first
neighbour of a removed center.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import isqrt, perm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit, size

from tallypoint import limits
from tallypoint.arguments import require_integer
from tallypoint.functions.evaluation import map_in_bursts
from tallypoint.functions.vectors import vector_sum
from tallypoint.kernels.block import PointBlock, to_batch, to_matrix
from tallypoint.kernels.nearest import CenterSearch
from tallypoint.operators.assignment import rank_centers
from tallypoint.operators.centers import (
    Centers,
    CenterTable,
    collect_centers,
    materialize_centers,
)
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.points import select_point_columns
from tallypoint.operators.scans import Batches, Blocks, SparkScan
from tallypoint.storage.scratch import ScratchTable, materialize_union

_STEP_SCHEMA = (
    "step int, removed_cluster_no int, moved bigint, centers_left int, objective double"
)

# Nearest centers stored per point. A point is re-ranked only when fewer than two of them remain.
_STORED_CHOICES = 8


def prune_centers(
    points: DataFrame, centers: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Prune to ``k`` centers; return the steps and the remaining centers, without renumbering.

    Each ``step`` after 0 has the ``removed_cluster_no``, whose removal increases the total distance
    least (ties go to the highest number), and the number of points ``moved``. Every step has
    ``centers_left`` and the ``objective``. With no points, there are no steps and all centers remain.
    """
    require_integer("k", k, 1)
    initial_centers = materialize_centers(centers)
    if isinstance(initial_centers, Centers):
        return _prune_collected(points, initial_centers, k)
    paged_target = max(
        k, limits.MAX_BROADCAST_VALUES.of(points) // initial_centers.dimension
    )
    steps = materialize_union(
        points.sparkSession,
        _prune_paged(points, initial_centers, paged_target),
        _STEP_SCHEMA,
    )
    removed = steps.selectExpr("removed_cluster_no AS cluster_no")
    remaining = initial_centers.frame.join(removed, "cluster_no", "left_anti")
    last_step = initial_centers.size - paged_target
    if paged_target == k or steps.isEmpty():
        return steps, remaining
    later_steps, remaining = _prune_collected(points, collect_centers(remaining), k)
    # The objective is recomputed from here on; clamp it so rounding error cannot make it decrease.
    objective = greatest("objective", lit(steps.agg(F.max("objective")).first()[0]))
    adjusted_columns = {"step": col("step") + last_step, "objective": objective}
    return (
        steps.unionByName(later_steps.filter("step > 0").withColumns(adjusted_columns)),
        remaining,
    )


def _prune_paged(
    points: DataFrame, centers: CenterTable, k: int
) -> Iterator[DataFrame]:
    """Yield the pruning steps down to ``k`` centers, one batch per pass over the points."""
    spark = points.sparkSession
    initial_size = centers.size
    max_candidates = max(isqrt(limits.MAX_BROADCAST_VALUES.of(points) // 2), 1)
    with ScratchTable() as point_table, ScratchTable() as center_table:
        ranked = rank_centers(
            select_point_columns(points), centers, _STORED_CHOICES, point_table
        )
        n, total_distance = ranked.selectExpr(
            "sum(copies)", "sum(copies * best[0].distance)"
        ).first()
        if not n:
            return
        yield rows_to_df(
            spark, [(0, None, None, initial_size, total_distance / n)], _STEP_SCHEMA
        )
        while centers.size > k:
            steps, removed, num_remaining = [], [], centers.size
            for cluster_no, moved, cost in _select_independent_removals(
                ranked, centers, min(max_candidates, num_remaining - k)
            ):
                total_distance, num_remaining = total_distance + cost, num_remaining - 1
                steps.append(
                    (
                        initial_size - num_remaining,
                        cluster_no,
                        moved,
                        num_remaining,
                        total_distance / n,
                    )
                )
                removed.append(cluster_no)
            yield rows_to_df(spark, steps, _STEP_SCHEMA).coalesce(1)
            if num_remaining == k:
                return
            remaining_df = center_table.replace(
                centers.frame.filter(~col("cluster_no").isin(removed))
            )
            centers = CenterTable(remaining_df, num_remaining, centers.dimension)
            ranked = _rerank_centers(ranked, centers, removed, point_table)


def _select_independent_removals(
    ranked: DataFrame, centers: CenterTable, max_removals: int
) -> list[Row]:
    """Return the next removals (at least one) as rows of ``cluster_no``, point count and cost."""
    nearest = expr("best[0].cluster_no AS cluster_no")
    second_nearest = expr("best[1].cluster_no AS heir")
    cost = expr("sum(copies * (best[1].distance - best[0].distance)) AS cost")
    with ScratchTable() as scratch:
        edges = scratch.replace(
            ranked.groupBy(nearest, second_nearest).agg(expr("sum(copies) AS n"), cost)
        )
        totals = edges.groupBy("cluster_no").agg(
            expr("sum(n) AS n"), expr("sum(cost) AS cost")
        )
        costs = (
            centers.frame.select("cluster_no")
            .join(totals, "cluster_no", "left")
            .fillna(0)
        )
        candidates = costs.orderBy("cost", desc("cluster_no")).take(max_removals)
        cluster_nos = [row["cluster_no"] for row in candidates]
        neighbours = defaultdict(set)
        candidate_edges = edges.filter(
            col("cluster_no").isin(cluster_nos) & col("heir").isin(cluster_nos)
        )
        for src, dst in candidate_edges.select("cluster_no", "heir").collect():
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    conflict_indices = (
        index
        for index, cluster_no in enumerate(cluster_nos)
        if neighbours[cluster_no] & set(cluster_nos[:index])
    )
    return candidates[: next(conflict_indices, None)]


def _rerank_centers(
    ranked: DataFrame, centers: CenterTable, removed: list[int], table: ScratchTable
) -> DataFrame:
    """Drop the ``removed`` centers from every ranking; re-rank points left with fewer than two."""
    remaining_matches = F.filter(
        "best", lambda match: ~match["cluster_no"].isin(removed)
    )
    ranked = ranked.withColumn("best", remaining_matches)
    needs_rerank = size("best") < 2
    with ScratchTable() as scratch:
        if not ranked.filter(needs_rerank).isEmpty():
            reranked = rank_centers(
                ranked.filter(needs_rerank), centers, _STORED_CHOICES, scratch
            )
            ranked = ranked.filter(~needs_rerank).unionByName(reranked)
        return table.replace(ranked)


def _prune_collected(
    points: DataFrame, remaining: Centers, k: int
) -> tuple[DataFrame, DataFrame]:
    spark = points.sparkSession
    limit = limits.MAX_BROADCAST_VALUES.of(points)
    steps = []
    with SparkScan.cached(points) as scan:
        while remaining.size > (k if steps else 0):
            rankings, counts, distance_deltas = _aggregate_by_nearest_centers(
                scan, remaining, limit
            )
            if not len(counts):
                break
            steps = steps or [
                (
                    0,
                    None,
                    None,
                    remaining.size,
                    distance_deltas[:, 0].sum() / counts.sum(),
                )
            ]
            is_active = np.ones(remaining.size, bool)
            for position, moved, cost in _generate_removals(
                rankings, counts, distance_deltas, is_active, k
            ):
                removed, objective = (
                    remaining.numbers[position],
                    steps[-1][-1] + cost / counts.sum(),
                )
                steps.append((len(steps), removed, moved, is_active.sum(), objective))
            remaining = Centers(
                remaining.numbers[is_active], remaining.vectors[is_active]
            )
    return rows_to_df(spark, steps, _STEP_SCHEMA), remaining.to_frame(spark)


def _aggregate_by_nearest_centers(
    scan: SparkScan, centers: Centers, limit: int
) -> tuple[np.ndarray, ...]:
    """Return each nearest-center ranking, its point count and its summed distance delta per rank.

    Rankings are as long as ``limit`` allows, assuming every permutation occurs. The distance
    deltas cover one additional rank.
    """
    lengths = range(1, min(centers.size, 8))
    ranking_length = max(
        (m for m in lengths if perm(centers.size, m) * (2 * m + 2) <= limit), default=1
    )
    num_ranks = min(ranking_length + 1, centers.size)
    search = CenterSearch(centers.vectors, num_ranks)

    def rank_block(block: PointBlock) -> pa.RecordBatch:
        position, distance = search.ranked(block.vector)
        distance_deltas = np.diff(distance, axis=0, prepend=0) * block.copies
        return to_batch(
            choices=position[:ranking_length].T,
            n=block.copies,
            increases=distance_deltas.T,
        )

    def rank_partition(blocks: Blocks) -> Batches:
        return map_in_bursts(rank_block, (block for _, block in blocks))

    totals = scan.collect(
        scan.map(
            rank_partition, "choices array<bigint>, n bigint, increases array<double>"
        )
        .groupBy("choices")
        .agg(expr("sum(n) AS n"), vector_sum("increases", num_ranks).alias("increases"))
    )
    return (
        to_matrix(totals["choices"]),
        totals["n"].to_numpy(),
        to_matrix(totals["increases"]),
    )


def _generate_removals(
    rankings: np.ndarray,
    counts: np.ndarray,
    distance_deltas: np.ndarray,
    is_active: np.ndarray,
    k: int,
) -> Iterator[tuple[int, int, float]]:
    """Yield position, point count and cost per exact removal, updating ``is_active`` in place."""
    row_indices = np.arange(len(rankings))
    ranking_length = rankings.shape[1]
    extra_distance = np.cumsum(
        distance_deltas * (np.arange(distance_deltas.shape[1]) > 0), axis=1
    )
    while is_active.sum() > k:
        cumulative_active = np.cumsum(is_active[rankings], axis=1)
        first_rank, second_rank = (
            (cumulative_active < rank).sum(axis=1) for rank in (1, 2)
        )
        if (first_rank == ranking_length).any():
            return
        nearest = rankings[row_indices, first_rank]
        costs = np.bincount(
            nearest,
            extra_distance[row_indices, second_rank]
            - extra_distance[row_indices, first_rank],
            len(is_active),
        )
        cheapest = np.flatnonzero(is_active)[::-1][costs[is_active][::-1].argmin()]
        # The center at the additional rank is not recorded, so it may already have been removed.
        if (
            not is_active.all()
            and (second_rank[nearest == cheapest] == ranking_length).any()
        ):
            return
        is_active[cheapest] = False
        yield cheapest, counts[nearest == cheapest].sum(), costs[cheapest]
