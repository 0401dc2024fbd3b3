"""Refresh stored cluster centers while keeping cluster numbers stable."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallypoint.kernels.nearest import distances
from tallypoint.kernels.pairing import min_cost_matching
from tallypoint.kernels.tally import ClusterStats
from tallypoint.operators.assignment import assign_to_two_center_sets
from tallypoint.operators.centers import Centers, TooManyCenters, paginate_centers
from tallypoint.operators.fitting import FitSpec, refine_best_seedings
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.points import select_point_columns
from tallypoint.operators.scans import ModelKey, SparkScan
from tallypoint.storage.commits import CommitLog
from tallypoint.storage.scratch import ScratchTable
from tallypoint.storage.tables import AppendOnlyTable

_REASSIGNMENT_SCHEMA = "point_id bigint, old_cluster_no int, new_cluster_no int"
_REPORT_SCHEMA = (
    "cluster_no int, center array<double>, shift double, old_n bigint, new_n bigint, kept bigint, "
    "old_objective double, new_objective double, published boolean"
)


class CenterStore:
    """Store for the current centers and the points reassigned when they were last replaced.

    Both are updated in one atomic commit, so an interruption never leaves a partial update.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._log = CommitLog(spark, store)
        self._centers = AppendOnlyTable(
            self._log, "centers", "cluster_no int, center array<double>"
        )
        self._moves = AppendOnlyTable(self._log, "moves", _REASSIGNMENT_SCHEMA)

    def start_from(self, centers: DataFrame) -> None:
        """Initialize the store with ``centers``, unless it is already initialized."""
        if self._centers.is_new:
            self._log.commit(self._centers.replace(centers))

    def current(self) -> DataFrame:
        return self._centers.read()

    def moves(self) -> DataFrame:
        """Return the reassignments: ``point_id``, ``old_cluster_no`` and ``new_cluster_no``."""
        return self._moves.read()

    def refresh(
        self, points: DataFrame, iterations: int = 5, seed: int = 0, seedings: int = 5
    ) -> DataFrame:
        """Refit the same number of centers and publish them if the mean distance is strictly lower.

        New centers inherit the old cluster numbers through a matching of minimum total distance.
        Returns one row per ``cluster_no``: the new ``center``, its ``shift``, the point counts
        before, after and in common (``old_n``, ``new_n``, ``kept``), both objectives and whether
        the set was ``published``. With no points or no centers, returns no rows and writes nothing.

        As in any fit, the centers are held on the driver. Tasks process large sets page by page.
        """
        spark = points.sparkSession
        pages = list(paginate_centers(self.current()))
        if not pages:
            return rows_to_df(spark, [], _REPORT_SCHEMA)
        old = Centers(*map(np.concatenate, zip(*pages)))
        with SparkScan.cached(points) as scan, ScratchTable() as scratch:
            fits = refine_best_seedings(
                scan, [FitSpec(old.size, iterations, seed)], seedings
            )
            if not fits:
                return rows_to_df(spark, [], _REPORT_SCHEMA)
            fitted = np.resize(fits[0].centers, old.vectors.shape)
            new = old.moved_to(fitted[min_cost_matching(old.vectors, fitted)])
            models, reassigned = {
                ModelKey(run=0): old.vectors,
                ModelKey(run=1): new.vectors,
            }, None
            try:
                old_stats, new_stats = scan.tallies(
                    models, previous=old.vectors
                ).values()
            except TooManyCenters:
                old_stats, new_stats = scan.tallies(models).values()
                reassigned = scratch.replace(_moves(points, old, new))
                new_stats = _with_moved_counts(new_stats, new, reassigned)
            if published := new_stats.objective < old_stats.objective:
                centers_update = self._centers.replace(
                    new.to_frame(spark).coalesce(len(pages))
                )
                reassigned = (
                    _moves(points, old, new) if reassigned is None else reassigned
                )
                self._log.commit(centers_update, self._moves.replace(reassigned))
        shifts = distances(new.vectors, old.vectors)
        cluster_rows = zip(
            *new, shifts, old_stats.n, new_stats.n, new_stats.n - new_stats.moved
        )
        rows = [
            (*row, old_stats.objective, new_stats.objective, published)
            for row in cluster_rows
        ]
        return rows_to_df(spark, rows, _REPORT_SCHEMA)


def _moves(points: DataFrame, old: Centers, new: Centers) -> DataFrame:
    spark = points.sparkSession
    return (
        assign_to_two_center_sets(
            select_point_columns(points), old.to_frame(spark), new.to_frame(spark)
        )
        .selectExpr("point_id", "copies", "first.cluster_no", "second.cluster_no")
        .toDF("point_id", "copies", "old_cluster_no", "new_cluster_no")
        .filter("old_cluster_no != new_cluster_no")
    )


def _with_moved_counts(
    stats: ClusterStats, centers: Centers, reassigned: DataFrame
) -> ClusterStats:
    """Return ``stats`` with ``moved`` set to the number of points reassigned to each center."""
    cluster_nos, counts = (
        reassigned.groupBy("new_cluster_no").sum("copies").toArrow().columns
    )
    moved = np.zeros_like(stats.moved)
    moved[np.searchsorted(centers.numbers, cluster_nos.to_numpy())] = counts.to_numpy()
    return stats._replace(moved=moved)
