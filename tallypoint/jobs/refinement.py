"""Resumable Lloyd iterations that run until convergence."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallypoint.arguments import require_integer
from tallypoint.operators.assignment import assign_clusters
from tallypoint.operators.centers import CenterTable, materialize_centers
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.lloyd import cluster_sums
from tallypoint.operators.points import fingerprint_points, select_point_columns
from tallypoint.operators.scans import ModelKey, SparkScan
from tallypoint.storage.commits import CommitLog
from tallypoint.storage.scratch import ScratchTable, cached
from tallypoint.storage.tables import AppendOnlyTable

_CENTER_SCHEMA = "cluster_no int, center array<double>, centroid array<double>"
_METRIC_EXPRS = {
    "n": "sum(copies)",
    "squared_error": "sum(weight * distance * distance)",
    "distance_sum": "sum(copies * distance)",
    "moved": "sum(if(cluster_no != previous_no, copies, 0))",
}
_HISTORY_SCHEMA = "round_no int, squared_error double, objective double, moved bigint"


class CenterRefinementJob:
    """Refines ``centers`` and checkpoints progress after every iteration.

    Each iteration scans the points once to evaluate the current centers, compare them with the
    previous ones and compute the next, so assignments never need to be persisted or joined.

    Centers too large to broadcast are stored as a table and need one scan per page. When resuming,
    use a broadcast limit that selects the same mode (broadcast or paged) as the original run.
    """

    def __init__(self, centers: DataFrame, store: str):
        self._spark = centers.sparkSession
        self._given = materialize_centers(centers)
        self._is_paged = isinstance(self._given, CenterTable)
        self._log = CommitLog(self._spark, store)
        self._log.require_settings(
            centers=self._given.fingerprint, paged=self._is_paged
        )
        self._table = AppendOnlyTable(self._log, "center_table", _CENTER_SCHEMA)

    def run_until_stable(
        self, points: DataFrame, tolerance: float = 0.001, most_iterations: int = 20
    ) -> None:
        """Iterate until the relative decrease in squared error is at most ``tolerance``.

        Raises ``ValueError`` if the store was built from different points, even if its run is
        complete.
        """
        require_integer("most_iterations", most_iterations, 0)
        fingerprint = fingerprint_points(points)
        if self._history and self._log.state.get("points") != fingerprint:
            raise ValueError(f"{self._log.root} holds the refinement of other points")
        if not self._given.size or self._is_done(tolerance, most_iterations):
            return
        if self._is_paged:
            self._run_by_pages(points, fingerprint, tolerance, most_iterations)
            return
        with SparkScan.cached(points) as scan:
            has_points = True
            while has_points and not self._is_done(tolerance, most_iterations):
                has_points = self._iterate(scan, fingerprint)

    def history(self) -> DataFrame:
        """Return the metrics after each ``round_no``, where round 0 is the initial centers.

        ``squared_error`` is weighted and never increases. ``objective`` is the unweighted mean
        distance and may increase. ``moved`` counts the points whose cluster changed.
        """
        return rows_to_df(self._spark, self._history, _HISTORY_SCHEMA)

    def centers(self) -> DataFrame:
        """Return the centers for the latest round in the history."""
        if self._is_paged:
            return self._stored("center").frame
        vectors = self._log.state.get("centers", self._given.vectors)
        return self._given.moved_to(vectors).to_frame(self._spark)

    @property
    def _history(self) -> list[list]:
        return self._log.state.get("history", [])

    def _is_done(self, tolerance: float, most_iterations: int) -> bool:
        errors = [squared_error for _, squared_error, _, _ in self._history]
        has_converged = (
            len(errors) > 1 and errors[-2] - errors[-1] <= tolerance * errors[-2]
        )
        return has_converged or len(errors) > most_iterations

    def _iterate(self, scan: SparkScan, fingerprint: list[int]) -> bool:
        """Evaluate and commit the next centers. Return False if there are no points."""
        state, history = self._log.state, self._history
        centers = np.array(state["next_centers"]) if history else self._given.vectors
        previous_centers = np.array(state["centers"]) if history else None
        (stats,) = scan.tallies({ModelKey(): centers}, previous_centers).values()
        if stats.objective is None:
            return False
        moved = int(stats.moved.sum()) if history else None
        row = [len(history), float(stats.squared_error.sum()), stats.objective, moved]
        self._log.commit(
            history=[*history, row],
            centers=centers.tolist(),
            next_centers=stats.centroids(centers).tolist(),
            points=fingerprint,
        )
        return True

    def _stored(self, column: str) -> CenterTable:
        """Return each cluster's latest ``center`` or ``centroid``, or else its initial center."""
        if self._table.is_new:
            return self._given
        latest_df = self._table.read().selectExpr("cluster_no", f"{column} AS center")
        return self._given.moved_to(latest_df)

    def _run_by_pages(
        self,
        points: DataFrame,
        fingerprint: list[int],
        tolerance: float,
        most_iterations: int,
    ) -> None:
        """Run paged iterations, tracking each point's previous cluster (recomputed on resume)."""
        with ScratchTable() as scratch:
            assigned_df = select_point_columns(points, "int(NULL) AS cluster_no")
            if self._history:
                assigned_df = assign_clusters(
                    assigned_df, self._stored("center"), scratch=scratch
                )
            while not self._is_done(tolerance, most_iterations):
                centers, history = self._stored("centroid"), self._history
                assigned_df = assigned_df.withColumn("previous_no", col("cluster_no"))
                assigned_df = assign_clusters(assigned_df, centers, scratch=scratch)
                with cached(
                    cluster_sums(assigned_df, centers.frame, **_METRIC_EXPRS)
                ) as sums_df:
                    n, error, distance_sum, moved = sums_df.agg(
                        *map(F.sum, _METRIC_EXPRS)
                    ).first()
                    if not n:
                        return
                    row = [
                        len(history),
                        error,
                        distance_sum / n,
                        moved if history else None,
                    ]
                    change = self._table.replace(sums_df)
                self._log.commit(change, history=[*history, row], points=fingerprint)
