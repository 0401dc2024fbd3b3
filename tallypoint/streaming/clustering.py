"""Streaming clustering with bounded state."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tallypoint.arguments import require_fraction
from tallypoint.kernels.race import SeedingState, derive_seed
from tallypoint.kernels.tally import ClusterStats
from tallypoint.operators.assignment import assign_clusters
from tallypoint.operators.centers import Centers, CenterTable, materialize_centers
from tallypoint.operators.fitting import (
    FitSpec,
    fit_best_of_restarts,
    fits_to_df,
    run_seeding_races,
)
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.lloyd import cluster_sums
from tallypoint.operators.points import (
    declare_dimension,
    select_point_columns,
    filter_valid_vectors,
    filter_valid_weights,
)
from tallypoint.operators.scans import ModelKey, SparkScan, scan_summary
from tallypoint.operators.seeding import draw_seed_points
from tallypoint.operators.summaries import summarize_points
from tallypoint.storage.commits import StateChange
from tallypoint.storage.scratch import ScratchTable
from tallypoint.storage.tables import AppendOnlyTable
from tallypoint.streaming.base import FoldingJob

_CENTER_STATE_SCHEMA = "cluster_no int, center array<double>, remembered double"


class CoresetStream(FoldingJob):
    """Maintain a coreset of at most ``most_rows`` weighted vectors for all points seen so far.

    Each micro-batch is unioned with the stored coreset and summarised again. Every input point
    has weight 1.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        dimension: int,
        most_rows: int = 256,
        seed: int = 0,
    ):
        super().__init__(spark, store)
        self._dimension = dimension
        self._most_rows = most_rows
        self._seed = seed
        self._log.require_settings(dimension=dimension, most_rows=most_rows)
        schema = "point_id bigint, copies bigint, weight bigint, vector array<double>"
        self._table = AppendOnlyTable(self._log, "summary", schema)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_point_columns(
            filter_valid_vectors(
                stream_df.select("point_id", "vector"), self._dimension
            )
        )

    def _fold(self, batch_df: DataFrame, batch_no: int) -> StateChange:
        points = declare_dimension(batch_df.unionByName(self.read()), self._dimension)
        seed = derive_seed(self._seed, batch_no)
        return self._table.replace(summarize_points(points, self._most_rows, seed))

    def read(self) -> DataFrame:
        """Return the coreset as a DataFrame of points."""
        return declare_dimension(self._table.read(), self._dimension)

    def fit(self, k: int, iterations: int = 10, restarts: int = 5) -> DataFrame:
        """Fit on the coreset and return ``cluster_no``, ``center``, ``weight``, ``total_points``."""
        spec = FitSpec(k, iterations, self._seed)
        max_rows = self._most_rows
        with scan_summary(
            self.read(), max_rows, restarts * spec.most_distances(max_rows)
        ) as scan:
            fits = fit_best_of_restarts(scan, [spec], restarts)
        centers = fits_to_df(self._spark, fits)
        return centers.select("cluster_no", "center", "weight", "total_points")


class AdaptiveKMeansStream(FoldingJob):
    """Label each micro-batch of ``weighted_points`` with the current centers, then update them.

    A center is the weighted mean of its assigned points, with earlier weights multiplied by
    ``decay`` on each batch. A cluster whose weight falls below ``dying_share`` of the average is
    reseeded with a point from the batch, sampled by weight and distance from the remaining centers.

    If the centers exceed the broadcast limit, they are stored in a table that commits with the
    labels, and only the reseeded ones pass through the driver. When resuming a store, use a limit
    that selects the same mode (broadcast or paged) as before.
    """

    def __init__(
        self,
        centers: DataFrame,
        store: str,
        decay: float = 0.5,
        dying_share: float = 0.01,
        seed: int = 0,
    ):
        require_fraction("decay", decay)
        require_fraction("dying_share", dying_share)
        super().__init__(centers.sparkSession, store)
        self._decay = decay
        self._dying_share = dying_share
        self._seed = seed
        self._given = materialize_centers(centers)
        self._is_paged = isinstance(self._given, CenterTable)
        self._log.require_settings(
            centers=self._given.fingerprint, paged=self._is_paged
        )
        self._memory = AppendOnlyTable(self._log, "center_table", _CENTER_STATE_SCHEMA)
        schema = "point_id bigint, batch_no bigint, cluster_no int, distance double"
        self._table = AppendOnlyTable(self._log, "labels", schema)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_point_columns(
            filter_valid_weights(filter_valid_vectors(stream_df, self._given.dimension))
        )

    def _fold(self, batch_df: DataFrame, batch_no: int) -> StateChange:
        if self._is_paged:
            return self._fold_by_pages(
                declare_dimension(batch_df, self._given.dimension), batch_no
            )
        centers = self._current_centers()
        with SparkScan.cached(declare_dimension(batch_df, centers.dimension)) as scan:
            labels = scan.labels(centers).withColumn(
                "batch_no", lit(batch_no).cast("bigint")
            )
            change = self._table.add(labels)
            if not centers.size:
                return change
            (stats,) = scan.tallies({ModelKey(): centers.vectors}).values()
            vectors, weights = self._blended(centers.vectors, stats)
            self._reseed_dying(
                scan, vectors, weights, derive_seed(self._seed, batch_no)
            )
        return change.with_state(centers=vectors.tolist(), weights=weights.tolist())

    def _blended(
        self, vectors: np.ndarray, stats: ClusterStats
    ) -> tuple[np.ndarray, np.ndarray]:
        decayed_weights = self._decay * np.array(
            self._log.state.get("weights", np.zeros(len(vectors)))
        )
        weights = decayed_weights + stats.weight
        sums = decayed_weights[:, None] * vectors + stats.vector_sum
        update_mask = (stats.weight > 0)[:, None]
        return (
            np.divide(sums, weights[:, None], out=vectors.copy(), where=update_mask),
            weights,
        )

    def _reseed_dying(
        self, scan: SparkScan, vectors: np.ndarray, weights: np.ndarray, seed: int
    ) -> None:
        is_dying = weights < self._dying_share * weights.mean()
        active_centers = vectors[~is_dying]
        seeding_state = SeedingState(len(vectors), seed, given=active_centers)
        run_seeding_races(scan, {ModelKey(): seeding_state})
        for index, new_center in zip(
            np.flatnonzero(is_dying), seeding_state.vectors[len(active_centers) :]
        ):
            vectors[index], weights[index] = new_center, 0.0

    def _fold_by_pages(self, batch_df: DataFrame, batch_no: int) -> StateChange:
        centers = self._current_table()
        decayed_df = centers.frame.withColumn(
            "remembered", self._decay * col("remembered")
        )
        mean_expr = "(old, total) -> (remembered * old + total) / (remembered + weight)"
        with ScratchTable() as point_table, ScratchTable() as center_table:
            assigned_df = assign_clusters(batch_df, centers, scratch=point_table)
            labels = assigned_df.withColumn("batch_no", lit(batch_no).cast("bigint"))
            updated_df = center_table.replace(
                cluster_sums(assigned_df, decayed_df).selectExpr(
                    "cluster_no",
                    f"if(weight > 0, zip_with(center, vector_sum, {mean_expr}), center) AS center",
                    "remembered + weight AS remembered",
                )
            )
            next_centers_df = self._with_dying_redrawn(
                assigned_df, updated_df, derive_seed(self._seed, batch_no)
            )
            return self._table.add(labels).plus(self._memory.replace(next_centers_df))

    def _with_dying_redrawn(
        self, points: DataFrame, centers: DataFrame, seed: int
    ) -> DataFrame:
        (mean_weight,) = centers.agg(avg("remembered")).first()
        is_dying = col("remembered") < self._dying_share * mean_weight
        dying_df = centers.filter(is_dying).select("cluster_no")
        if not (num_dying := dying_df.count()):
            return centers
        seed_points = draw_seed_points(
            points, num_dying, seed, materialize_centers(centers.filter(~is_dying))
        )
        dying_rows = dying_df.orderBy("cluster_no").take(len(seed_points))
        rows = (
            (cluster_no, point.center, 0.0)
            for (cluster_no,), point in zip(dying_rows, seed_points)
        )
        reseeded_df = rows_to_df(centers.sparkSession, rows, _CENTER_STATE_SCHEMA)
        return centers.join(reseeded_df, "cluster_no", "left_anti").unionByName(
            reseeded_df
        )

    def _current_table(self) -> CenterTable:
        if self._memory.is_new:
            return self._given.moved_to(
                self._given.frame.withColumn("remembered", lit(0.0))
            )
        return self._given.moved_to(self._memory.read())

    def _current_centers(self) -> Centers:
        return self._given.moved_to(self._log.state.get("centers", self._given.vectors))

    def read(self) -> DataFrame:
        """Return ``point_id``, ``batch_no``, ``cluster_no``, ``distance`` as assigned on ingestion."""
        return self._table.read()

    def centers(self) -> DataFrame:
        """Return the centers that will be used to label the next micro-batch."""
        if self._is_paged:
            return self._current_table().frame.drop("remembered")
        return self._current_centers().to_frame(self._spark)
