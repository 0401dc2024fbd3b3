"""Streaming jobs that assign points to fixed cluster centers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from tallypoint import limits
from tallypoint.functions.times import utc_hour
from tallypoint.operators.assignment import assign_clusters
from tallypoint.operators.centers import CenterTable, materialize_centers
from tallypoint.operators.points import filter_valid_vectors
from tallypoint.sources.text_files import parse_vectors
from tallypoint.storage.commits import StateChange
from tallypoint.storage.scratch import ScratchTable
from tallypoint.storage.tables import AppendOnlyTable
from tallypoint.streaming.base import FoldingJob, deduplicate_lines

_LINE_SCHEMA = (
    "line_id bigint, dataset_id bigint, raw_line string, status string, vector array<double>, "
    "cluster_no int, distance double, area string"
)


class LabellingStream(FoldingJob):
    """Deduplicate ``point_lines`` and append each line to a table with its nearest center.

    Lines that do not parse as points are quarantined. A single file sink writes both valid and
    quarantined rows, so they commit atomically and exactly once. If the centers exceed the
    broadcast limit, each micro-batch takes several passes and is committed as one directory. A
    store resumes in the mode it was created with.
    """

    def __init__(self, centers: DataFrame, store: str):
        super().__init__(centers.sparkSession, store)
        self._centers = materialize_centers(centers)
        self._is_paged = isinstance(self._centers, CenterTable) or self._log.version > 0
        self._sink = self._log.root / "lines"
        self._table = AppendOnlyTable(self._log, "lines", _LINE_SCHEMA)
        if self._is_paged and self._sink.exists():
            raise ValueError(
                f"{store} needs centers within {limits.MAX_BROADCAST_VALUES.setting}"
            )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        lines = stream_df.filter("raw_line IS NOT NULL").select(
            "line_id", "dataset_id", "raw_line"
        )
        return parse_vectors(
            deduplicate_lines(lines), self._centers.dimension
        ).withColumns(
            {
                "area": expr("if(status = 'ok', 'points', 'quarantine')"),
                "raw_line": expr("if(status = 'ok', NULL, raw_line)"),
            }
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if self._is_paged:
            return super()._writer(stream_df)
        writer = assign_clusters(self._prepare(stream_df), self._centers).writeStream
        return (
            writer.format("parquet").partitionBy("area").option("path", str(self._sink))
        )

    def _fold(self, batch_df: DataFrame, batch_no: int) -> StateChange:
        with ScratchTable() as scratch:
            return self._table.add(
                assign_clusters(batch_df, self._centers, scratch=scratch)
            )

    def compact(self) -> None:
        """Compact in paged mode only. File sink output is managed by Spark and left untouched."""
        if self._is_paged:
            super().compact()

    def read(self) -> DataFrame:
        """Return ``line_id``, ``dataset_id``, ``vector``, ``cluster_no`` and ``distance``."""
        return self._area("points").drop("raw_line", "status")

    def quarantine(self) -> DataFrame:
        return self._area("quarantine").select(
            "line_id", "dataset_id", "raw_line", "status"
        )

    def _area(self, area: str) -> DataFrame:
        reader = self._spark.read.schema(_LINE_SCHEMA)
        lines = (
            self._table.read() if self._is_paged else reader.parquet(str(self._sink))
        )
        return lines.filter(col("area") == area).drop("area")


class HourlyClusterStream(FoldingJob):
    """Compute unweighted ``n``, ``mean_distance`` and ``max_distance`` from ``weighted_points``.

    Results are grouped by ``cluster_no`` and ``hour_start``, the UTC hour of ``created_at``.
    Late-arriving points update the row for their hour; points with a null timestamp are dropped.
    """

    def __init__(self, centers: DataFrame, store: str):
        super().__init__(centers.sparkSession, store)
        self._centers = materialize_centers(centers)
        self._log.require_settings(centers=self._centers.fingerprint)
        self._table = AppendOnlyTable(
            self._log,
            "hours",
            "hour_start timestamp_ltz, cluster_no int, n bigint, distance_sum double, "
            "max_distance double",
            merge={"n": "sum", "distance_sum": "sum", "max_distance": "max"},
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        points = filter_valid_vectors(
            stream_df.filter("created_at IS NOT NULL"), self._centers.dimension
        )
        return points.select(utc_hour("created_at").alias("hour_start"), "vector")

    def _fold(self, batch_df: DataFrame, batch_no: int) -> StateChange:
        with ScratchTable() as scratch:
            points = assign_clusters(
                batch_df, self._centers, scratch=scratch
            ).selectExpr(
                "*", "1L AS n", "distance AS distance_sum", "distance AS max_distance"
            )
            return self._table.add(points)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "hour_start",
            "cluster_no",
            "n",
            "distance_sum / n AS mean_distance",
            "max_distance",
        )
