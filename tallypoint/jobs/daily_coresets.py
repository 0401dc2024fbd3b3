"""Stored daily coresets for clustering any date range without rereading the points."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, expr, unix_date

from tallypoint.arguments import require_integer
from tallypoint.functions.times import day_number, utc_day, within_utc_days
from tallypoint.operators.fitting import FitSpec
from tallypoint.operators.kmeans import fit_groups
from tallypoint.operators.points import declare_dimension, get_dimension
from tallypoint.operators.summaries import summarize_points
from tallypoint.storage.commits import CommitLog
from tallypoint.storage.tables import PartitionedTable


class DailyCoresets:
    """Store that summarizes each UTC ``day`` of points as up to ``most_rows`` weighted vectors."""

    def __init__(self, spark: SparkSession, store: str, most_rows: int = 128):
        self._most_rows = most_rows
        self._log = CommitLog(spark, store)
        self._table = PartitionedTable(
            self._log,
            "coresets",
            "point_id bigint, vector array<double>, copies bigint, weight bigint, day date",
            partition_by=["day"],
        )

    def update(
        self,
        points: DataFrame,
        time_col: str,
        days: Collection[date] | None = None,
        seed: int = 0,
    ) -> None:
        """Overwrite the coresets for ``days``, defaulting to every day present in ``points``."""
        self._log.require_settings(dimension=get_dimension(points))
        dated = points.filter(f"`{time_col}` IS NOT NULL").withColumn(
            "day", unix_date(utc_day(time_col))
        )
        if days is not None:
            dated = dated.filter(within_utc_days(time_col, days))
        coresets = summarize_points(dated, self._most_rows, seed, by="day")
        coresets = coresets.withColumn("day", date_from_unix_date("day"))
        self._log.commit(self._table.replace(coresets, days or ()))

    def read(self) -> DataFrame:
        return declare_dimension(
            self._table.read(), self._log.settings.get("dimension", 1)
        )

    def cluster_windows(
        self,
        k: int,
        window_days: int = 7,
        iterations: int = 10,
        restarts: int = 3,
        seed: int = 0,
    ) -> DataFrame:
        """Fit ``k`` centers to the ``window_days`` calendar days ending on each stored day.

        Returns one row per ``day`` and ``cluster_no``: the ``center``, the coreset ``weight``
        assigned to it and ``window_points``. Each window keeps the best of its ``restarts``.
        """
        require_integer("window_days", window_days, 1)
        stored_days = [
            day_number(date.fromisoformat(day)) for day in self._table.values()
        ]
        last_day = expr(
            f"explode(sequence(unix_date(day), unix_date(day) + {window_days - 1}))"
        )
        windows = self.read().withColumn("last_day", last_day)
        windows = windows.filter(col("last_day").isin(stored_days))
        fits = fit_groups(
            windows, "last_day", FitSpec(k, iterations, seed).restarted(restarts)
        )
        rank_sql = "dense_rank() OVER (PARTITION BY last_day ORDER BY weighted_distance, run_no)"
        return (
            fits.withColumn("place", expr(rank_sql))
            .filter("place = 1")
            .selectExpr(
                "date_from_unix_date(last_day) AS day",
                "cluster_no",
                "center",
                "weight",
                "total_points AS window_points",
            )
        )
