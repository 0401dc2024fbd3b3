"""Convert text files of points to Parquet and quarantine invalid lines."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, raise_error

from tallypoint.operators.assignment import assign_clusters
from tallypoint.operators.points import get_dimension
from tallypoint.sources.text_files import (
    list_dataset_ids,
    parse_vectors,
    read_lines,
    read_vectors,
)
from tallypoint.storage.commits import CommitLog
from tallypoint.storage.tables import PartitionedTable

# Sentinel cluster_no, and therefore partition value, for lines that are not valid points.
QUARANTINE_CLUSTER_NO = -1


def load_point_files(
    spark: SparkSession, path: str, output: str, dimension: int, strict: bool = False
) -> DataFrame:
    """Write the points to ``<output>/area=points``, other lines to ``<output>/area=quarantine``.

    ``output`` must be new. The files are parsed once, and the result is everything that was
    written: the columns of ``read_vectors`` and the ``area``.
    """
    area = expr("if(status = 'ok', 'points', 'quarantine')")
    lines = read_vectors(spark, path, dimension, strict).withColumn("area", area)
    lines.write.partitionBy("area").parquet(output)
    return spark.read.schema(lines.schema).parquet(output)


class LabelledPoints:
    """Store for labelled points and their distances, partitioned by dataset and cluster.

    Rejected lines are stored with their status in the dataset's ``QUARANTINE_CLUSTER_NO``
    partition.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self._log = CommitLog(spark, store)
        self._table = PartitionedTable(
            self._log,
            "labelled",
            "vector array<double>, distance double, raw_line string, status string, "
            "dataset_id bigint, cluster_no int",
            partition_by=["dataset_id", "cluster_no"],
        )

    def label_files(
        self, path: str, centers: DataFrame, datasets: Collection[int] | None = None
    ) -> None:
        """Label the ``dataset_id=<n>`` partitions under ``path``, or only those in ``datasets``.

        Overwrites the output of exactly these datasets. There is no shuffle: each task reads from
        few datasets and so writes few files, while a large dataset is spread over many tasks.
        """
        lines = read_lines(self._spark, path)
        if datasets is None:
            datasets = list_dataset_ids(self._spark, path)
            error_expr = raise_error(
                f"{path} holds lines outside folders named dataset_id=<n>"
            )
            lines = lines.withColumn("dataset_id", coalesce("dataset_id", error_expr))
        else:
            lines = lines.filter(col("dataset_id").isin(list(datasets)))
        parsed = parse_vectors(lines, get_dimension(centers, "center"))
        parsed = parsed.withColumn(
            "raw_line", expr("if(status = 'ok', NULL, raw_line)")
        )
        labelled = assign_clusters(parsed, centers).fillna(
            QUARANTINE_CLUSTER_NO, "cluster_no"
        )
        self._log.commit(self._table.replace(labelled, datasets))

    def points(self) -> DataFrame:
        labelled = self._table.read().filter("status = 'ok'")
        return labelled.select("dataset_id", "cluster_no", "vector", "distance")

    def quarantine(self) -> DataFrame:
        rejected = self._table.read().filter(
            f"cluster_no = {QUARANTINE_CLUSTER_NO} AND status != 'ok'"
        )
        return rejected.select("dataset_id", "raw_line", "status")

    def listing(self) -> DataFrame:
        """Summarize each partition: ``dataset_id``, ``cluster_no``, ``n`` and ``distance_sum``."""
        partitions = self._table.read().groupBy("dataset_id", "cluster_no")
        return partitions.agg(
            expr("count(*) AS n"), expr("sum(distance) AS distance_sum")
        )
