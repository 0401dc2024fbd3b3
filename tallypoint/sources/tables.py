"""Schemas and reader for the tables stored as ``<folder>/<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallypoint.storage.paths import HadoopPath

_TIMESTAMP_FIELDS = "created_at timestamp_ltz, received_at timestamp_ltz"

SCHEMAS = {
    "number_lines": f"line_id bigint, dataset_id bigint, raw_line string, {_TIMESTAMP_FIELDS}",
    "number_values": f"value_id bigint, dataset_id bigint, reading double, {_TIMESTAMP_FIELDS}",
    "corpus_lines": f"doc_id bigint, dataset_id bigint, body string, {_TIMESTAMP_FIELDS}",
    "point_lines": f"line_id bigint, dataset_id bigint, raw_line string, {_TIMESTAMP_FIELDS}",
    "weighted_points": (
        f"point_id bigint, dataset_id bigint, vector array<double>, weight bigint, {_TIMESTAMP_FIELDS}"
    ),
    "center_sets": "set_name string, cluster_no int, center array<double>",
    "datasets": "dataset_id bigint, kind string, folder string",
    "run_requests": "run_id bigint, arg_line string",
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "events": "event_id bigint, event_type string, value double",
}

_UNIQUE_ID_COLUMNS = {
    "number_values": "value_id",
    "weighted_points": "point_id",
    "documents": "doc_id",
    "embeddings": "vec_id",
}


def read_table(
    spark: SparkSession, folder: str, name: str, bytes_per_task: int | None = None
) -> DataFrame:
    """Read a table with its declared schema.

    Scan parallelism is limited by the number of Parquet row groups. If that would leave most cores
    idle and ``bytes_per_task`` is set, repartition to about that many on-disk bytes per partition.
    A table large enough to saturate the cluster is never shuffled here.
    """
    path = HadoopPath(spark, folder) / f"{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(str(path))
    if bytes_per_task is None:
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism, path.size() // bytes_per_task
    )
    if num_partitions <= 2 or not _has_fewer_row_groups(df, num_partitions // 2):
        return df
    # Hash partitioning on a unique ID avoids the sort that round-robin partitioning requires.
    id_column = _UNIQUE_ID_COLUMNS.get(name)
    return (
        df.repartition(num_partitions, id_column)
        if id_column
        else df.repartition(num_partitions)
    )


def _has_fewer_row_groups(df: DataFrame, max_row_groups: int) -> bool:
    """Estimate from the first file whether ``df`` has at most ``max_row_groups`` row groups."""
    files = df.inputFiles()
    if not 0 < len(files) <= max_row_groups:
        return False
    return (
        len(files) * HadoopPath(df.sparkSession, unquote(files[0])).row_groups()
        <= max_row_groups
    )
