"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallypoint.arguments import require_integer
from tallypoint.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **_stream_options(files_per_batch)
    )
    return reader.parquet(folder)


def read_document_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files from ``folder`` into a ``body`` column, one row per line."""
    return (
        spark.readStream.options(**_stream_options(files_per_batch))
        .text(folder)
        .toDF("body")
    )


def _stream_options(files_per_batch: int) -> dict[str, object]:
    require_integer("files_per_batch", files_per_batch, 1)
    # With the default maxFileAge, Spark silently skips files over a week older than the newest one.
    return {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
