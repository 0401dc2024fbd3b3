"""Storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallypoint.settings import session_defaults
from tallypoint.storage.paths import ManagedFolder, HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Let AQE coalesce cached results; otherwise even a small one keeps every shuffle partition.
_CACHE_COALESCING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder, which
    is removed when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallypoint-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new scratch path; use it in a ``with`` block unless a result still reads from it."""
    return ManagedFolder(HadoopPath(spark, get_scratch_root(spark)), f"{label}-")


class ScratchTable:
    """A temporary table that is repeatedly overwritten, keeping only its latest version on disk.

    When used as a context manager, the latest version is also deleted on exit.
    """

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def __enter__(self) -> ScratchTable:
        return self

    def __exit__(self, *_: object) -> None:
        self._move_to(None)

    def replace(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` and read it back. It may be derived from the current version."""
        folder = new_scratch_folder(frame.sparkSession, "table")
        frame.write.parquet(str(folder))
        self._move_to(folder)
        return frame.sparkSession.read.schema(frame.schema).parquet(str(folder))

    def _move_to(self, folder: ManagedFolder | None) -> None:
        if self._folder is not None:
            self._folder.delete()
        self._folder = folder


def materialize_union(
    spark: SparkSession, frames: Iterable[DataFrame], schema: str | StructType
) -> DataFrame:
    """Union any number of ``frames``, writing each to scratch space before consuming the next."""
    folder = new_scratch_folder(spark, "parts")
    reader = spark.read.schema(schema)
    is_empty = True
    for frame in frames:
        frame.write.parquet(str(folder), mode="append")
        is_empty = False
    return reader.parquet() if is_empty else reader.parquet(str(folder))


def eager_checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` and return it with its lineage truncated."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is kept, so lost partitions are recomputed."""
    with session_defaults(frame.sparkSession, _CACHE_COALESCING_CONF):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
