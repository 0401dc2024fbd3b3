"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str | PathLike):
        if not location:
            raise ValueError("a path is required")
        self.spark = spark
        self._location = str(location).rstrip("/") or "/"

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self}/{name}")

    @cached_property
    def _configuration(self):
        return self.spark._jsparkSession.sessionState().newHadoopConf()

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._configuration)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file."""
        input_file = self._java(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, self._configuration)
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a temporary file and rename it to this path, so readers never see a partial write."""
        folder, _, name = self._location.rpartition("/")
        temp_path = HadoopPath(self.spark, f"{folder}/.{name}.{uuid4().hex}")._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another process")


class ManagedFolder(HadoopPath):
    """A folder with a unique random name. This library never deletes any other kind of path.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, parent: HadoopPath, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(parent.spark, f"{parent}/{self.name}")

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.delete()

    def delete(self) -> None:
        self._system.delete(self._path, True)
