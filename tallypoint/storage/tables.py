"""Append-only and partitioned Parquet tables backed by a commit log."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallypoint.storage.commits import StateChange, CommitLog


class AppendOnlyTable:
    """A table stored as one Parquet folder per load. Appends never modify earlier loads.

    ``merge`` maps each value column to its aggregate function, such as ``{"n": "sum"}``. The
    remaining columns then form a key that reads group by, so an append acts as an upsert.
    """

    def __init__(
        self,
        log: CommitLog,
        name: str,
        schema: str,
        merge: Mapping[str, str] | None = None,
    ):
        self._log = log
        self._name = name
        self._schema = StructType.fromDDL(schema)
        self._merge = merge

    @property
    def _folders(self) -> list[str]:
        return self._log.state.get(self._name, [])

    @property
    def is_new(self) -> bool:
        return not self._folders

    def read(self) -> DataFrame:
        paths = [str(self._log.data / folder) for folder in self._folders]
        df = self._log.spark.read.schema(self._schema).parquet(*paths)
        return self._merged(df) if len(paths) > 1 else df

    def add(self, df: DataFrame) -> StateChange:
        """Append or upsert the rows of ``df``."""
        folder = self._write(df)
        return StateChange({self._name: [*self._folders, folder]}, [folder], [])

    def replace(self, df: DataFrame) -> StateChange:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        folder = self._write(df)
        return StateChange({self._name: [folder]}, [folder], self._folders)

    def _write(self, df: DataFrame) -> str:
        folder = self._log.new_folder()
        self._merged(df.selectExpr(*self._schema.names)).write.parquet(str(folder))
        return folder.name

    def _merged(self, df: DataFrame) -> DataFrame:
        if self._merge is None:
            return df
        key_columns = [name for name in self._schema.names if name not in self._merge]
        agg_exprs = [
            expr(f"{func}(`{name}`) AS `{name}`") for name, func in self._merge.items()
        ]
        return df.groupBy(key_columns).agg(*agg_exprs).selectExpr(*self._schema.names)


class PartitionedTable:
    """A table partitioned by ``partition_by``, with overwrites keyed on the first partition column.

    Unlike dynamic partition overwrite, a replacement is atomic and also drops subpartitions and
    explicitly listed partitions for which the new data has no rows.
    """

    def __init__(self, log: CommitLog, name: str, schema: str, partition_by: list[str]):
        self._log = log
        self._name = name
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by

    @property
    def _folder_of_partition(self) -> dict[str, str]:
        return self._log.state.get(self._name, {})

    def values(self) -> list[str]:
        """Return the values of the first partition column, as they appear in folder names."""
        return [name.partition("=")[2] for name in self._folder_of_partition]

    def read(self) -> DataFrame:
        base_path = self._log.data
        paths = [
            f"{base_path}/{folder}/{name}"
            for name, folder in self._folder_of_partition.items()
        ]
        reader = self._log.spark.read.schema(self._schema)
        if paths:
            reader = reader.option("basePath", str(base_path))
        return reader.parquet(*paths).selectExpr(*self._schema.names)

    def replace(self, df: DataFrame, values: Iterable[object] = ()) -> StateChange:
        """Overwrite the partitions in ``df``, and drop those in ``values`` that have no new rows."""
        folder = self._log.new_folder()
        writer = df.selectExpr(*self._schema.names).write.partitionBy(
            self._partition_by
        )
        writer.parquet(str(folder))
        prefix = f"{self._partition_by[0]}="
        cleared = {f"{prefix}{value}" for value in values}
        old_partitions = self._folder_of_partition
        new_partitions = {
            name: path for name, path in old_partitions.items() if name not in cleared
        }
        new_partitions |= {
            name: folder.name for name in folder.names() if name.startswith(prefix)
        }
        dropped = {folder.name, *old_partitions.values()} - set(new_partitions.values())
        return StateChange({self._name: new_partitions}, [folder.name], sorted(dropped))
