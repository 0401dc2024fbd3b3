"""DataFrame utilities shared by the corpus operators."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftright,
    substring,
    transform,
    unhex,
    xxhash64,
)

from tallypoint import limits
from tallypoint.operators.frames import rows_to_df
from tallypoint.settings import get_shuffle_partitions
from tallypoint.storage.paths import ManagedFolder, HadoopPath
from tallypoint.storage.scratch import new_scratch_folder

# Bytes of text a task processes at a time. The derived arrays use about 20x as much memory.
SLICE_BYTES = 4 * 2**20

# Slice size for per-document operations, which gain no speed from larger slices.
SMALL_SLICE_BYTES = SLICE_BYTES // 4

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33

# Hot keys are detected by sampling one in this many rows.
_ROWS_PER_SAMPLE = 64

# Per-row overhead of a broadcast hash table, in values: row header, key and hash table slots.
_VALUES_PER_ENTRY = 12

_adopter: ContextVar[ExitStack | None] = ContextVar("adopter", default=None)


def materialize(
    frame: DataFrame, folder: HadoopPath | None = None, **options: str
) -> DataFrame:
    """Write ``frame`` to Parquet, in shared scratch storage by default, and read it back."""
    path = str(folder or _create_result_folder(frame, _adopter.get()))
    frame.write.parquet(path, **options)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _create_result_folder(
    frame: DataFrame, cleanup_stack: ExitStack | None
) -> ManagedFolder:
    folder = new_scratch_folder(frame.sparkSession, "result")
    return folder if cleanup_stack is None else cleanup_stack.enter_context(folder)


class Workspace(ExitStack):
    """Context manager for intermediate tables that survive executor loss and are deleted on exit."""

    def store(self, frame: DataFrame, **options: str) -> DataFrame:
        folder = self.enter_context(new_scratch_folder(frame.sparkSession, "step"))
        return materialize(frame, folder, **options)

    @classmethod
    @contextmanager
    def adopting_results(cls) -> Iterator[None]:
        """Track the result tables operators materialize in this context and delete them on exit."""
        with cls() as workspace:
            workspace.callback(_adopter.reset, _adopter.set(workspace))
            yield


class RollingCheckpoint:
    """Checkpoint each step of an iterative computation, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None
        self._adopter = _adopter.get()

    def store(self, frame: DataFrame) -> DataFrame:
        folder = _create_result_folder(frame, self._adopter)
        checkpoint_df = materialize(frame, folder)
        if self._latest is not None:
            self._latest.delete()
        self._latest = folder
        return checkpoint_df


def is_broadcastable(df: DataFrame, values_per_row: Column | None = None) -> bool:
    """Return whether a materialized table is within ``limits.MAX_BROADCAST_VALUES``.

    By default, columns are assumed to be numeric and count as one value each.
    """
    row_size = lit(len(df.columns)) if values_per_row is None else values_per_row
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= limits.MAX_BROADCAST_VALUES.of(
        df
    )


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it passes ``is_broadcastable``."""
    return broadcast(df) if is_broadcastable(df, values_per_row) else df


def fits_broadcast_hash_table(df: DataFrame, values_per_row: Column | int) -> bool:
    """Return whether a materialized table is broadcastable, including hash table overhead."""
    return is_broadcastable(df, lit(values_per_row) + _VALUES_PER_ENTRY)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that Spark broadcasts neither side of the next join.

    Spark decides from the compressed size, and similar rows take many times that in memory.
    """
    return df.hint("merge")


def with_hash_join_hint(df: DataFrame, values_per_row: Column | int) -> DataFrame:
    """Hint a materialized table as the build side: broadcast if it fits, otherwise shuffle hash."""
    return df.hint(
        "broadcast" if fits_broadcast_hash_table(df, values_per_row) else "shuffle_hash"
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    salt_by: str,
    workspace: Workspace,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left or anti join, salting the hot keys of ``left_df`` to mitigate skew.

    Rows with a hot key are salted by a hash of the ``salt_by`` column, and the matching rows of
    ``right_df`` are replicated for every salt. Key frequencies are estimated from a sample, which
    does not affect the result. A key is salted only if it exceeds a quarter of the average
    partition size, so at most four keys per shuffle partition are broadcast.
    """
    max_salts = 4 * get_shuffle_partitions(left_df.sparkSession)
    salt_col, n_salts_col = (
        unique_column_name(left_df, unique_column_name(right_df, name))
        for name in ("salt", "salts")
    )
    row_hash = xxhash64(salt_by)
    sample_df = left_df.filter(pmod(row_hash, _ROWS_PER_SAMPLE) == 0)
    required_salts = ceil(
        col("count") * max_salts / sample_df.agg(F.count("*")).scalar()
    ).alias(n_salts_col)
    key_counts_df = sample_df.groupBy(join_key).count().filter("count > 1")
    hot_keys_df = workspace.store(
        key_counts_df.select(join_key, required_salts).filter(col(n_salts_col) > 1)
    )
    if hot_keys_df.isEmpty():
        return left_df.join(prevent_broadcast(right_df), join_key, how)

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys_df), join_key, "left")
        return joined_df.withColumn(
            salt_col, salt_fn(coalesce(n_salts_col, lit(1)))
        ).drop(n_salts_col)

    salted_df = add_salt(left_df, lambda n_salts: pmod(row_hash, n_salts))
    replicated_df = add_salt(
        right_df, lambda n_salts: explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(
        prevent_broadcast(replicated_df), [join_key, salt_col], how
    ).drop(salt_col)


def hot_key_condition(df: DataFrame, count_col: str) -> Column | None:
    """Return a filter for the hot keys to broadcast, or ``None`` if the whole table fits.

    ``df`` is a materialized numeric table with key frequencies in ``count_col``. The number of keys
    above a given fraction of the total count is bounded, so the selected rows stay well within
    ``limits.MAX_BROADCAST_VALUES``, and none of the remaining keys is hot.
    """
    max_keys = max(1, limits.MAX_BROADCAST_VALUES.of(df) // (4 * len(df.columns)))
    n_keys, total = df.agg(F.count("*"), F.sum(count_col)).first()
    return None if n_keys <= max_keys else col(count_col) > total / max_keys


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str], count_col: str
) -> DataFrame:
    """Inner join with a materialized table whose ``count_col`` holds key frequencies in ``left_df``.

    Keys matching ``hot_key_condition`` are broadcast to avoid shuffling their rows. The remaining
    keys use a sort-merge join.
    """
    is_hot = hot_key_condition(right_df, count_col)
    if is_hot is None:
        return left_df.join(broadcast(right_df), join_keys)
    hot_right_df = right_df.filter(is_hot)
    cold_right_df = prevent_broadcast(right_df.filter(~is_hot))
    cold_left_df = left_df.join(
        broadcast(hot_right_df.select(join_keys)), join_keys, "left_anti"
    )
    return left_df.join(broadcast(hot_right_df), join_keys).unionByName(
        cold_left_df.join(cold_right_df, join_keys)
    )


def numbered(
    frame: DataFrame, order_by: list[Column], output_col: str, workspace: Workspace
) -> DataFrame:
    """Add 1-based row numbers for the total order ``order_by``, collecting only partition sizes."""
    sorted_df = frame.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    sorted_df = workspace.store(sorted_df)
    partition_id = shiftright(output_col, _ROW_BITS)
    partition_sizes = sorted(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=1)
    offsets = [
        (pid, start - (pid << _ROW_BITS))
        for (pid, _), start in zip(partition_sizes, starts)
    ]
    partition_col = unique_column_name(sorted_df, "partition")
    offset_col = unique_column_name(sorted_df, "shift")
    offsets_df = rows_to_df(
        frame.sparkSession, offsets, f"`{partition_col}` bigint, `{offset_col}` bigint"
    )
    joined_df = sorted_df.join(
        broadcast(offsets_df), partition_id == col(partition_col)
    )
    return joined_df.withColumn(output_col, col(output_col) + col(offset_col)).drop(
        partition_col, offset_col
    )


def fingerprint(text: Column) -> Column:
    """Return the first 128 bits of the SHA-256 of ``text``, a compact key for equality checks."""
    return unhex(substring(sha2(text, 256), 1, 32))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with cloudpickle, since executors may not have its code."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(frame: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same names."""
    temp_col = unique_column_name(frame, "record")
    struct_df = frame.withColumn(temp_col, explode(array(struct_expr)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def in_fold(id_col: str, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id, as a string, is divisible by ``n_folds``; false if null."""
    checksum = crc32(col(id_col).cast("string").cast("binary"))
    return coalesce(checksum % n_folds == 0, lit(False))


def release_freed_memory() -> None:
    """Release freed memory to the OS. glibc otherwise retains everything below a live allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes in the ``text`` column."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        _, starts, row_counts = np.unique(
            (np.cumsum(lengths) - lengths) // size,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, row_counts):
            # Arrow's memory pool would otherwise retain freed memory while NumPy allocates more.
            pa.default_memory_pool().release_unused()
            yield batch.slice(start, count)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to slices of the ``text`` column in an Arrow UDF, treating nulls as empty."""

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A reused Python worker would otherwise keep the memory footprint of its earlier tasks.
        release_freed_memory()
        for batch in slice_text_batches(
            (pa.record_batch({"text": texts}) for texts in batches), size
        ):
            yield func(batch["text"].fill_null(""))

    return arrow_udf(apply_to_batches, return_type)(col("text").cast("string"))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def preaggregate_counts(
    batches: Iterable[pa.RecordBatch], max_rows: int = 1_000_000
) -> Iterator[pa.RecordBatch]:
    """Sum ``n`` map-side, grouped by all other columns, buffering about ``max_rows`` at a time."""

    def combine(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        group_keys = [name for name in table.column_names if name != "n"]
        sums = table.group_by(group_keys, use_threads=False).aggregate([("n", "sum")])
        return (
            sums.rename_columns({"n_sum": "n"}).select(table.column_names).to_batches()
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= max_rows:
            yield from combine(buffer)
            buffer = []
    if buffer:
        yield from combine(buffer)
