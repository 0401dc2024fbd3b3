"""Blocks of points stored as NumPy arrays, with conversions to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class PointBlock(NamedTuple):
    """Parallel arrays with one entry per point, named after the point DataFrame's columns."""

    point_id: np.ndarray
    copies: np.ndarray
    weight: np.ndarray
    vector: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.Table | pa.RecordBatch) -> PointBlock:
        scalars = (batch[name].to_numpy() for name in ("point_id", "copies", "weight"))
        return cls(*scalars, to_finite_matrix(batch["vector"]))

    @property
    def size(self) -> int:
        return len(self.point_id)

    @property
    def nbytes(self) -> int:
        return sum(values.nbytes for values in self)

    def take(self, rows: np.ndarray | slice) -> PointBlock:
        return PointBlock(*(values[rows] for values in self))

    def joined(self, other: PointBlock) -> PointBlock:
        return PointBlock(*map(np.concatenate, zip(self, other)))


def positions_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group row indices by key, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    dimension = lengths.max(initial=0)
    if column.null_count or (lengths != dimension).any():
        raise ValueError("vectors must be non-null and of one dimension")
    return (
        column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimension)
    )


def to_finite_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column with ``to_matrix``, rejecting null, NaN and infinite coordinates."""
    matrix = to_matrix(column)
    if not np.isfinite(matrix).all():
        raise ValueError("vectors must have finite coordinates")
    return matrix


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column. A matrix becomes one list per row."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def to_batch(**columns: np.ndarray | float) -> pa.RecordBatch:
    """Build an Arrow record batch from named arrays, repeating scalars on every row."""
    row_count = next(len(values) for values in columns.values() if np.ndim(values))
    return pa.record_batch(
        {
            name: to_arrow_array(
                values if np.ndim(values) else np.full(row_count, values)
            )
            for name, values in columns.items()
        }
    )
