"""Size-checked materialization of center DataFrames (a unique ``cluster_no`` and a ``center``)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import xor
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row, SparkSession

from tallypoint import limits
from tallypoint.kernels.race import derive_seed
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.points import declare_dimension, get_dimension
from tallypoint.storage.scratch import eager_checkpoint


class TooManyCenters(ValueError):
    """Raised when the centers exceed ``limits.MAX_BROADCAST_VALUES``."""

    def __init__(self, max_centers: int):
        super().__init__(
            f"more than {max_centers} centers; see {limits.MAX_BROADCAST_VALUES.setting}"
        )


class Centers(NamedTuple):
    """In-memory centers, sorted by ``cluster_no`` so that ties resolve to the lowest number."""

    numbers: np.ndarray
    vectors: np.ndarray

    @classmethod
    def from_rows(cls, rows: list[Row], dimension: int) -> Centers:
        rows = sorted(rows, key=lambda row: row["cluster_no"])
        vectors = np.array([row["center"] for row in rows], dtype=float)
        if not np.isfinite(vectors).all():
            raise ValueError("centers must have finite coordinates")
        cluster_numbers = np.array([row["cluster_no"] for row in rows], dtype=np.int32)
        return cls(cluster_numbers, vectors.reshape(len(rows), dimension))

    @classmethod
    def numbered(cls, vectors: ArrayLike, dimension: int) -> Centers:
        """Create centers from fitted vectors, numbered from 0."""
        vectors = np.reshape(vectors, (-1, dimension))
        return cls(np.arange(len(vectors), dtype=np.int32), vectors)

    def moved_to(self, vectors: ArrayLike) -> Centers:
        return self._replace(vectors=np.array(vectors))

    @property
    def dimension(self) -> int:
        return self.vectors.shape[1]

    @property
    def size(self) -> int:
        return len(self.numbers)

    @property
    def fingerprint(self) -> int:
        """A hash that identifies the centers used to compute a persisted result."""
        return reduce(
            xor, map(derive_seed, self.numbers.tolist(), self.vectors.tolist()), 0
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        df = rows_to_df(spark, zip(*self), "cluster_no int, center array<double>")
        return declare_dimension(df, self.dimension, "center")


class CenterTable(NamedTuple):
    """A center set too large to collect, materialized in ``frame`` and read in pages."""

    frame: DataFrame
    size: int
    dimension: int

    def moved_to(self, df: DataFrame) -> CenterTable:
        """Return the same clusters with the centers from another materialized DataFrame."""
        return self._replace(frame=declare_dimension(df, self.dimension, "center"))

    @property
    def fingerprint(self) -> int:
        """A hash equal to ``Centers.fingerprint`` for the same centers."""
        return reduce(xor, (page.fingerprint for page in paginate_centers(self.frame)))


MaterializedCenters = Centers | CenterTable


def materialize_centers(
    centers: DataFrame | MaterializedCenters,
) -> MaterializedCenters:
    """Collect the centers if they fit the broadcast limit; otherwise checkpoint them."""
    if not isinstance(centers, DataFrame):
        return centers
    try:
        return collect_centers(centers)
    except TooManyCenters:
        df = eager_checkpoint(
            centers.selectExpr("int(cluster_no) AS cluster_no", "center")
        )
        return CenterTable(df, df.count(), get_dimension(df, "center")).moved_to(df)


def collect_centers(centers: DataFrame) -> Centers:
    """Collect all centers for broadcasting, or raise ``TooManyCenters`` if over the limit."""
    dimension = get_dimension(centers, "center")
    return Centers.from_rows(_collect_within_limit(centers, dimension), dimension)


def collect_center_sets(center_sets: DataFrame) -> dict[str, Centers]:
    """Collect the centers of each ``set_name``. The broadcast limit applies to all sets combined."""
    dimension = get_dimension(center_sets, "center")
    rows_by_set = defaultdict(list)
    for row in _collect_within_limit(center_sets, dimension, "set_name"):
        rows_by_set[row["set_name"]].append(row)
    return {
        name: Centers.from_rows(rows, dimension) for name, rows in rows_by_set.items()
    }


def paginate_centers(centers: DataFrame) -> Iterator[Centers]:
    """Yield centers in ascending ``cluster_no`` order, in pages that fit the broadcast limit."""
    dimension = get_dimension(centers, "center")
    page_size = _max_broadcast_centers(centers, dimension)
    remaining = centers
    while rows := remaining.orderBy("cluster_no").take(page_size):
        yield Centers.from_rows(rows, dimension)
        remaining = centers.filter(f"cluster_no > {rows[-1]['cluster_no']}")


def explode_coordinates(centers: DataFrame) -> DataFrame:
    """Explode ``center`` into one row per dimension, with ``dim`` and ``coordinate`` in its place."""
    explode_expr = "posexplode(center) AS (dim, coordinate)"
    return centers.selectExpr(
        *(explode_expr if name == "center" else name for name in centers.columns)
    )


def _max_broadcast_centers(centers: DataFrame, dimension: int) -> int:
    return max(limits.MAX_BROADCAST_VALUES.of(centers) // dimension, 1)


def _collect_within_limit(
    centers: DataFrame, dimension: int, *extra_cols: str
) -> list[Row]:
    max_centers = _max_broadcast_centers(centers, dimension)
    rows = centers.selectExpr(*extra_cols, "cluster_no", "center").take(max_centers + 1)
    if len(rows) > max_centers:
        raise TooManyCenters(max_centers)
    return rows
