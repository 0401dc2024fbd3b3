"""Nearest-center assignment, and the cluster sizes and scores derived from it.

Distances are Euclidean (not squared), and ties go to the lowest ``cluster_no``. Centers are
broadcast, so points are never shuffled and are only ever paired with their nearest centers.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from tallypoint.functions.evaluation import apply_arrow_udf
from tallypoint.kernels.block import to_arrow_array, to_finite_matrix
from tallypoint.kernels.nearest import CenterSearch, nearest
from tallypoint.operators.centers import (
    Centers,
    CenterTable,
    MaterializedCenters,
    TooManyCenters,
    paginate_centers,
    collect_center_sets,
    collect_centers,
    materialize_centers,
)
from tallypoint.storage.scratch import ScratchTable, materialize_union

_MATCH_FIELDS = ("cluster_no", "distance")

Finder = Callable[[pa.Array], pa.Array]


def assign_clusters(
    points: DataFrame,
    centers: DataFrame | MaterializedCenters,
    runner_up: bool = False,
    scratch: ScratchTable | None = None,
) -> DataFrame:
    """Add the nearest center's ``cluster_no`` and ``distance``; empty if there are no centers.

    ``runner_up`` adds ``second_cluster_no`` and ``second_distance``, which are null if there is
    only one center. A null vector gives nulls in all added columns. Center sets too large to
    broadcast are processed page by page, and the result is stored in ``scratch`` so the caller can
    release it.
    """
    prefixes = ("", "second_") if runner_up else ("",)
    return assign_by_search(
        points,
        centers,
        partial(_make_center_finder, prefixes=prefixes),
        prefixes,
        scratch,
    )


def assign_by_search(
    points: DataFrame,
    centers: DataFrame | MaterializedCenters,
    make_finder: Callable[[Centers], Finder],
    prefixes: Sequence[str] = ("",),
    scratch: ScratchTable | None = None,
) -> DataFrame:
    """Like ``assign_clusters``, but use ``make_finder`` to build the search for each page of centers."""
    points = points.drop(
        *(prefix + field for prefix in prefixes for field in _MATCH_FIELDS)
    )
    materialized = materialize_centers(centers)
    if isinstance(materialized, Centers):
        return _with_match(
            points,
            make_finder(materialized) if materialized.size else None,
            _match_type(prefixes),
        )
    match_exprs = [
        f"get(best, {rank}).{field} AS {prefix}{field}"
        for rank, prefix in enumerate(prefixes)
        for field in _MATCH_FIELDS
    ]
    matched = _assign_paged(
        points, materialized, make_finder, prefixes, scratch or ScratchTable()
    )
    return matched.selectExpr("* EXCEPT (best)", *match_exprs)


def rank_centers(
    points: DataFrame, centers: CenterTable, top_k: int, scratch: ScratchTable
) -> DataFrame:
    """Add ``best``: the ``distance`` and ``cluster_no`` of the ``top_k`` nearest centers, in order."""
    prefixes = [f"place_{rank}_" for rank in range(top_k)]
    return _assign_paged(
        points,
        centers,
        partial(_make_center_finder, prefixes=prefixes),
        prefixes,
        scratch,
    )


def assign_to_two_center_sets(
    points: DataFrame, first: DataFrame, second: DataFrame
) -> DataFrame:
    """Add two structs of ``cluster_no`` and ``distance``, named ``first`` and ``second``.

    If both sets can be broadcast, the vectors are transferred to Python only once. The result is
    empty if either set is empty.
    """
    sets = {"first": first, "second": second}
    try:
        collected = {name: collect_centers(centers) for name, centers in sets.items()}
    except TooManyCenters:
        for name, centers in sets.items():
            points = assign_clusters(points, centers).selectExpr(
                "* EXCEPT (cluster_no, distance)",
                f"struct(cluster_no, distance) AS {name}",
            )
        return points
    finders = [
        _make_center_finder(centers) for centers in collected.values() if centers.size
    ]

    def find_both_matches(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [finder(vectors) for finder in finders], ["first", "second"]
        )

    schema = ", ".join(f"{name} {_match_type()}" for name in sets)
    return _with_match(
        points, find_both_matches if len(finders) == 2 else None, f"struct<{schema}>"
    )


def _with_match(points: DataFrame, finder: Finder | None, match_type: str) -> DataFrame:
    """Add the struct fields from ``finder``. If it is None, return that schema with no rows."""
    if finder is None:
        matched = points.filter("false").withColumn("match", lit(None).cast(match_type))
    else:
        matched = points.withColumn(
            "match", apply_arrow_udf(finder, "vector", match_type)
        )
    return matched.selectExpr("* EXCEPT (match)", "match.*")


def _match_type(prefixes: Sequence[str] = ("",)) -> str:
    fields = ", ".join(
        f"{prefix}cluster_no int, {prefix}distance double" for prefix in prefixes
    )
    return f"struct<{fields}>"


def _make_center_finder(centers: Centers, prefixes: Sequence[str] = ("",)) -> Finder:
    """Build a finder that returns each vector's prefixed ``cluster_no`` and ``distance`` per rank."""
    top_k = min(len(prefixes), centers.size)
    cluster_nos = centers.numbers
    search = CenterSearch(centers.vectors, top_k)

    def find_nearest_centers(vectors: pa.Array) -> pa.Array:
        matrix = to_finite_matrix(vectors.drop_null())
        fields = {}
        for prefix, position, distance in zip(prefixes, *search.ranked(matrix)):
            fields |= {
                f"{prefix}cluster_no": cluster_nos[position],
                f"{prefix}distance": distance,
            }
        for prefix in prefixes[top_k:]:
            fields[f"{prefix}cluster_no"] = pa.nulls(len(matrix), pa.int32())
            fields[f"{prefix}distance"] = pa.nulls(len(matrix), pa.float64())
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        row_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return pa.record_batch(fields).to_struct_array().take(row_indices)

    return find_nearest_centers


def _assign_paged(
    points: DataFrame,
    centers: CenterTable,
    make_finder: Callable[[Centers], Finder],
    prefixes: Sequence[str],
    scratch: ScratchTable,
) -> DataFrame:
    """Run one pass per page, keeping the best matches so far. Relies on structs sorting by field."""
    page_matches = ", ".join(
        f"struct(match.{prefix}distance AS distance, match.{prefix}cluster_no AS cluster_no)"
        for prefix in prefixes
    )
    candidates = f"filter(concat(best, array({page_matches})), match -> match.cluster_no IS NOT NULL)"
    best = expr(f"slice(sort_array({candidates}), 1, {len(prefixes)})")
    matched = points.withColumn("best", array())
    for page in paginate_centers(centers.frame):
        match = apply_arrow_udf(make_finder(page), "vector", _match_type(prefixes))
        matched = matched.withColumn("match", match).withColumn("best", best)
        matched = scratch.replace(matched.drop("match"))
    return matched


def cluster_sizes(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each ``cluster_no``, including empty clusters."""
    sizes = (
        assign_clusters(points, centers)
        .groupBy("cluster_no")
        .agg(expr("count(*) AS n"))
    )
    return centers.select("cluster_no").join(sizes, "cluster_no", "left").fillna(0, "n")


def kmedian_objective(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return one row with ``objective``, the unweighted mean distance to the nearest center."""
    return assign_clusters(points, centers).agg(expr("avg(distance) AS objective"))


def distances_to_sets(points: DataFrame, center_sets: DataFrame) -> DataFrame:
    """Return a row per point and ``set_name``, with the ``distance`` to that set's nearest center.

    Sets that can be broadcast together share one pass over the points.
    """
    try:
        sets = collect_center_sets(center_sets)
    except TooManyCenters:
        return _distances_to_sets_sequential(points, center_sets)

    def compute_set_distances(vectors: pa.Array) -> pa.Array:
        matrix = to_finite_matrix(vectors)
        columns = [nearest(matrix, centers.vectors)[1] for centers in sets.values()]
        return to_arrow_array(np.column_stack(columns))

    names = lit(list(sets)).cast("array<string>")
    return (
        points.filter(lit(bool(sets)))
        .withColumn(
            "distances",
            apply_arrow_udf(compute_set_distances, "vector", "array<double>"),
        )
        .selectExpr(
            "* EXCEPT (distances)", "posexplode(distances) AS (set_no, distance)"
        )
        .withColumn("set_name", names[col("set_no")])
        .drop("set_no")
    )


def _distances_to_sets_sequential(
    points: DataFrame, center_sets: DataFrame
) -> DataFrame:
    """Append each set's distances to one table, so the query plan does not grow with the set count."""
    points = points.drop(*_MATCH_FIELDS)

    def iter_set_distances(scratch: ScratchTable) -> Iterator[DataFrame]:
        for (name,) in center_sets.select("set_name").distinct().toLocalIterator():
            centers = center_sets.filter(col("set_name") == name)
            assigned = assign_clusters(points, centers, scratch=scratch)
            yield assigned.withColumn("set_name", lit(name)).drop("cluster_no")

    schema = points.withColumns({"distance": lit(0.0), "set_name": lit("")}).schema
    with ScratchTable() as scratch:
        return materialize_union(
            points.sparkSession, iter_set_distances(scratch), schema
        )


def score_center_sets(points: DataFrame, center_sets: DataFrame) -> DataFrame:
    """Return the center count ``k``, ``total_points`` and k-median ``objective`` per ``set_name``."""
    scores = (
        distances_to_sets(points, center_sets)
        .groupBy("set_name")
        .agg(expr("count(*) AS total_points"), expr("avg(distance) AS objective"))
    )
    sizes = center_sets.groupBy("set_name").agg(expr("int(count(*)) AS k"))
    return sizes.join(scores, "set_name", "left").fillna(0, "total_points")
