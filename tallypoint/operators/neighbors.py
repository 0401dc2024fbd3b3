"""Approximate k-NN self-join using an inverted file index (Jegou, Douze and Schmid, 2011).

Fitted centers partition the points into cells, and each point probes only its nearest cells. The
required number of probes depends on the data, so it is estimated from the cells that contain the
exact neighbors of a sample of points, found in one brute-force pass.

Nearby cells are grouped into blocks that each fit in one task. A point searches its local block
first. It is then shuffled once to each remote block that has cells to probe, which returns only
candidates that improve on the local results.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    row_number,
    sort_array,
    xxhash64,
)

from tallypoint import limits
from tallypoint.arguments import require_fraction, require_integer
from tallypoint.functions.draws import random_bucket, uniform
from tallypoint.kernels.block import positions_by_key, to_batch, to_finite_matrix
from tallypoint.kernels.nearest import distances
from tallypoint.kernels.neighbors import (
    RadiusSearch,
    Shortlists,
    find_k_nearest,
    group_nearby_centers,
    kth_neighbor_distance,
)
from tallypoint.operators.assignment import assign_clusters
from tallypoint.operators.centers import Centers, collect_centers
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.lloyd import lloyd_refine
from tallypoint.operators.points import get_dimension, sample_points
from tallypoint.settings import session_defaults
from tallypoint.storage.scratch import ScratchTable, materialize_union

_CANDIDATES_SCHEMA = (
    "point_id bigint, found array<struct<distance: double, neighbor_id: bigint>>"
)
_LOCAL_SEARCH_SCHEMA = (
    f"{_CANDIDATES_SCHEMA}, vector array<double>, cell int, block int, reach double, bound double, "
    "away array<int>"
)
_VECTOR_KEY_COLUMNS = ["vector_hash", "vector_check"]

# Without this, shuffle files from completed steps are not deleted until the driver runs GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MIN_MEAN_CELL_SIZE = 512
_TRAINING_POINTS_PER_CELL = 64
_TRAINING_ITERATIONS = 4
_RECALL_SAMPLE_SIZE = 1000
_MIN_BLOCK_ROWS = 4096
_NEARBY_CELLS_PER_PROBE = 16


class _BlockLayout(NamedTuple):
    """Mapping of blocks to cells and of cells to centers.

    ``blocks`` lists the cells in each block, and ``center_of`` maps a cell to its index in
    ``centers``. A cluster that is too large for one block is split across several cells.
    """

    centers: np.ndarray
    center_of: np.ndarray
    blocks: list[np.ndarray]

    def centers_at(self, cells: np.ndarray | list[int] | int) -> np.ndarray:
        return self.centers[self.center_of[cells]]


def nearest_neighbors(
    points: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    seed: int = 0,
    block_rows: int | None = None,
) -> DataFrame:
    """Return ``point_id, rank, neighbor_id, distance`` for each point's ``k`` nearest neighbors.

    If there are fewer than ``k`` other points, all of them are returned. Distances are exact, and
    ``recall`` is the approximate fraction of results that are true nearest neighbors. Duplicate
    vectors are neighbors at distance 0, and weights are ignored.

    Each task compares about ``block_rows`` points with up to twice as many, regardless of cell
    skew or duplicates. By default, blocks are as large as ``limits.MAX_TASK_VALUES`` allows,
    unless that would leave cores idle.

    The result is range-partitioned by ``point_id``.
    """
    require_integer("k", k, 1)
    require_fraction("recall", recall)
    if block_rows is not None:
        require_integer("block_rows", block_rows, 1)
    points = points.select(col("point_id").cast("bigint"), "vector")
    with session_defaults(points.sparkSession, _SHUFFLE_CLEANUP_CONF):
        candidate_dfs = _candidate_lists(points, k, recall, seed, block_rows)
        candidates = materialize_union(
            points.sparkSession, candidate_dfs, _CANDIDATES_SCHEMA
        )
    nearest = F.slice(sort_array(flatten(collect_list("found"))), 1, k + 1)
    neighbors = F.filter(
        nearest, lambda candidate: candidate["neighbor_id"] != col("point_id")
    )
    return (
        candidates.repartitionByRange("point_id")
        .groupBy("point_id")
        .agg(F.slice(neighbors, 1, k).alias("found"))
        .selectExpr("point_id", "posexplode(found) AS (place, one)")
        .selectExpr("point_id", "place + 1 AS rank", "one.neighbor_id", "one.distance")
    )


def _candidate_lists(
    points: DataFrame, k: int, recall: float, seed: int, block_rows: int | None
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate lists whose union covers each point and its neighbors."""
    hashed = points.withColumns(
        dict(zip(_VECTOR_KEY_COLUMNS, (xxhash64("vector"), F.hash("vector"))))
    )
    with ScratchTable() as duplicates_table, ScratchTable() as checkpoint:
        ids = checkpoint.replace(hashed.drop("vector"))
        lowest_ids = broadcast(duplicates_table.replace(_lowest_duplicate_ids(ids, k)))
        is_excess = expr("nvl(point_id > array_max(firsts), false)")
        excess_duplicates = ids.join(lowest_ids, _VECTOR_KEY_COLUMNS).filter(is_excess)
        num_points = ids.count() - excess_duplicates.count()
        candidates_sql = "transform(firsts, id -> struct(0D AS distance, id AS neighbor_id)) AS found"
        yield excess_duplicates.selectExpr("point_id", candidates_sql)
        if num_points < 2:
            return

        index_points = (
            hashed.join(lowest_ids, _VECTOR_KEY_COLUMNS, "left")
            .filter(~is_excess)
            .select(points.columns)
        )
        cells = _fit_cells(index_points, num_points, seed)
        index_points = checkpoint.replace(
            assign_clusters(index_points, cells).drop("distance")
        )
        cluster_ids, sizes = np.array(
            sorted(index_points.groupBy("cluster_no").count().collect())
        ).T
        cells = Centers(*(field[cluster_ids] for field in cells))
        min_probes = 1 + int(np.searchsorted(np.cumsum(np.sort(sizes)), k + 1))
        num_probes = max(
            min_probes,
            _estimate_num_probes(index_points, num_points, cells, k, recall, seed),
        )

        block_rows = block_rows or _choose_block_rows(
            index_points, num_points, cells.dimension, k
        )
        layout, assigned = _build_block_layout(index_points, cells, sizes, block_rows)
        search_local = partial(_search_local_block, layout, num_probes, k)
        local_results = checkpoint.replace(
            _apply_per_group(
                assigned, "block", layout.blocks, search_local, _LOCAL_SEARCH_SCHEMA
            )
        )
        yield from _visits(local_results, layout, k, 2 * block_rows, num_points)
        yield local_results.select("point_id", "found")


def _lowest_duplicate_ids(ids: DataFrame, k: int) -> DataFrame:
    """Return the ``k + 1`` lowest ids of each vector that occurs more than ``k + 1`` times.

    No neighbor list needs the remaining duplicates. If there are too many such vectors to
    broadcast, the less frequent ones are omitted and searched as usual.
    """
    max_vectors = max(1, limits.MAX_BROADCAST_VALUES.of(ids) // (k + 20))
    counts = ids.groupBy(_VECTOR_KEY_COLUMNS).count()
    frequent_vectors = counts.filter(
        col("count") > max(k + 1, ids.count() // max_vectors)
    )
    copy_no = row_number().over(
        Window.partitionBy(_VECTOR_KEY_COLUMNS).orderBy("point_id")
    )
    return (
        ids.join(broadcast(frequent_vectors), _VECTOR_KEY_COLUMNS, "left_semi")
        .withColumn("copy_no", copy_no)
        .filter(col("copy_no") <= k + 1)
        .groupBy(_VECTOR_KEY_COLUMNS)
        .agg(collect_list("point_id").alias("firsts"))
    )


def _fit_cells(points: DataFrame, num_points: int, seed: int) -> Centers:
    """Fit cell centers, choosing a count that balances cell lookup and in-cell search costs."""
    dimension = get_dimension(points)
    max_cells = max(1, limits.MAX_BROADCAST_VALUES.of(points) // dimension)
    num_cells = min(
        ceil(num_points / _MIN_MEAN_CELL_SIZE), 4 * isqrt(num_points), max_cells
    )
    initial_vectors = to_finite_matrix(
        sample_points(points, num_cells, num_points, seed).toArrow()["vector"]
    )
    initial_centers = Centers.numbered(initial_vectors, dimension).to_frame(
        points.sparkSession
    )
    sample = points.filter(
        uniform(seed, "point_id") < _TRAINING_POINTS_PER_CELL * num_cells / num_points
    )
    return collect_centers(
        lloyd_refine(
            sample, initial_centers, _TRAINING_ITERATIONS if num_cells > 1 else 0
        )
    )


def _estimate_num_probes(
    points: DataFrame, num_points: int, cells: Centers, k: int, recall: float, seed: int
) -> int:
    """Estimate how many cells to probe to reach ``recall``, using a sample's exact neighbors."""
    max_queries = limits.MAX_BROADCAST_VALUES.of(points) // max(cells.dimension, 2 * k)
    sample = sample_points(
        points, min(_RECALL_SAMPLE_SIZE, max(max_queries, 1)), num_points, seed + 1
    )
    queries = to_finite_matrix(sample.toArrow()["vector"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ids, dists = np.empty((len(queries), 0), np.int32), np.empty(
            (len(queries), 0)
        )
        for batch in batches:
            indices, batch_dists = find_k_nearest(
                queries, to_finite_matrix(batch["vector"]), k + 1
            )
            cell_ids = np.hstack([cell_ids, batch["cluster_no"].to_numpy()[indices]])
            dists = np.hstack([dists, batch_dists])
            nearest = dists.argsort(axis=1)[:, : k + 1]
            cell_ids, dists = (
                np.take_along_axis(arr, nearest, axis=1) for arr in (cell_ids, dists)
            )
        query_ids = np.arange(len(queries)).repeat(cell_ids.shape[1])
        yield to_batch(query=query_ids, cell=cell_ids.ravel(), distance=dists.ravel())

    rank = row_number().over(Window.partitionBy("query").orderBy("distance", "cell"))
    candidates = points.mapInArrow(
        search_partition, "query bigint, cell int, distance double"
    )
    # Skip the nearest match, which is the query point itself.
    ground_truth = (
        candidates.withColumn("place", rank)
        .filter(col("place") <= k + 1)
        .filter("place > 1")
    )
    probe_counts = []
    for query_id, cell_ids in (
        ground_truth.groupBy("query").agg(collect_list("cell")).collect()
    ):
        cell_dists = distances(cells.vectors, queries[query_id])
        neighbor_cell_dists = cell_dists[np.searchsorted(cells.numbers, cell_ids)]
        probe_counts.extend(
            np.searchsorted(np.sort(cell_dists), neighbor_cell_dists, side="right")
        )
    return int(np.quantile(probe_counts, recall, method="higher"))


def _choose_block_rows(
    points: DataFrame, num_points: int, dimension: int, k: int
) -> int:
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    max_rows = limits.MAX_TASK_VALUES.of(points) // (dimension + 2 * (k + 1) + 4)
    return max(1, min(max_rows, max(_MIN_BLOCK_ROWS, num_points // parallelism)))


def _build_block_layout(
    points: DataFrame, cells: Centers, sizes: np.ndarray, block_rows: int
) -> tuple[_BlockLayout, DataFrame]:
    """Build blocks of up to about ``block_rows`` and assign each point a ``cell`` and ``block``."""
    spark = points.sparkSession
    num_splits = -(-sizes // block_rows)
    cell_to_center = np.arange(cells.size).repeat(num_splits)
    blocks = group_nearby_centers(
        cells.vectors[cell_to_center], (sizes / num_splits)[cell_to_center], block_rows
    )
    cell_ranges = zip(cells.numbers, np.cumsum(num_splits) - num_splits, num_splits)
    cell_ranges = rows_to_df(spark, cell_ranges, "cluster_no int, first int, parts int")
    cell_to_block = (
        (cell, block_no) for block_no, block in enumerate(blocks) for cell in block
    )
    cell_to_block = rows_to_df(spark, cell_to_block, "cell int, block int")
    cell = col("first") + random_bucket(col("parts"), 0, "point_id", "cluster_no").cast(
        "int"
    )
    assigned = points.join(broadcast(cell_ranges), "cluster_no").withColumn(
        "cell", cell
    )
    assigned = assigned.join(broadcast(cell_to_block), "cell").select(
        "point_id", "vector", "cell", "block"
    )
    return _BlockLayout(cells.vectors, cell_to_center, blocks), assigned


def _visits(
    local_results: DataFrame,
    layout: _BlockLayout,
    k: int,
    queries_per_tile: int,
    num_points: int,
) -> Iterator[DataFrame]:
    """Yield the neighbor candidates found in remote blocks.

    A tile pairs one block with about ``queries_per_tile`` query points. Tiles run in batches of
    about ``num_points`` rows, which keeps shuffle files proportional to the input size no matter
    how many blocks each point probes.
    """
    spark = local_results.sparkSession
    queries = local_results.selectExpr(
        "point_id", "vector", "reach", "bound", "explode(away) AS block"
    )
    index_points = local_results.select("point_id", "vector", "cell", "block")
    query_counts, block_sizes = (
        dict(df.groupBy("block").count().collect()) for df in (queries, index_points)
    )
    batch_rows = max(
        num_points, 2 * spark.sparkContext.defaultParallelism * queries_per_tile
    )
    batches, remaining_rows = [], 0
    for block in sorted(
        query_counts.keys() & block_sizes.keys(), key=query_counts.get, reverse=True
    ):
        num_splits = ceil(query_counts[block] / queries_per_tile)
        for split_no in range(num_splits):
            if remaining_rows <= 0:
                batches.append([])
                remaining_rows = batch_rows
            batches[-1].append((len(batches[-1]), block, split_no, num_splits))
            remaining_rows -= block_sizes[block] + query_counts[block] / num_splits
    is_in_tile = random_bucket(col("parts"), 0, "point_id", "block") == col("part")
    for batch in batches:
        tiles = broadcast(
            rows_to_df(spark, batch, "tile int, block int, part int, parts int")
        )
        tile_queries = queries.join(tiles, "block").filter(is_in_tile)
        batch_df = tile_queries.unionByName(
            index_points.join(tiles, "block"), allowMissingColumns=True
        )
        search_remote = partial(_search_remote_block, layout, k)
        yield _apply_per_group(
            batch_df.drop("block", "part", "parts"),
            "tile",
            batch,
            search_remote,
            _CANDIDATES_SCHEMA,
        )


def _apply_per_group(
    df: DataFrame,
    key: str,
    groups: list,
    search_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to each group without a sort. Column ``key`` indexes into ``groups``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            table = pa.Table.from_batches(buffered).combine_chunks()
            buffered.clear()
            yield from search_fn(table).to_batches(_MIN_BLOCK_ROWS)

    return df.repartitionById(len(groups), key).mapInArrow(process_partition, schema)


def _search_local_block(
    layout: _BlockLayout, probes: int, k: int, block: pa.Table
) -> pa.Table:
    """Find each point's ``k + 1`` nearest points in its own block, including the point itself.

    A point probes the cells whose centers are within its search radius (``reach``), which covers
    at least ``probes`` cells. ``away`` lists the remote blocks that contain such cells, and
    ``bound`` is the distance threshold for candidates from those blocks.
    """
    ids = block["point_id"].to_numpy()
    vectors = to_finite_matrix(block["vector"])
    cell_ids = block["cell"].to_numpy()
    rows_by_cell = dict(positions_by_key(cell_ids))
    radii = np.empty(len(ids))
    indices = np.full((len(ids), k + 1), -1)
    dists = np.full((len(ids), k + 1), np.inf)
    for cell, rows in rows_by_cell.items():
        cell_vectors = vectors[rows]
        deltas = layout.centers - layout.centers_at(cell)
        nearby = np.einsum("ij,ij->i", deltas, deltas).argsort()[
            : _NEARBY_CELLS_PER_PROBE * probes
        ]
        radii[rows] = kth_neighbor_distance(
            cell_vectors, layout.centers[nearby], min(probes, len(nearby))
        )
        nearest, nearest_dists = find_k_nearest(cell_vectors, cell_vectors, k + 1)
        indices[rows, : nearest.shape[1]], dists[rows, : nearest.shape[1]] = (
            rows[nearest],
            nearest_dists,
        )

    radius_search = RadiusSearch(vectors, radii)
    candidates = Shortlists(vectors, vectors, indices, dists)
    for cell, rows in zip(
        rows_by_cell, radius_search.holding_each(layout.centers_at(list(rows_by_cell)))
    ):
        candidates.offer(rows[cell_ids[rows] != cell], rows_by_cell[cell])

    queries_by_block = [
        radius_search.holding_any(layout.centers_at(cells)) for cells in layout.blocks
    ]
    queries_by_block[block["block"][0].as_py()] = np.empty(0, int)
    query_rows = np.concatenate(queries_by_block)
    remote_blocks = np.arange(len(queries_by_block), dtype=np.int32).repeat(
        list(map(len, queries_by_block))
    )
    return pa.table(
        {"point_id": ids, "found": _candidates_to_arrow(candidates, ids)}
        | {name: block[name] for name in ("vector", "cell", "block")}
        | {"reach": radii, "bound": candidates.bounds}
        | {
            "away": _to_list_array(
                np.bincount(query_rows, minlength=len(ids)),
                remote_blocks[query_rows.argsort()],
            )
        }
    )


def _search_remote_block(layout: _BlockLayout, k: int, tile: pa.Table) -> pa.Table:
    """Find each query's ``k`` nearest points within its ``bound``, omitting unmatched queries."""
    is_indexed = tile["cell"].is_valid().to_numpy()
    ids = tile["point_id"].to_numpy()
    vectors = to_finite_matrix(tile["vector"])
    cell_ids, radii, bounds = (
        tile[name].drop_null().to_numpy() for name in ("cell", "reach", "bound")
    )
    rows_by_cell = dict(positions_by_key(cell_ids))
    queries = vectors[~is_indexed]
    dists = bounds[:, None].repeat(k, axis=1)
    candidates = Shortlists(
        queries, vectors[is_indexed], np.full(dists.shape, -1), dists
    )
    for cell, rows in zip(
        rows_by_cell,
        RadiusSearch(queries, radii).holding_each(layout.centers_at([*rows_by_cell])),
    ):
        candidates.offer(rows, rows_by_cell[cell])
    result = pa.table(
        {
            "point_id": ids[~is_indexed],
            "found": _candidates_to_arrow(candidates, ids[is_indexed]),
        }
    )
    return result.filter((candidates.positions >= 0).any(axis=1))


def _candidates_to_arrow(candidates: Shortlists, ids: np.ndarray) -> pa.Array:
    is_valid = candidates.positions >= 0
    pairs = to_batch(
        distance=candidates.lengths[is_valid],
        neighbor_id=ids[candidates.positions[is_valid]],
    )
    return _to_list_array(is_valid.sum(axis=1), pairs.to_struct_array())


def _to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), values)
