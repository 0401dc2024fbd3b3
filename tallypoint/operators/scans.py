"""Scans over points, with each pass shared by many clusterings.

A clustering, or model, belongs to one group of points. A pass sends the state of all models to
the tasks, reduces each task's points to a few partial rows per model and merges the partials. A
group may span any number of tasks, so its size does not matter. Models whose centers exceed
``limits.MAX_BROADCAST_VALUES`` take several passes, with the same results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallypoint import limits
from tallypoint.functions.evaluation import map_in_bursts
from tallypoint.functions.vectors import vector_sum
from tallypoint.kernels.block import PointBlock, positions_by_key, to_batch, to_matrix
from tallypoint.kernels.nearest import nearest, update_nearest_centers
from tallypoint.kernels.race import SeedingState, select_earliest_rows, time_to_finish
from tallypoint.kernels.tally import ClusterStats
from tallypoint.operators.centers import Centers, TooManyCenters
from tallypoint.operators.points import get_dimension, select_point_columns
from tallypoint.settings import session_defaults, get_shuffle_partitions
from tallypoint.storage import scratch

PACKED_SCHEMA = (
    "group_no bigint, point_id binary, copies binary, weight binary, vector binary"
)
_LEADER_SCHEMA = (
    "model bigint, time_left double, point_id bigint, copies bigint, weight bigint, "
    "vector array<double>"
)
_TALLY_SCHEMA = (
    "model bigint, position bigint, n bigint, weight bigint, moved bigint, distance_sum double, "
    "weighted_distance_sum double, squared_error double, vector_sum array<double>"
)
_BLOCK_ROWS = 10_000
_UNSORTED_GROUPS = 4

# Up to this many values in total, partial results are cheaper to collect than to shuffle first.
_FEW_VALUES = 250_000

# Number of coordinate differences that one thread can compute in a second or two.
_BRIEF_WORK = 10**9

# The driver evaluates every candidate for every seed, so long seeding runs use more passes instead.
_MOST_LEADERS = 8192

# Maximum number of tasks whose seed candidates are merged directly by a single task.
DIRECT_FAN_IN = 64

# Packed blocks reach Python twice as fast in small Arrow batches as in the default 64 MB.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2MB"}

Blocks = Iterable[tuple[int, PointBlock]]
Batches = Iterable[pa.RecordBatch]


class ModelKey(NamedTuple):
    """Identifies a clustering by its group of points and its run within that group."""

    group: int = 0
    run: int = 0


class TaskScan:
    """Scans the blocks held by a single task."""

    def __init__(self, blocks: Blocks):
        self._blocks = blocks

    @classmethod
    def of_table(cls, points: pa.Table) -> TaskScan:
        """Create a scan sorted by point id, so that sums do not depend on the input order."""
        return cls(
            list(_rows_to_blocks(points.sort_by("point_id").to_batches(_BLOCK_ROWS)))
        )

    def leaders(
        self, states: Mapping[ModelKey, SeedingState]
    ) -> dict[ModelKey, PointBlock]:
        """Return the top seed candidates for each model whose group has points in this task."""
        by_model = {}
        for model, block in self._visits(states):
            candidates = states[model].leaders(block)
            if model in by_model:
                candidates = states[model].leaders(by_model[model].joined(candidates))
            by_model[model] = candidates
        return by_model

    def tallies(
        self, centers: Mapping[ModelKey, np.ndarray], previous: np.ndarray | None = None
    ) -> dict[ModelKey, ClusterStats]:
        """Compute the cluster statistics of each model's points against its ``centers``."""
        totals = {
            model: ClusterStats.empty(vectors) for model, vectors in centers.items()
        }
        for model, block in self._visits(centers):
            totals[model] = totals[model].plus(
                ClusterStats.of(block, centers[model], previous)
            )
        return totals

    def _visits(
        self, models: Iterable[ModelKey]
    ) -> Iterator[tuple[ModelKey, PointBlock]]:
        models_by_group = defaultdict(list)
        for model in models:
            models_by_group[model.group].append(model)
        return (
            (model, block)
            for group, block in self._blocks
            for model in models_by_group[group]
        )


class SparkScan:
    """Scans a DataFrame, using one Spark action per pass.

    ``group`` is an SQL expression for a point's group number; by default, all are in group 0.
    """

    def __init__(self, frame: DataFrame, dimension: int, is_packed: bool):
        self._frame = frame
        self._dimension = dimension
        self._is_packed = is_packed
        # Getting the partition count of an arbitrary plan would run its shuffles an extra time.
        self._tasks = frame.rdd.getNumPartitions() if is_packed else None
        self._limit = limits.MAX_BROADCAST_VALUES.of(frame)
        self._page_size = max(self._limit // dimension, 1)

    @classmethod
    def once(cls, points: DataFrame, group: str | None = None) -> SparkScan:
        """Create a single-pass scan that reads the rows directly."""
        return cls(
            _select_points_with_group(points, group),
            get_dimension(points),
            is_packed=False,
        )

    @classmethod
    def of_packed(cls, packed: DataFrame, dimension: int) -> SparkScan:
        """Create a scan over the cached or stored result of ``pack_blocks``."""
        return cls(packed, dimension, is_packed=True)

    @classmethod
    @contextmanager
    def cached(
        cls, points: DataFrame, group: str | None = None, groups: int | None = None
    ) -> Iterator[SparkScan]:
        """Yield a multi-pass scan over the result of ``pack_blocks``, cached without a shuffle."""
        with scratch.cached(pack_blocks(points, group, groups)) as packed:
            yield cls.of_packed(packed, get_dimension(points))

    def map(self, function: Callable[[Blocks], Batches], schema: str) -> DataFrame:
        """Apply ``function`` to each partition's blocks and return the resulting rows."""
        to_blocks = _unpack_blocks if self._is_packed else _rows_to_blocks
        return self._frame.mapInArrow(
            lambda batches: function(to_blocks(batches)), schema
        )

    def collect(self, result: DataFrame) -> pa.Table:
        """Run the pass and collect ``result``, a bounded aggregate of the output of ``map``."""
        with session_defaults(
            result.sparkSession, _SMALL_BATCHES if self._is_packed else {}
        ):
            return result.toArrow()

    def count(self, group: int) -> int:
        """Return the number of rows in a group."""
        return (
            self._packed(group)
            .selectExpr("nvl(sum(length(point_id) div 8), 0)")
            .first()[0]
        )

    def leaders(
        self, states: Mapping[ModelKey, SeedingState]
    ) -> dict[ModelKey, PointBlock]:
        """Run ``TaskScan.leaders`` over all tasks, lowering candidate counts to fit the limit."""
        by_model = {}
        for models in self._passes(
            {model: len(state.vectors) for model, state in states.items()}
        ):
            by_model |= self._leaders({model: states[model] for model in models})
        return by_model

    def tallies(
        self, centers: Mapping[ModelKey, np.ndarray], previous: np.ndarray | None = None
    ) -> dict[ModelKey, ClusterStats]:
        """Run ``TaskScan.tallies`` over all tasks; ``previous`` centers must fit the limit."""
        if previous is not None and len(previous) > self._page_size:
            raise TooManyCenters(self._page_size)
        totals = {}
        for models in self._passes(
            {model: len(vectors) for model, vectors in centers.items()}
        ):
            totals |= self._tallies(
                {model: centers[model] for model in models}, previous
            )
        return totals

    def labels(self, centers: Centers) -> DataFrame:
        """Return ``point_id``, ``cluster_no`` and ``distance``, matching ``assign_clusters``."""
        cluster_nos, vectors = centers

        def label_block(block: PointBlock) -> pa.RecordBatch:
            position, distance = nearest(block.vector, vectors)
            cluster_no = cluster_nos[position]
            return to_batch(
                point_id=block.point_id, cluster_no=cluster_no, distance=distance
            )

        def label_partition(blocks: Blocks) -> Batches:
            return map_in_bursts(label_block, (block for _, block in blocks))

        labels = self.map(
            label_partition, "point_id bigint, cluster_no int, distance double"
        )
        return labels if centers.size else labels.limit(0)

    def _passes(self, center_counts: Mapping[ModelKey, int]) -> list[list[ModelKey]]:
        """Batch the models, in order, into passes within the limit. Oversized models run alone."""
        passes, capacity = [], -1
        for model, count in center_counts.items():
            if count > capacity:
                passes.append([])
                capacity = self._page_size
            passes[-1].append(model)
            capacity -= count
        return passes

    def _leaders(
        self, states: Mapping[ModelKey, SeedingState]
    ) -> dict[ModelKey, PointBlock]:
        models = list(states)
        values_per_row = self._dimension + 5
        max_candidates = min(
            1 + self._limit // len(states) // values_per_row, _MOST_LEADERS
        )
        for state in states.values():
            state.leader_count = min(state.leader_count, max_candidates)
        top_n = max(state.wanted_leaders for state in states.values())

        def select_partition_candidates(blocks: Blocks) -> Batches:
            for model, block in TaskScan(blocks).leaders(states).items():
                time_left = states[model].time_left(block)
                yield to_batch(
                    model=models.index(model), time_left=time_left, **block._asdict()
                )

        def select_block_candidates(
            block: PointBlock, point_states: np.ndarray
        ) -> pa.RecordBatch:
            times = time_to_finish(*point_states)
            indices = select_earliest_rows(block, times, top_n)
            return to_batch(
                model=0, time_left=times[indices], **block.take(indices)._asdict()
            )

        def combine(partials: DataFrame) -> DataFrame:
            # With many tasks, merge on a salted key first so no task receives every candidate.
            num_tasks = (
                self._tasks or partials.sparkSession.sparkContext.defaultParallelism
            )
            salted_keys = f"model, pmod(hash(point_id), {isqrt(num_tasks)})"
            for keys in (
                (salted_keys, "model") if num_tasks > DIRECT_FAN_IN else ("model",)
            ):
                rank = f"row_number() OVER (PARTITION BY {keys} ORDER BY time_left, point_id)"
                partials = partials.withColumn("place", expr(rank)).filter(
                    f"place <= {top_n}"
                )
            return partials

        if len(states[models[0]].vectors) > self._page_size:
            steps = states[models[0]].replays(self._page_size)
            partials = self._page_through(
                models[0].group, steps, select_block_candidates, _LEADER_SCHEMA
            )
        else:
            partials = self.map(select_partition_candidates, _LEADER_SCHEMA)
        collected = self._gather(
            partials, combine, models, len(states) * top_n * values_per_row
        )
        return {
            model: states[model].leaders(PointBlock.from_arrow(rows))
            for model, rows in collected
        }

    def _tallies(
        self, centers: Mapping[ModelKey, np.ndarray], previous: np.ndarray | None
    ) -> dict[ModelKey, ClusterStats]:
        models = list(centers)
        center_count = sum(map(len, centers.values()))

        def aggregate_partition(blocks: Blocks) -> Batches:
            for index, stats in enumerate(
                TaskScan(blocks).tallies(centers, previous).values()
            ):
                rows = to_batch(
                    model=index, position=np.arange(len(stats.n)), **stats._asdict()
                )
                yield rows.filter(stats.n > 0)

        def combine(partials: DataFrame) -> DataFrame:
            return partials.groupBy("model", "position").agg(
                *(expr(f"sum({name}) AS {name}") for name in ClusterStats._fields[:-1]),
                vector_sum("vector_sum", self._dimension).alias("vector_sum"),
            )

        if center_count > self._page_size:
            steps = (
                partial(
                    _match_page,
                    centers[models[0]][offset : offset + self._page_size],
                    offset,
                )
                for offset in range(0, center_count, self._page_size)
            )
            partials = self._page_through(
                models[0].group, steps, _tally_matches, _TALLY_SCHEMA
            )
        else:
            partials = self.map(aggregate_partition, _TALLY_SCHEMA)
        totals = {
            model: ClusterStats.empty(vectors) for model, vectors in centers.items()
        }
        values_per_task = center_count * (self._dimension + 8)
        for model, rows in self._gather(partials, combine, models, values_per_task):
            sums = (rows[name].to_numpy() for name in ClusterStats._fields[:-1])
            collected = ClusterStats(*sums, to_matrix(rows["vector_sum"]))
            totals[model] = collected.summed_at(
                rows["position"].to_numpy(), centers[model]
            )
        return totals

    def _packed(self, group: int) -> DataFrame:
        group_column = "group_no" if "group_no" in self._frame.columns else None
        packed = (
            self._frame if self._is_packed else pack_blocks(self._frame, group_column)
        )
        return packed.filter(f"group_no = {group}")

    def _page_through(
        self, group: int, steps: Iterable[Callable], finalize: Callable, schema: str
    ) -> DataFrame:
        """Process a model too large for one pass; each step updates two state values per point."""
        state_df = self._packed(group).withColumn("state", lit(None).cast("binary"))
        for step in steps:
            update_partition = partial(map_in_bursts, partial(_update_states, step))
            state_df = scratch.eager_checkpoint(
                state_df.mapInArrow(update_partition, state_df.schema)
            )

        def finalize_partition(batches: Batches) -> Batches:
            return (
                finalize(*pair)
                for batch in batches
                for pair in _unpack_blocks_with_states(batch)
            )

        return state_df.mapInArrow(finalize_partition, schema)

    def _gather(
        self,
        partials: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        models: list[ModelKey],
        values_per_task: int,
    ) -> Iterator[tuple[ModelKey, pa.Table]]:
        """Collect partial results, first merging them in a shuffle unless known to be small."""
        collect_threshold = min(_FEW_VALUES, self._limit)
        skip_shuffle = (
            self._tasks is not None
            and self._tasks * values_per_task <= collect_threshold
        )
        rows = self.collect(partials if skip_shuffle else combine(partials))
        for model_index, row_indices in positions_by_key(rows["model"].to_numpy()):
            yield models[model_index], rows.take(row_indices)


Scan = TaskScan | SparkScan


@contextmanager
def scan_summary(
    summary: DataFrame, most_rows: int, most_distances: int, group: str | None = None
) -> Iterator[Scan]:
    """Materialize a summary of at most ``most_rows`` points and yield a multi-pass scan over it.

    The summary is collected to the driver if that bound fits the broadcast limit and the work, up
    to ``most_distances`` distance computations, is cheap. Otherwise it is repartitioned and cached.
    """
    dimension = get_dimension(summary)
    fits_on_driver = most_rows * (dimension + 4) <= limits.MAX_BROADCAST_VALUES.of(
        summary
    )
    if fits_on_driver and most_distances * dimension <= _BRIEF_WORK:
        yield TaskScan.of_table(_select_points_with_group(summary, group).toArrow())
    else:
        num_partitions = get_shuffle_partitions(summary.sparkSession)
        with SparkScan.cached(
            summary.repartition(num_partitions, "point_id"), group
        ) as scan:
            yield scan


def pack_blocks(
    points: DataFrame, group: str | None = None, groups: int | None = None
) -> DataFrame:
    """Pack points into one row of raw arrays per block, which NumPy can read without conversion.

    A block holds one group. Unless the number of ``groups`` is known to be small, each partition
    is sorted by group so that blocks stay large.
    """

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [
                {"group_no": group_no}
                | dict(zip(PointBlock._fields, map(np.ndarray.tobytes, block)))
                for group_no, block in _rows_to_blocks([batch])
            ]
        )

    df = _select_points_with_group(points, group)
    if group and (groups is None or groups > _UNSORTED_GROUPS):
        df = df.sortWithinPartitions("group_no")
    return df.mapInArrow(
        lambda batches: map_in_bursts(pack_batch, batches), PACKED_SCHEMA
    )


def _select_points_with_group(points: DataFrame, group: str | None) -> DataFrame:
    if group is None:
        return select_point_columns(points)
    return select_point_columns(points, f"bigint({group}) AS group_no")


def _rows_to_blocks(batches: Batches) -> Blocks:
    for batch in batches:
        block = PointBlock.from_arrow(batch)
        if "group_no" not in batch.schema.names:
            yield 0, block
            continue
        for group_no, indices in positions_by_key(batch["group_no"].to_numpy()):
            yield group_no, block if len(indices) == block.size else block.take(indices)


def _unpack_blocks(batches: Batches) -> Blocks:
    for batch in batches:
        for row in range(batch.num_rows):
            *int_buffers, vector_buffer = (
                batch[name][row].as_buffer() for name in PointBlock._fields
            )
            point_id, copies, weight = (
                np.frombuffer(buffer, np.int64) for buffer in int_buffers
            )
            vector = np.frombuffer(vector_buffer).reshape(len(point_id), -1)
            yield batch["group_no"][row].as_py(), PointBlock(
                point_id, copies, weight, vector
            )


def _unpack_blocks_with_states(
    batch: pa.RecordBatch,
) -> Iterator[tuple[PointBlock, np.ndarray | None]]:
    for (_, block), state in zip(_unpack_blocks([batch]), batch["state"]):
        yield block, (
            np.frombuffer(state.as_buffer()).reshape(2, -1) if state.is_valid else None
        )


def _update_states(step: Callable, batch: pa.RecordBatch) -> pa.RecordBatch:
    states = [
        np.array(step(*pair), float).tobytes()
        for pair in _unpack_blocks_with_states(batch)
    ]
    return batch.drop_columns("state").append_column(
        "state", pa.array(states, pa.binary())
    )


def _match_page(
    page: np.ndarray, first: int, block: PointBlock, best: np.ndarray | None
) -> np.ndarray:
    return update_nearest_centers(block.vector, page, first, best)


def _tally_matches(block: PointBlock, matches: np.ndarray) -> pa.RecordBatch:
    positions, inverse = np.unique(matches[0].astype(np.int64), return_inverse=True)
    stats = ClusterStats.per_point(block, matches[1]).summed_at(
        inverse, block.vector[: len(positions)]
    )
    return to_batch(model=0, position=positions, **stats._asdict())
