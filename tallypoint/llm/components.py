"""Connected components from an edge table, or within groups without materializing every edge."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallypoint import limits
from tallypoint.llm.frames import Workspace, broadcast_if_small

# Maps a list of member payloads to their square adjacency matrix.
Comparison = Callable[[list[bytes]], np.ndarray]

_BLOCK_BYTES = 4 * 2**20


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, component`` for every endpoint in the materialized ``edges_df`` (``node, other``).

    A component's id is one of its nodes. Every node merges with a random neighbor (local
    contraction; Lacki, Mirrokni and Wlodarczyk, 2018) until the remaining edges fit in one task.
    """
    contractions = []
    while 2 * edges_df.count() > limits.MAX_TASK_VALUES.of(edges_df):
        endpoints_df = edges_df.select(
            explode(array("node", "other")).alias("end"), "node", "other"
        )
        neighbors_df = endpoints_df.select(
            "end", explode(array("node", "other")).alias("neighbour")
        )
        representative = min_by(
            "neighbour", xxhash64("neighbour", lit(len(contractions)))
        )
        contraction_df = workspace.store(
            neighbors_df.groupBy(col("end").alias("node")).agg(
                representative.alias("component")
            )
        )
        contractions.append(contraction_df)
        for _ in range(2):
            edges_df = edges_df.join(contraction_df, "node").selectExpr(
                "other AS node", "component AS other"
            )
        canonical_df = edges_df.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges_df = workspace.store(canonical_df.filter("node < other").distinct())
    labels_df = workspace.store(
        edges_df.coalesce(1).mapInArrow(
            _label_local_components, "node bigint, component bigint"
        )
    )
    for contraction_df in reversed(contractions):
        resolved_df = contraction_df.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = workspace.store(
            resolved_df.selectExpr("node", "nvl(final, component) AS component")
        )
    return labels_df


def every_meeting(members: DataFrame) -> DataFrame:
    """Emit every member as a build-side row, and ``is_stray`` members also as probe rows (``is_visitor``)."""
    probe_flags = array_distinct(array(lit(False), "is_stray"))
    return members.withColumn("is_visitor", explode(probe_flags))


def connect_within_groups(
    members: DataFrame,
    compare: Comparison,
    block_rows: int,
    workspace: Workspace,
    meetings_of: Callable[[DataFrame], DataFrame] = every_meeting,
) -> DataFrame:
    """Return the components of an all-pairs comparison within each group, without materializing pairs.

    ``members`` is a materialized table of ``group, node, payload``. A task compares one or two blocks
    of about ``block_rows`` members and emits fewer edges than it has members. A larger group is
    hash-partitioned into blocks twice, which connects most of a group of near-duplicates at linear
    cost. Only members outside its largest component are then compared with its other blocks, or with
    a subset that ``meetings_of`` can prove sufficient. Isolated nodes are omitted.
    """
    block_counts_df = members.groupBy("group").agg(
        _block_count(lit(True), block_rows).alias("blocks")
    )
    block_counts_df = broadcast_if_small(
        workspace.store(block_counts_df.filter("blocks > 1"))
    )
    block_ids = array_distinct(
        array(_assign_block("blocks", 0), _assign_block("blocks", 1) + col("blocks"))
    )
    blocked_df = members.join(block_counts_df, "group", "left").withColumn(
        "tile", explode(block_ids)
    )
    edges_df = workspace.store(_spanning_edges(blocked_df, compare))
    labels_df = connected_components(edges_df, workspace)
    if block_counts_df.isEmpty():
        return labels_df

    large_groups_df = members.join(block_counts_df, "group", "semi").join(
        broadcast_if_small(labels_df), "node", "left"
    )
    large_groups_df = workspace.store(
        large_groups_df.withColumn("component", coalesce("component", "node"))
    )
    component_sizes_df = large_groups_df.groupBy("group", "component").count()
    largest_components_df = component_sizes_df.groupBy("group").agg(
        expr("max(struct(count, component)).component AS main")
    )
    annotated_df = large_groups_df.join(
        broadcast_if_small(workspace.store(largest_components_df)), "group"
    )
    candidates_df = meetings_of(
        annotated_df.withColumn("is_stray", expr("component != main"))
    )
    extra_edges_df = workspace.store(
        _spanning_edges(
            _build_block_pairs(candidates_df, block_rows, workspace), compare
        )
    )
    return connected_components(edges_df.unionByName(extra_edges_df), workspace)


def _build_block_pairs(
    candidates_df: DataFrame, block_rows: int, workspace: Workspace
) -> DataFrame:
    """Pair every probe-side (``is_visitor``) block with every build-side block in the same group."""
    is_probe = col("is_visitor")
    block_counts_df = candidates_df.groupBy("group").agg(
        _block_count(is_probe, block_rows).alias("rows"),
        _block_count(~is_probe, block_rows).alias("columns"),
    )

    def assign_or_replicate(is_partitioned: Column, block_count_col: str) -> Column:
        all_blocks = sequence(lit(0), col(block_count_col) - 1)
        return explode(
            when(is_partitioned, array(_assign_block(block_count_col, 2))).otherwise(
                all_blocks
            )
        )

    return (
        candidates_df.join(
            broadcast_if_small(workspace.store(block_counts_df.filter("rows > 0"))),
            "group",
        )
        .withColumn("down", assign_or_replicate(is_probe, "rows"))
        .withColumn("across", assign_or_replicate(~is_probe, "columns"))
        .selectExpr(
            "group", "struct(down, across) AS tile", "component AS node", "payload"
        )
    )


def _block_count(condition: Column, block_rows: int) -> Column:
    blocks_by_bytes = F.sum(when(condition, length("payload"))) / _BLOCK_BYTES
    return ceil(greatest(count_if(condition) / block_rows, blocks_by_bytes)).cast("int")


def _assign_block(block_count_col: str, salt: int) -> Column:
    return pmod(xxhash64("node", "group", lit(salt)), col(block_count_col)).cast("int")


def _spanning_edges(members: DataFrame, compare: Comparison) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for tile in batch["members"]:
                nodes, payloads = tile.values.flatten()
                roots = min_reachable_nodes(
                    len(nodes), *np.nonzero(compare(payloads.to_pylist()))
                )
                pairs = np.stack([nodes.to_numpy(), nodes.to_numpy()[roots]])
                edges.append(pairs[:, pairs[0] != pairs[1]])
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["node", "other"]
            )

    grouped = members.repartition("group", "tile").groupBy("group", "tile")
    tiles_df = grouped.agg(collect_list(struct("node", "payload")).alias("members"))
    return tiles_df.select("members").mapInArrow(
        find_edges, "node bigint, other bigint"
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(
            np.concatenate(edges, axis=1).ravel(), return_inverse=True
        )
        roots = min_reachable_nodes(len(nodes), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
