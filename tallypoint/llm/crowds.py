"""Build candidate groups from MinHash LSH buckets, including heavily skewed ones.

Texts that share boilerplate hash to the same buckets without being near-duplicates, and comparing
all pairs would take quadratic time. Oversized buckets are regrouped with a prefix filter
(Chaudhuri, Ganti and Kaushik, 2006), which is exact: under a global shingle ordering, two sets that
meet the similarity threshold must share a shingle in their prefixes. Ordering by ascending
frequency fills each prefix with distinctive content rather than boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallypoint.llm.components import connected_components
from tallypoint.llm.frames import (
    Workspace,
    hot_key_condition,
    skew_aware_join,
    broadcast_with_code,
)


def candidate_groups(
    entries: DataFrame,
    with_shingles: Callable[[DataFrame], DataFrame],
    min_percent: int,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``group, node`` rows in which similar nodes that share a ``bucket`` share a group.

    Each bucket in ``entries`` with up to ``block_rows`` nodes becomes a group. Larger buckets that
    overlap are merged into connected components, whose members get a ``shingles`` array from
    ``with_shingles`` and are rebucketed by prefix. Buckets that are still oversized hold clusters
    of near-duplicates. Overlapping ones are merged into a single group to avoid comparing a member
    once per shingle.
    """
    band_groups, components = _split_buckets_by_size(entries, block_rows, workspace)
    if components is None:
        return band_groups
    prefixes = workspace.store(
        _prefix_buckets(with_shingles(components), min_percent, workspace)
    )
    prefix_groups, clusters = _split_buckets_by_size(prefixes, block_rows, workspace)
    groups = band_groups.unionByName(prefix_groups)
    if clusters is None:
        return groups
    return groups.unionByName(
        clusters.selectExpr("xxhash64(component) AS group", "node")
    )


def _split_buckets_by_size(
    entries: DataFrame, block_rows: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of small buckets and the connected components of any oversized ones.

    Singleton buckets are dropped, and small buckets with identical members form one group. A bucket
    with more than ``block_rows`` nodes is identified by its minimum node ID.
    """
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        when(count("*") > block_rows, F.min("node"))
        .otherwise(bit_xor(xxhash64("node")))
        .alias("group"),
    )
    shared_buckets = workspace.store(buckets.filter("size > 1"))
    is_large = col("size") > block_rows
    members = skew_aware_join(entries, shared_buckets, ["bucket"], "size")
    members = members.select("group", "node", is_large.alias("is_large")).distinct()
    if shared_buckets.filter(is_large).isEmpty():
        return members.drop("is_large"), None
    members = workspace.store(members)
    edges = members.filter("is_large").selectExpr("node", "group AS other")
    small_groups = members.filter("NOT is_large").drop("is_large")
    return small_groups, connected_components(edges, workspace)


def _prefix_buckets(
    shingle_sets: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Return ``node, bucket`` for each prefix shingle shared with another set in the component.

    A match requires ``min_percent`` of a set to overlap, which bounds the position of the first
    common shingle. Shingles unique to one set sort first and need no bucket. Frequent shingles sort
    last and are ranked map-side. Only the remaining shingles require a join.
    """
    shingle_sets = workspace.store(
        shingle_sets.selectExpr(
            "node",
            "transform(shingles, shingle -> xxhash64(component, shingle)) AS buckets",
            f"int(size(shingles) - ({min_percent}L * size(shingles) + 99) div 100 + 1) AS prefix",
        )
    )
    counts = (
        shingle_sets.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    counts = workspace.store(counts.filter("count > 1"))
    is_hot = hot_key_condition(counts, "count")
    ranked = _rank_frequent(
        shingle_sets, counts if is_hot is None else counts.filter(is_hot)
    )
    frequent_entries = ranked.select("node", explode("frequent").alias("bucket"))
    if is_hot is None:
        return frequent_entries
    rarest_first = sort_array(collect_list(struct("count", "bucket")))["bucket"]
    return (
        ranked.selectExpr(
            "node", "size(others) - prefix AS surplus", "explode(others) AS bucket"
        )
        .join(counts.filter(~is_hot), "bucket")
        .groupBy("node", "surplus")
        .agg(rarest_first.alias("shared"))
        .selectExpr(
            "node",
            "explode(slice(shared, 1, greatest(size(shared) - surplus, 0))) bucket",
        )
        .unionByName(frequent_entries)
    )


def _rank_frequent(shingle_sets: DataFrame, frequent_counts: DataFrame) -> DataFrame:
    """Return each set's ``frequent`` prefix buckets, and all its infrequent ones as ``others``."""
    table = frequent_counts.toArrow().sort_by("bucket")
    lookup = broadcast_with_code(
        shingle_sets.sparkSession, [c.to_numpy() for c in table.columns]
    )

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys, counts = lookup.value
        for batch in batches:
            frequent, others = [], []
            for buckets, prefix_length in zip(
                batch["buckets"], batch["prefix"].to_pylist()
            ):
                keys = np.sort(buckets.values)
                indices = np.searchsorted(hot_keys, keys)
                is_hot = indices < np.searchsorted(hot_keys, keys, side="right")
                others.append(keys[~is_hot])
                rarest_first = keys[is_hot][
                    counts[indices[is_hot]].argsort(kind="stable")
                ]
                frequent.append(rarest_first[: max(prefix_length - len(others[-1]), 0)])
            arrays = (
                pa.array(values, pa.list_(pa.int64())) for values in (frequent, others)
            )
            columns = [batch["node"], batch["prefix"], *arrays]
            yield pa.record_batch(columns, ["node", "prefix", "frequent", "others"])

    schema = "node bigint, prefix int, frequent array<bigint>, others array<bigint>"
    return shingle_sets.mapInArrow(rank_batches, schema)
