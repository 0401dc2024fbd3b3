"""Near-duplicate document clustering with MinHash LSH, odd sketch filtering and exact verification.

Documents with identical shingle sets are collapsed up front, so exact duplicates need no
comparisons. A text is re-read only if its sketch matches another or its bucket is oversized.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallypoint.arguments import require_integer
from tallypoint.llm.components import connect_within_groups
from tallypoint.llm.crowds import candidate_groups
from tallypoint.llm.frames import (
    SMALL_SLICE_BYTES,
    Workspace,
    broadcast_if_small,
    apply_text_udf,
    to_struct_array,
    unique_column_name,
    materialize,
)
from tallypoint.llm.odd_sketches import OddSketcher
from tallypoint.llm.words import (
    RaggedArray,
    TokenizedTexts,
    splitmix64,
    sizes_to_offsets,
    hash_shingles,
)

_PROFILE = (
    "struct<n_shingles: bigint, set_sum: bigint, set_check: bigint,"
    " bands: array<bigint>, sketch: binary>"
)
_SET_ID = ["set_sum", "set_check"]
_COLUMNS_AT_ONCE = 8192

# Sets are bucketed into size tiers; sizes within a tier differ by less than this factor.
_TIER_RATIO = 1.01


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_rows: int = 256,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row.

    Words are split on ASCII whitespace and A-Z is lowercased. Two documents are linked if their
    sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.
    A shorter text is a single shingle; a null or empty text has none and is never linked.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Long texts are not truncated, and duplicate rows get identical results. A row with a null id is
    linked as usual, but is kept only if all ids in its cluster are null. Other columns are ignored.
    """
    clusters = _classify(docs, shingle_words, min_percent, block_rows)
    return clusters.select("doc.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_rows: int = 256,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_classes`` cluster, even with duplicate ids or rows.

    Rows are dropped without a shuffle as long as their keys are small enough to broadcast. Only
    rows that share both id and text are shuffled, to deduplicate them.
    """
    key_col = unique_column_name(docs, "doc")
    clusters = _classify(docs, shingle_words, min_percent, block_rows)
    representatives = (
        clusters.filter("kept").groupBy("component").agg(F.min("doc").alias(key_col))
    )
    key_status = (
        clusters.selectExpr(f"doc AS `{key_col}`", "1 AS n_rows", "false AS stays")
        .unionByName(
            representatives.selectExpr(f"`{key_col}`", "0 AS n_rows", "true AS stays")
        )
        .groupBy(key_col)
        .agg(expr("sum(n_rows) AS n_rows"), expr("bool_or(stays) AS stays"))
    )
    affected_keys = materialize(key_status.filter("NOT stays OR n_rows > 1"))
    keyed = docs.withColumn(key_col, _document_key())
    duplicate_keys = affected_keys.filter("stays")
    deduplicated = keyed.join(broadcast_if_small(affected_keys), key_col, "left_anti")
    if not duplicate_keys.isEmpty():
        duplicate_rows = keyed.join(
            broadcast_if_small(duplicate_keys), key_col, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    return hash_shingles(
        TokenizedTexts.of(pc.ascii_lower(texts)).hashed(), shingle_words
    ).distinct()


def similar_sets(payloads: list[bytes], min_percent: int) -> np.ndarray:
    """Return the adjacency matrix of similar sets, using a matrix product for exact intersections."""
    sizes = np.array([len(payload) // 8 for payload in payloads])
    sets = RaggedArray(
        np.frombuffer(b"".join(payloads), np.uint64), sizes_to_offsets(sizes)
    )
    _, shingle_ids, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = sets.owners[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_shared = (doc_freqs > 1).sum()
    for start in range(0, n_shared, _COLUMNS_AT_ONCE):
        incidence = np.zeros(
            (len(sizes), min(n_shared - start, _COLUMNS_AT_ONCE)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMNS_AT_ONCE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return 100 * intersections >= min_percent * (sizes[:, None] + sizes - intersections)


def meetings_in_reach(
    members: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Split a large group into size tiers; outliers (``is_stray``) probe only tiers they can match.

    Shingles unique to one member cannot be in any intersection, which bounds the size of the sets
    it can match at the threshold. Most outliers of a near-duplicate cluster have no eligible tier.
    """
    with_sizes = members.withColumn("size", expr("length(payload) div 8"))
    unshared_counts = (
        with_sizes.selectExpr("*", "explode(sequence(1, length(payload), 8)) AS at")
        .groupBy(expr("xxhash64(group, substring(payload, at, 8))"))
        .agg(expr("count(*) AS holders"), expr("max(if(is_stray, node, NULL)) AS node"))
        .filter("holders = 1 AND node IS NOT NULL")
        .groupBy("node")
        .agg(expr("count(*) AS unshared"))
    )
    tier_members = with_sizes.withColumn(
        "tier", xxhash64("group", floor(log(_TIER_RATIO, "size")))
    )
    tiers = tier_members.groupBy("group", "tier").agg(expr("min(size) AS smallest"))
    probes = (
        with_sizes.filter("is_stray")
        .join(broadcast_if_small(workspace.store(unshared_counts)), "node", "left")
        .join(broadcast_if_small(workspace.store(tiers)), "group")
        .withColumn("common", expr("size - nvl(unshared, 0)"))
        .filter(f"100 * common >= {min_percent} * (size + smallest - common)")
    )
    tier_members, probes = (
        side.selectExpr(
            "tier AS group", "node", "component", "payload", f"{is_probe} AS is_visitor"
        )
        for side, is_probe in ((tier_members, False), (probes, True))
    )
    return tier_members.unionByName(probes)


def _document_key() -> Column:
    """Build the join key with nullable fields, like a stored key, to avoid a cast and extra shuffle."""
    key = struct("doc_id", xxhash64(col("text").cast("string")))
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")


def _classify(
    docs: DataFrame, shingle_words: int, min_percent: int, block_rows: int
) -> DataFrame:
    require_integer("shingle_words", shingle_words, 1)
    require_integer("block_rows", block_rows, 2)
    sketcher = OddSketcher(min_percent / 100)
    texts = docs.select(_document_key().alias("doc"), "text")
    with Workspace() as workspace:
        profiles = workspace.store(_profiles(texts, shingle_words, sketcher))
        distinct_sets = workspace.store(
            profiles.filter("n_shingles > 0")
            .groupBy(*_SET_ID)
            .agg(
                F.min("row").alias("node"),
                F.min("doc.doc_id").alias("first_id"),
                *(first(name).alias(name) for name in ("doc", "bands", "sketch")),
            )
        )

        def with_text(nodes: DataFrame) -> DataFrame:
            doc_keys = distinct_sets.select("node", "doc").join(
                broadcast_if_small(nodes), "node"
            )
            node_texts = texts.join(
                broadcast_if_small(workspace.store(doc_keys), lit(4)), "doc"
            )
            return node_texts.dropDuplicates(["node"])

        def with_shingles(nodes: DataFrame) -> DataFrame:
            shingles = apply_text_udf(
                partial(_shingle_lists, width=shingle_words), "array<bigint>"
            )
            return with_text(nodes).select(*nodes.columns, shingles.alias("shingles"))

        bucket_entries = distinct_sets.select("node", explode("bands").alias("bucket"))
        groups = candidate_groups(
            bucket_entries, with_shingles, min_percent, block_rows, workspace
        )
        bucketed = workspace.store(
            groups.join(distinct_sets.selectExpr("node", "sketch payload"), "node")
        )
        match_sketches = partial(
            _similar_sketches, sketcher=sketcher, least=sketcher.lowest_estimate
        )
        candidates = connect_within_groups(
            bucketed, match_sketches, block_rows, workspace
        )

        full_set = apply_text_udf(
            lambda batch: shingle_sets(batch, shingle_words).to_binary(), "binary"
        )
        candidate_sets = with_text(candidates).select("component", "node", full_set)
        candidate_sets = workspace.store(
            candidate_sets.toDF("group", "node", "payload")
        )
        match_sets = partial(similar_sets, min_percent=min_percent)
        regroup_by_size = partial(
            meetings_in_reach, min_percent=min_percent, workspace=workspace
        )
        components = connect_within_groups(
            candidate_sets, match_sets, block_rows, workspace, regroup_by_size
        )

        nodes, components = distinct_sets.select(
            "node", "first_id", *_SET_ID
        ), broadcast_if_small(components)
        min_ids = (
            nodes.join(components, "node")
            .groupBy("component")
            .agg(expr("min(first_id) least"))
        )
        labeled_nodes = (
            nodes.join(components, "node", "left")
            .withColumn("component", coalesce("component", "node"))
            .join(broadcast_if_small(workspace.store(min_ids)), "component", "left")
        )
        clusters = profiles.join(labeled_nodes, _SET_ID, "left").selectExpr(
            "doc",
            "n_shingles",
            "coalesce(component, row) AS component",
            "coalesce(least, first_id, doc.doc_id) AS component_id",
        )
        return materialize(
            clusters.withColumn("kept", expr("doc.doc_id <=> component_id"))
        )


def _profiles(texts: DataFrame, shingle_words: int, sketcher: OddSketcher) -> DataFrame:
    """Compute each row's id, shingle count, 128-bit set fingerprint, LSH bands and odd sketch."""

    def profile_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_words)
        minhashes = sketcher.minhashes(sets)
        return to_struct_array(
            n_shingles=sets.sizes,
            set_sum=sets.sums(sets.values.view(np.int64)),
            set_check=sets.sums(splitmix64(sets.values).view(np.int64)),
            bands=pa.array(list(sketcher.bands(minhashes))),
            sketch=pa.array(map(bytes, sketcher.sketches(minhashes))),
        )

    profiled = texts.select(
        "doc",
        apply_text_udf(profile_batch, _PROFILE, SMALL_SLICE_BYTES).alias("profile"),
    )
    return profiled.select(
        monotonically_increasing_id().alias("row"), "doc", "profile.*"
    )


def _shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    sets = shingle_sets(texts, width)
    return pa.ListArray.from_arrays(sets.offsets, sets.values.view(np.int64))


def _similar_sketches(
    payloads: list[bytes], sketcher: OddSketcher, least: float
) -> np.ndarray:
    sketches = np.frombuffer(b"".join(payloads), np.uint64).reshape(len(payloads), -1)
    return sketcher.similarities(sketches) >= least
