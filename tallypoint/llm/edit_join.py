"""Find near-duplicates of earlier lines by edit distance, without enumerating all pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    isnull,
    left,
    length,
    lit,
    octet_length,
    pmod,
    reverse,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from tallypoint.functions.evaluation import with_pushdown_barrier
from tallypoint.llm.edit_distance import (
    SubstringSelection,
    banded_edit_distance,
    character_parity,
    common_prefix_length,
    encode_fixed_width,
    substring_selections,
)
from tallypoint.llm.frames import (
    Workspace,
    fits_broadcast_hash_table,
    salted_join,
    prevent_broadcast,
)

# A segment is a hot key if its lines fill more than this many blocks.
_HOT_KEY_BLOCKS = 8
_MAX_SPLITS = 8

# Upper bound on numeric values per lookup table row, used to estimate broadcast size.
_VALUES_PER_ROW = 10


def find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, block_rows: int, workspace: Workspace
) -> DataFrame:
    """Return the ``place`` of each distinct ``line`` within ``max_edits`` of an earlier line.

    Each line is first compared with the earliest line (lowest ``place``) of every matching segment,
    which resolves a cluster of near-duplicates in linear time. Only unmatched lines are then
    compared with the remaining candidates, block by block.
    """
    lines = workspace.store(lines.withColumn("parity", character_parity(col("line"))))
    probes = build_blocking_keys(
        lines, max_edits, _HOT_KEY_BLOCKS * block_rows, workspace
    )
    index = probes.filter("is_indexed")
    entry = struct("place", "parity", "line")
    stats = workspace.store(
        index.groupBy("key").agg(
            F.min("place").alias("first"),
            ceil((count("*") - 1) / block_rows).alias("blocks"),
        )
    )
    hits = workspace.store(
        _join_lookup_table(probes, stats, "key", workspace).filter("first < place")
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        has_match = exists(
            "entries", lambda other: _is_near_duplicate(other, max_edits)
        )
        flagged = candidates.select(
            "place", with_pushdown_barrier(has_match).alias("found")
        )
        return flagged.filter("found").select("place").distinct()

    lookup = lines.select(col("place").alias("first"), entry.alias("entry"))
    pairs = hits.select("place", "first").distinct()
    text_bytes = octet_length("entry.line")
    grouped = _join_lookup_table(
        pairs, lookup, "first", workspace, text_bytes=text_bytes
    ).groupBy("place")
    by_line = grouped.agg(collect_list("entry").alias("entries")).join(
        prevent_broadcast(lines), "place"
    )
    first_pass_matches = workspace.store(verify_candidates(by_line))

    indexed_lines = hits.filter("is_indexed").join(prevent_broadcast(lines), "place")
    block = pmod(xxhash64("place"), col("blocks")).alias("block")
    blocks = indexed_lines.groupBy("key", block).agg(
        collect_list(entry).alias("entries")
    )
    candidates = (
        hits.filter("blocks > 0")
        .join(prevent_broadcast(first_pass_matches), "place", "left_anti")
        .join(prevent_broadcast(lines), "place")
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .join(prevent_broadcast(workspace.store(blocks)), ["key", "block"])
    )
    return first_pass_matches.unionByName(verify_candidates(candidates))


def build_blocking_keys(
    lines: DataFrame, max_edits: int, hot_key_rows: int, workspace: Workspace
) -> DataFrame:
    """Return ``place, key, is_indexed`` rows in which near-duplicates probe each other's keys.

    Lines generated from one template share most of their segments. When more than ``hot_key_rows``
    lines share a segment, their common text is stripped and the remainder is segmented again.
    """
    remainders = lines.selectExpr(
        "place",
        "line AS rest",
        "0L AS key",
        "true AS is_indexed",
        "int(NULL) surplus",
        "0L AS n",
    )
    keyed = _explode_selections(remainders, max_edits)
    finalized = []
    for _ in range(_MAX_SPLITS):
        hot_keys = workspace.store(
            _find_splittable_hot_keys(keyed, max_edits, hot_key_rows)
        )
        if hot_keys.isEmpty():
            break
        finalized.append(
            _join_lookup_table(keyed, hot_keys, "key", workspace, "left_anti")
        )
        skewed_df = _join_lookup_table(keyed, hot_keys, "key", workspace)
        keyed = _explode_selections(
            _strip_shared_parts(skewed_df, workspace), max_edits
        )
    return reduce(DataFrame.unionByName, [*finalized, keyed]).select(
        "place", "key", "is_indexed"
    )


def _join_lookup_table(
    lines: DataFrame,
    lookup: DataFrame,
    join_key: str,
    workspace: Workspace,
    how: str = "inner",
    text_bytes: Column | int = 0,
) -> DataFrame:
    """Join a materialized lookup table on a possibly skewed key, by broadcast or salted join."""
    if fits_broadcast_hash_table(lookup, _VALUES_PER_ROW + lit(text_bytes) / 8):
        return lines.join(broadcast(lookup), join_key, how)
    return salted_join(lines, lookup, join_key, "place", workspace, how)


def _find_splittable_hot_keys(
    keyed: DataFrame, max_edits: int, hot_key_rows: int
) -> DataFrame:
    """Return hot keys with their line count ``n``, unless the last split only replicated the skew.

    That happens for near-duplicates with a few scattered edits, where most lines share any given
    segment.
    """
    sizes = (
        keyed.filter("is_indexed").groupBy("key", "parent").agg(count("*").alias("n"))
    )
    hot_keys = sizes.filter(col("n") > hot_key_rows)
    majority_counts = (
        hot_keys.filter("parent.n BETWEEN 1 AND 2 * n").groupBy("parent").count()
    )
    unsplittable = majority_counts.filter(col("count") > max_edits)
    return hot_keys.join(unsplittable, "parent", "left_anti").drop("parent")


def _explode_selections(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Explode each ``rest`` into one row per selection, restricted to its ``surplus`` if set."""
    options = lit(
        [
            list(option[:3])
            for option in substring_selections(max_edits, longer_too=True)
        ]
    )
    selection = SubstringSelection(
        *(col("option")[field] for field in range(3)), max_edits
    )
    start, size = selection.span(col("wide"))
    return (
        remainders.withColumn(
            "wide", with_pushdown_barrier(encode_fixed_width(col("rest")))
        )
        .withColumn("option", explode(options))
        .filter(isnull("surplus") | (col("surplus") == selection.surplus))
        .select(
            "place",
            "rest",
            struct("key", "n").alias("parent"),
            xxhash64("key", selection.key(col("wide"))).alias("key"),
            (col("is_indexed") & selection.is_own_segment).alias("is_indexed"),
            selection.surplus.alias("surplus"),
            start.alias("start"),
            size.alias("size"),
        )
    )


def _strip_shared_parts(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Remove the shared segment from each ``rest``, then the common prefix and suffix per key."""
    stripped = concat(left("rest", "start"), substr("rest", expr("start + size + 1")))
    remainders = workspace.store(
        df.withColumn("rest", stripped).drop("parent", "start", "size")
    )
    texts = {"prefix": col("rest"), "suffix": reverse("rest")}
    bounds = remainders.groupBy("key").agg(
        *(
            array(F.min(text), F.max(text)).alias(affix)
            for affix, text in texts.items()
        ),
        F.min(length("rest")).alias("shortest"),
    )
    affix_lengths = bounds.withColumns(
        {affix: common_prefix_length(col(affix)[0], col(affix)[1]) for affix in texts}
    )
    trim_expr = (
        "substr(rest, prefix + 1, length(rest) - least(prefix + suffix, shortest))"
    )
    joined = _join_lookup_table(
        remainders, workspace.store(affix_lengths), "key", workspace
    )
    return joined.withColumn("rest", expr(trim_expr))


def _is_near_duplicate(other: Column, max_edits: int) -> Column:
    parity_distance = bit_count(other["parity"].bitwiseXOR(col("parity")))
    distance = banded_edit_distance(other["line"], col("line"), max_edits)
    is_candidate = (other["place"] < col("place")) & (parity_distance <= 2 * max_edits)
    return when(is_candidate, distance <= max_edits).otherwise(False)
