"""Exact and near-duplicate line removal across a corpus, keeping the first occurrence.

Implemented entirely with DataFrame expressions. Lines are first joined on their segment hashes,
and text is fetched and compared only for lines that share a segment with another line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    crc32,
    explode,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallypoint.arguments import require_integer
from tallypoint.llm.edit_distance import (
    MAX_EDITS,
    encode_fixed_width,
    substring_selections,
)
from tallypoint.llm.edit_join import find_near_duplicate_lines
from tallypoint.llm.frames import (
    Workspace,
    bind_once,
    hot_key_condition,
    skew_aware_join,
    with_hash_join_hint,
    salted_join,
    unique_column_name,
    materialize,
)

_LINE_KEY_COLUMNS = ["line_hash", "line_check"]
_MAX_ID = 2**63 - 1


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, block_rows: int = 128
) -> DataFrame:
    """Remove duplicate lines from ``text``; count them in ``n_exact_lines`` and ``n_near_lines``.

    Lines are split on ``\\n``, trimmed for comparison, and ordered by ``doc_id`` and position. A
    line is removed if it equals an earlier line, or if both have at least ``min_length`` characters
    and a Levenshtein distance of at most ``max_edits``. Blank lines and null or empty texts are
    preserved. Long texts and lines are compared without truncation.

    Rows with a null id sort last, different texts with the same id are ordered by hash, and
    duplicate rows get identical results. The two counts overwrite columns of the same names.
    """
    removed_col = unique_column_name(docs, "removed")
    annotated = _with_removed_lines(
        docs, removed_col, max_edits, min_length, block_rows
    )
    counts = {
        name: coalesce(col(removed_col)[name], lit(0))
        for name in ("n_exact_lines", "n_near_lines")
    }
    return annotated.withColumns(counts).drop(removed_col)


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, block_rows: int = 128
) -> DataFrame:
    """Like ``dedup_lines``, but omit the counts and drop documents that lose all non-blank lines."""
    removed_col = unique_column_name(docs, "removed")
    annotated = _with_removed_lines(
        docs, removed_col, max_edits, min_length, block_rows
    )
    return annotated.filter(~col(removed_col)["is_all"].eqNullSafe(True)).drop(
        removed_col
    )


def _with_removed_lines(
    docs: DataFrame, removed_col: str, max_edits: int, min_length: int, block_rows: int
) -> DataFrame:
    require_integer("max_edits", max_edits, 0)
    require_integer("min_length", min_length, max_edits + 1)
    require_integer("block_rows", block_rows, 1)
    if max_edits > MAX_EDITS:
        raise ValueError(f"max_edits must be at most {MAX_EDITS}, got {max_edits}")
    lines = _explode_lines(docs)
    key_col = unique_column_name(docs, "doc")
    with Workspace() as workspace:
        hashed_lines = workspace.store(_hashed(lines, max_edits, min_length))
        duplicate_groups = workspace.store(_find_duplicate_lines(hashed_lines))
        probe_lines = _drop_exact_duplicates(
            hashed_lines.filter("is_long"), duplicate_groups
        )
        candidate_hashes = _find_candidate_lines(probe_lines, max_edits, workspace)
        candidates = (
            lines.join(
                with_hash_join_hint(workspace.store(candidate_hashes), 1),
                "line_hash",
                "left_semi",
            )
            .groupBy("line")
            .agg(F.min("place").alias("place"))
            .filter(length("line") >= min_length)
        )
        near_duplicates = find_near_duplicate_lines(
            candidates, max_edits, block_rows, workspace
        )
        occurrences = skew_aware_join(
            hashed_lines, duplicate_groups, _LINE_KEY_COLUMNS, "n"
        )
        exact_duplicates = (
            occurrences.filter("place > first").select("place").distinct()
        )
        duplicates = exact_duplicates.withColumn("is_near", lit(False)).unionByName(
            near_duplicates.withColumn("is_near", lit(True))
        )
        summary = struct(
            sort_array(collect_list("place.line_no")).alias("line_nos"),
            count_if(~col("is_near")).alias("n_exact_lines"),
            count_if("is_near").alias("n_near_lines"),
            (count("*") == F.max("place.n_lines")).alias("is_all"),
        )
        doc_key = struct("place.doc_id", "place.text_hash").alias(key_col)
        doc_summaries = materialize(
            duplicates.groupBy(doc_key).agg(summary.alias(removed_col))
        )
    line_nos = col(removed_col)["line_nos"]
    doc_summaries = with_hash_join_hint(doc_summaries, 8 + size(line_nos))
    annotated = (
        docs.withColumn(key_col, _document_key())
        .join(doc_summaries, key_col, "left")
        .drop(key_col)
    )
    return annotated.withColumn(
        "text", _remove_lines(col("text").cast("string"), line_nos)
    )


def _document_key() -> Column:
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    text_hash = xxhash64(col("text").cast("string"))
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a ``place`` struct that sorts in corpus order."""
    raw_lines = split(col("text").cast("string"), "\n")
    trimmed = transform(raw_lines, lambda line: btrim(line, lit(" \t\r\v\f")))
    keyed = docs.select(_document_key().alias("doc"), trimmed.alias("lines"))
    with_counts = keyed.withColumn("n_lines", size(array_remove("lines", "")))
    lines = with_counts.select(
        "doc", "n_lines", posexplode_outer("lines").alias("line_no", "line")
    )
    return lines.filter(col("line") != "").select(
        struct("doc.doc_id", "doc.text_hash", "line_no", "n_lines").alias("place"),
        "line",
        xxhash64("line").alias("line_hash"),
    )


def _hashed(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Hash each line to a 96-bit id and ``keys``: its segment keys followed by its probe keys."""
    encoded = col("wide")
    keys = [
        selection.key(encoded)
        for selection in substring_selections(max_edits, longer_too=False)
    ]
    return lines.withColumn("wide", encode_fixed_width(col("line"))).select(
        "place",
        "line_hash",
        crc32(col("line").cast("binary")).alias("line_check"),
        (length(encoded) >= 4 * min_length).alias("is_long"),
        array(*keys).alias("keys"),
    )


def _find_duplicate_lines(hashed_lines: DataFrame) -> DataFrame:
    line_stats = hashed_lines.groupBy(*_LINE_KEY_COLUMNS).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    return line_stats.filter("n > 1")


def _drop_exact_duplicates(
    hashed_lines: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Drop exact duplicates before probing the index; the first occurrence finds the same matches.

    If the duplicate groups are too large to broadcast, less frequent lines keep their duplicates.
    This does not affect the result.
    """
    is_hot = hot_key_condition(duplicate_groups, "n")
    lookup = broadcast(
        duplicate_groups if is_hot is None else duplicate_groups.filter(is_hot)
    )
    return hashed_lines.join(lookup, _LINE_KEY_COLUMNS, "left").filter(
        "first IS NULL OR place = first"
    )


def _find_candidate_lines(
    hashed_lines: DataFrame, max_edits: int, workspace: Workspace
) -> DataFrame:
    """Return the hashes of lines in any candidate pair, without enumerating the pairs.

    The index is built from two lines per segment (min and max hash). Any other lines with that
    segment are still found because they also probe the index.
    """
    segments = hashed_lines.select(
        "line_hash", explode(F.slice("keys", 1, max_edits + 1)).alias("key")
    )
    index = segments.groupBy("key").agg(
        F.min("line_hash").alias("holder"),
        (F.min("line_hash") < F.max("line_hash")).alias("is_shared"),
    )
    probes = hashed_lines.select("line_hash", explode("keys").alias("key"))
    joined = salted_join(probes, workspace.store(index), "key", "line_hash", workspace)
    matches = joined.filter("is_shared OR line_hash != holder")
    return matches.select(
        explode(array("line_hash", "holder")).alias("line_hash")
    ).distinct()


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return when(line_nos.isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )
