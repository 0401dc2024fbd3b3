"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is a poor measure of whether a long document contains a
short item. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, here by powers of
two. Each partition is compared with document windows whose length is the partition's upper size
bound. If a document contains a fraction ``t`` of an item's shingles, contiguous or not, each hash
function produces a collision between the item and at least one window with probability above
``t / 3``, regardless of document length.

An item with fewer words than the shingle width is treated as a single shorter shingle. Such items
are partitioned separately and compared with document shingles of the same width.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tallypoint import limits
from tallypoint.arguments import require_fraction, require_integer
from tallypoint.llm.frames import (
    SMALL_SLICE_BYTES,
    RollingCheckpoint,
    apply_text_udf,
    broadcast_with_code,
    unique_column_name,
)
from tallypoint.llm.words import (
    RaggedArray,
    TokenizedTexts,
    minhash_multipliers,
    concat_ranges,
    hash_shingles,
)

_LEAK_TYPE = pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
_FILTER_SIZE = 2**20

# Scripts written without spaces between words, and their punctuation.
_UNSPACED_SCRIPTS = "Han Hiragana Katakana Thai Lao Khmer Myanmar Tibetan".split()
_UNSPACED = "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS)
_WIDE_PUNCTUATION = "\u3000、。〈〉《》「」『』【】〔〕！（），．：；？"


@dataclass(frozen=True)
class ContainmentSearch:
    """Configuration for the containment search.

    A document leaks an item if it contains at least ``min_percent`` of the item's distinct
    shingles. The default is 50% because changing one word removes five matching shingles from a
    short item. ``miss_chance`` bounds the false negative probability for a leak at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 50
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        require_integer("shingle_words", self.shingle_words, 1)
        require_fraction("miss_chance", self.miss_chance)
        if not 0 < self.min_percent <= 100:
            raise ValueError(
                f"min_percent must be above 0 and at most 100, got {self.min_percent}"
            )

    @property
    def hash_functions(self) -> int:
        return math.ceil(
            math.log(self.miss_chance) / math.log(1 - self.min_percent / 300)
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the sorted ``(item_id, containment)`` matches.

    Words are lowercased and stripped of surrounding punctuation before comparison. In scripts
    without spaces, such as Chinese or Thai, each character counts as a word. An item shorter than
    a shingle matches wherever all its words appear consecutively, so exclude items from
    ``benchmark`` that are too short to be evidence of a leak. Documents and items that are null or
    have no words never match, and long ones are not truncated. Duplicate items are reported once,
    and duplicate documents get identical results. The output columns overwrite existing columns
    with the same names.

    Documents are not shuffled. Items are broadcast in batches sized to fit
    ``limits.MAX_BROADCAST_VALUES``, and each batch requires one pass over the documents.
    """
    flagged_df = _with_leak_column(docs, benchmark, search, "leaks")
    return flagged_df.withColumn("contaminated", size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the columns unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_leak_column(docs, benchmark, search, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


class ItemIndex:
    """Search index over a batch of benchmark items, grouped by shingle width in words."""

    def __init__(self, items: pa.Table, search: ContainmentSearch):
        word_hashes = _hash_words(items["text"].combine_chunks())
        widths = np.minimum(word_hashes.sizes, search.shingle_words)
        self._by_width = {}
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            shingle_sets = hash_shingles(
                word_hashes.take(item_indices), width
            ).distinct()
            self._by_width[width] = _Ensemble(
                items["item_id"].take(item_indices).to_pylist(), shingle_sets, search
            )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return a list of ``(item_id, containment)`` matches for each text."""
        word_hashes = _hash_words(texts)
        leaks_by_doc = [[] for _ in range(len(texts))]
        for width, ensemble in self._by_width.items():
            for doc_idx, leak in ensemble.leaks(hash_shingles(word_hashes, width)):
                leaks_by_doc[doc_idx].append(leak)
        return pa.array(leaks_by_doc, pa.list_(_LEAK_TYPE))


class _Ensemble:
    """Shingle sets of benchmark items and their MinHash signatures, partitioned by set size."""

    def __init__(
        self,
        ids: list[int | None],
        shingle_sets: RaggedArray,
        search: ContainmentSearch,
    ):
        self._ids = ids
        self._sets = shingle_sets
        self._search = search
        self._multipliers = minhash_multipliers(search.hash_functions, search.seed)
        upper_bounds = 2 ** np.ceil(np.log2(shingle_sets.sizes)).astype(np.int64)
        self._partitions = {}
        for window_size in np.unique(upper_bounds).tolist():
            item_indices = np.flatnonzero(upper_bounds == window_size)
            windows, _ = _split_into_windows(self._sets.take(item_indices), window_size)
            # A single shingle is always the minimum, so one hash function gives no false negatives.
            multipliers = self._multipliers[: 1 if window_size == 1 else None]
            signatures = np.stack(
                [(windows * multiplier).min(axis=0) for multiplier in multipliers]
            )
            sort_order = signatures.argsort(axis=1)
            # A single prefilter lookup rejects most windows before the binary search.
            prefilter = np.zeros(_FILTER_SIZE, bool)
            prefilter[signatures >> 1 & _FILTER_SIZE - 1] = True
            sorted_hashes = np.take_along_axis(signatures, sort_order, axis=1)
            self._partitions[window_size] = (
                sorted_hashes,
                item_indices[sort_order].astype(np.int32),
                prefilter,
            )

    def leaks(
        self, docs: RaggedArray
    ) -> Iterator[tuple[int, tuple[int | None, float]]]:
        """Yield ``(doc_idx, (item_id, containment))`` for each candidate that meets the threshold.

        Candidates are verified by computing exact containment against the full document.
        """
        current_doc_idx, doc_shingles = None, None
        for doc_idx, item_idx in zip(
            *np.divmod(self._candidates(docs), len(self._ids))
        ):
            if doc_idx != current_doc_idx:
                current_doc_idx = doc_idx
                doc_shingles = np.sort(docs.run(doc_idx))
            item_shingles = self._sets.run(item_idx)
            overlap = (
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            ).sum()
            if 100 * overlap >= self._search.min_percent * len(item_shingles):
                yield doc_idx, (self._ids[item_idx], overlap / len(item_shingles))

    def _candidates(self, docs: RaggedArray) -> np.ndarray:
        """Return the sorted pairs in which a document window and an item share a MinHash value.

        Each pair is encoded as ``doc_idx * num_items + item_idx``.
        """
        pairs = np.empty(0, np.int64)
        for window_size, (
            sorted_hashes,
            sorted_item_indices,
            prefilter,
        ) in self._partitions.items():
            windows, doc_indices = _split_into_windows(docs, window_size)
            permuted = np.empty_like(windows)
            for multiplier, item_hashes, item_indices in zip(
                self._multipliers, sorted_hashes, sorted_item_indices
            ):
                min_hashes = np.multiply(windows, multiplier, out=permuted).min(axis=0)
                prefilter_hits = np.flatnonzero(
                    prefilter.take(min_hashes >> 1 & _FILTER_SIZE - 1)
                )
                match_starts = np.searchsorted(item_hashes, min_hashes[prefilter_hits])
                match_counts = (
                    np.searchsorted(
                        item_hashes, min_hashes[prefilter_hits], side="right"
                    )
                    - match_starts
                )
                matched_docs = np.repeat(doc_indices[prefilter_hits], match_counts)
                pairs = np.union1d(
                    pairs,
                    matched_docs * len(self._ids)
                    + item_indices[concat_ranges(match_starts, match_counts)],
                )
        return pairs


def _with_leak_column(
    docs: DataFrame, benchmark: DataFrame, search: ContainmentSearch, output_col: str
) -> DataFrame:
    items_df = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("string")
    )
    items_df = items_df.filter(col("text").isNotNull()).distinct()
    estimated_values = (
        items_df.agg(F.sum(octet_length("text") / 2 + search.hash_functions)).first()[0]
        or 1
    )
    num_batches = math.ceil(estimated_values / limits.MAX_BROADCAST_VALUES.of(docs))
    checkpoint = RollingCheckpoint()
    for batch_idx in range(num_batches):
        batch_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_batches) == batch_idx
        )
        leaks = _find_leaks(docs, ItemIndex(batch_df.toArrow(), search))
        if batch_idx:
            docs = checkpoint.store(docs)
            leaks = concat(output_col, leaks)
        docs = docs.withColumn(output_col, explode(array(sort_array(leaks))))
    return docs


def _find_leaks(docs: DataFrame, index: ItemIndex) -> Column:
    broadcast_index = broadcast_with_code(docs.sparkSession, index)
    return apply_text_udf(
        lambda texts: broadcast_index.value.leaks(texts),
        "array<struct<item_id: bigint, containment: double>>",
        SMALL_SLICE_BYTES,
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    spaced_texts = pc.replace_substring_regex(
        texts, f"([{_UNSPACED}])|[{_WIDE_PUNCTUATION}]", r" \1 "
    )
    return TokenizedTexts.of(spaced_texts).normalized().hashed()


def _split_into_windows(
    hashes: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each row of ``hashes`` into windows of ``width`` 32-bit hashes.

    Return a matrix with one column per window, and the source row index of each window. The last
    window of each row is padded by repeating its final value.
    """
    window_counts = -(-hashes.sizes // width)
    row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = hashes.offsets[row_indices] + width * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    positions = np.minimum(
        starts + np.arange(width)[:, None], hashes.offsets[row_indices + 1] - 1
    )
    return ((hashes.values >> np.uint64(32)).astype(np.uint32) | 1)[
        positions
    ], row_indices
