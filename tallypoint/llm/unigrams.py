"""Word unigram model with exact counts, used as a baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from tallypoint import limits
from tallypoint.llm.frames import SLICE_BYTES, Workspace, slice_text_batches
from tallypoint.llm.words import TokenizedTexts, sizes_to_offsets

SMOOTHING = 0.1
LOOKUP_FIELDS = (
    "n_words: bigint, n_frequent: bigint, frequent_gain: double, others: array<string>"
)


class FrequentWords:
    """In-memory lookup of frequent words. A word's gain is its log odds against an unseen word."""

    def __init__(self, counts: pa.Table):
        self.words = counts["word"].combine_chunks()
        self._gains = np.append(np.log10(1 + counts["n"].to_numpy() / SMOOTHING), 0)

    def look_up(
        self, words: TokenizedTexts, positions: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return ``LOOKUP_FIELDS`` for each text: frequent-word totals and the remaining words.

        ``positions`` maps each vocabulary entry to its index in a list that starts with
        ``self.words``, or to -1 if it is missing.
        """
        codes = words.codes
        gains = self._gains[np.minimum(positions, len(self.words))].take(codes.values)
        is_other = gains == 0
        n_others = codes.sums(is_other)
        return {
            "n_words": codes.sizes,
            "n_frequent": codes.sizes - n_others,
            "frequent_gain": codes.sums(gains, np.float64),
            "others": pa.ListArray.from_arrays(
                sizes_to_offsets(n_others),
                words.vocabulary.take(codes.values[is_other]),
            ),
        }


class UnigramModel:
    """Unigram counts of all lowercased words in the training texts, plus one end token per text.

    The most frequent words are broadcast, up to ``limits.MAX_BROADCAST_VALUES``. The rest are
    joined to their documents, and none of them is frequent enough to skew the join.
    """

    def __init__(self, train_df: DataFrame, workspace: Workspace):
        partial_counts = train_df.select("text").mapInArrow(
            _count_words, "word string, n bigint"
        )
        # Tasks have already pre-aggregated their counts, so shuffle before Spark's partial aggregation.
        by_word = partial_counts.repartition("word").groupBy("word")
        counts = workspace.store(by_word.agg(F.sum("n").alias("n")))
        buckets = counts.groupBy(floor(log2("n"))).agg(
            F.min("n").alias("least"),
            F.sum("n").alias("tokens"),
            count("*").alias("words"),
            F.sum(2 + octet_length("word") / 8).alias("values"),
        )
        buckets = sorted(buckets.collect(), key=lambda bucket: -bucket.least)
        budget = limits.MAX_BROADCAST_VALUES.of(train_df)
        is_frequent = lit(False)
        for bucket in buckets:
            if (budget := budget - bucket["values"]) >= 0:
                is_frequent = col("n") >= bucket.least
        self.frequent = FrequentWords(counts.filter(is_frequent).toArrow())
        self._rare = counts.filter(~is_frequent)
        self._ends = train_df.count()
        self._tokens = self._ends + sum(bucket.tokens for bucket in buckets)
        self._distinct = min(self._ends, 1) + sum(bucket.words for bucket in buckets)

    def scores(self, lookup_df: DataFrame) -> DataFrame:
        """Return ``row, n_tokens, n_known, train_tokens, base_score`` from each row's lookup fields."""
        rare_stats = (
            lookup_df.select("row", explode("others").alias("word"))
            .join(self._rare, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(1 + col("n") / SMOOTHING)).alias("rare_gain"),
            )
        )
        unseen_log_prob = math.log10(
            SMOOTHING / (self._tokens + SMOOTHING * (self._distinct + 1))
        )
        gain = expr("frequent_gain + nvl(rare_gain, 0)") + math.log10(
            1 + self._ends / SMOOTHING
        )
        return lookup_df.join(rare_stats, "row", "left").select(
            "row",
            (col("n_words") + 1).alias("n_tokens"),
            (expr("n_frequent + nvl(n_rare, 0)") + min(self._ends, 1)).alias("n_known"),
            lit(self._tokens).cast("bigint").alias("train_tokens"),
            ((col("n_words") + 1) * unseen_log_prob + gain).alias("base_score"),
        )


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
        words = tokenize_lowercase(batch["text"])
        counts = words.counts()
        yield pa.record_batch({"word": words.vocabulary, "n": counts}).filter(
            counts > 0
        )
