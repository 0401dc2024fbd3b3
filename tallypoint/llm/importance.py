"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

The corpus and the target are each modeled as a bag of hashed n-grams, and a document's weight is
its log-likelihood ratio under the two models. Crawled text has many duplicate lines, so each
distinct line is tokenized and hashed once, then weighted by its frequency. N-grams that span a line
break are added separately for each document. Weights are integers in thousandths of a nat, so sums
are exact and results do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    asc,
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    split,
    substring,
    transform,
    when,
)

from tallypoint import limits
from tallypoint.arguments import require_integer
from tallypoint.llm.frames import (
    Workspace,
    fingerprint,
    skew_aware_join,
    numbered,
    apply_text_udf,
    to_struct_array,
    materialize,
    slice_text_batches,
)
from tallypoint.llm.hashed_ngrams import HashedNgrams

_UNITS_PER_NAT = 1000


class SegmentedCorpus(NamedTuple):
    """A corpus split into deduplicated lines and per-document references to them.

    ``lines`` has one row per distinct line: its fingerprint (``line``), frequency (``uses``),
    ``n_words`` and packed ``buckets``. ``outlines`` has one row per document: a unique ``row`` id,
    its ``doc_id``, the fingerprints of its ``lines``, and the ``buckets`` of its cross-line n-grams.
    """

    lines: DataFrame
    outlines: DataFrame
    ngrams: HashedNgrams

    @classmethod
    def of(
        cls, docs: DataFrame, ngrams: HashedNgrams, workspace: Workspace
    ) -> SegmentedCorpus:
        def extract_features(lines: pa.Array) -> pa.Array:
            n_words, buckets = ngrams.within(lines)
            return to_struct_array(n_words=n_words, buckets=buckets.to_binary())

        nonempty_lines = array_remove(split(col("text").cast("string"), "\n"), "")
        line_counts_df = (
            docs.select(explode(nonempty_lines).alias("text")).groupBy("text").count()
        )
        lines_df = line_counts_df.select(
            fingerprint(col("text")).alias("line"),
            col("count").alias("uses"),
            apply_text_udf(
                extract_features, "struct<n_words: bigint, buckets: binary>"
            ).alias("features"),
        )
        cross_line_buckets = apply_text_udf(
            lambda texts: ngrams.across(texts).to_binary(), "binary"
        )
        outlines_df = docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            transform(nonempty_lines, fingerprint).alias("lines"),
            (cross_line_buckets if ngrams.max_words > 1 else lit(b"")).alias("buckets"),
        )
        lines_df = workspace.store(lines_df.select("line", "uses", "features.*"))
        return cls(lines_df, workspace.store(outlines_df), ngrams)

    def histogram(self) -> np.ndarray:
        """Count the n-grams in each bucket across the corpus."""
        ngrams = self.ngrams

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(ngrams.buckets, np.int64)
            for batch in slice_text_batches(batches):
                buckets = ngrams.unpacked(batch["text"])
                np.add.at(
                    counts,
                    buckets.values,
                    np.repeat(batch["uses"].to_numpy(), buckets.sizes),
                )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        cross_line_df = self.outlines.filter("length(buckets) > 0").selectExpr(
            "buckets", "1L AS uses"
        )
        segments_df = (
            self.lines.select("buckets", "uses")
            .unionByName(cross_line_df)
            .toDF("text", "uses")
        )
        partial_counts_df = segments_df.mapInArrow(
            count_buckets, "bucket bigint, n bigint"
        )
        totals = (
            partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(ngrams.buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts

    def weights(self, log_ratios: np.ndarray, workspace: Workspace) -> DataFrame:
        """Return ``row, doc_id, n_words, n_features, weight`` for each document.

        ``weight`` is the sum of ``log_ratios`` over the document's n-grams.
        """
        ngrams = self.ngrams

        def sum_log_ratios(packed: pa.Array) -> pa.Array:
            buckets = ngrams.unpacked(packed)
            return to_struct_array(
                n_features=buckets.sizes,
                weight=buckets.sums(log_ratios[buckets.values]),
            )

        def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in slice_text_batches(
                pa.record_batch({"text": packed}) for packed in batches
            ):
                yield sum_log_ratios(batch["text"])

        def with_weights(segments_df: DataFrame, *columns: str) -> DataFrame:
            sums = arrow_udf(
                compute_weights, "struct<n_features: bigint, weight: bigint>"
            )("buckets")
            return segments_df.withColumn("sums", sums).selectExpr(*columns, "sums.*")

        line_weights_df = workspace.store(
            with_weights(self.lines, "line", "uses", "n_words")
        )
        doc_lines_df = self.outlines.select(
            "row", "doc_id", explode("lines").alias("line")
        )
        within_line_df = skew_aware_join(
            doc_lines_df, line_weights_df, ["line"], "uses"
        ).drop("line", "uses")
        cross_line_df = with_weights(self.outlines, "row", "doc_id", "0L AS n_words")
        aggregations = (
            F.sum(name).alias(name) for name in ("n_words", "n_features", "weight")
        )
        return (
            within_line_df.unionByName(cross_line_df)
            .groupBy("row", "doc_id")
            .agg(*aggregations)
        )


def resample_by_importance(
    docs: DataFrame,
    target_docs: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return ``doc_id, n_features, weight, score, rank, n_words`` for each row of ``docs``.

    ``weight`` sums the ``bucket_log_ratios`` of ``target_docs`` to ``docs`` over the document's
    n-grams. ``score`` adds Gumbel noise derived from ``seed`` and the id, so the top scores form a
    sample without replacement, proportional to the likelihood ratios. Of the rows with at least
    ``min_words`` words, the top ``percent`` (rounded down) get a 1-based ``rank``. All other rows
    get a null rank.

    Ties are broken by ascending id, nulls last. Null or empty texts have no features and a weight
    of 0, and long texts are not truncated. Duplicate rows are all counted and get equal scores and
    consecutive ranks. An empty target is treated as uniform. Other columns are ignored.
    """
    require_integer("percent", percent, 0)
    require_integer("min_words", min_words, 0)
    if percent > 100:
        raise ValueError(f"percent must be at most 100, got {percent}")
    if ngrams.buckets > limits.MAX_TASK_VALUES.of(docs):
        raise ValueError(
            f"{ngrams.buckets} buckets exceed {limits.MAX_TASK_VALUES.setting}"
        )
    with Workspace() as workspace:
        target = SegmentedCorpus.of(
            target_docs.selectExpr("0L AS doc_id", "text"), ngrams, workspace
        )
        corpus = SegmentedCorpus.of(docs, ngrams, workspace)
        weighted_df = corpus.weights(
            bucket_log_ratios(target.histogram(), corpus.histogram()), workspace
        )
        scored_df = workspace.store(
            weighted_df.withColumn("score", col("weight") + _gumbel_noise(seed))
        )
        is_eligible = col("n_words") >= min_words
        sample_size = percent * scored_df.filter(is_eligible).count() // 100
        order_by = [
            is_eligible.desc(),
            desc("score"),
            asc_nulls_last("doc_id"),
            asc("row"),
        ]
        rank = when(col("rank") <= sample_size, col("rank")).alias("rank")
        ranked_df = numbered(scored_df, order_by, "rank", workspace)
        return materialize(
            ranked_df.select("doc_id", "n_features", "weight", "score", rank, "n_words")
        )


def bucket_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return per-bucket log ratios with add-one smoothing, in thousandths of a nat, rounded down."""
    target_total, corpus_total = (
        float(counts.sum() + len(counts)) for counts in (target_counts, corpus_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_UNITS_PER_NAT * ln(-ln(uniform)))
