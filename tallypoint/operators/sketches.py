"""Single-pass approximate aggregations whose shuffle size does not grow with cardinality."""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, grouping_id, lit, percentile_approx

from tallypoint.arguments import require_fraction, require_percentiles
from tallypoint.functions.numbers import is_finite
from tallypoint.functions.words import utf16_length, words
from tallypoint.operators.words import explode_words
from tallypoint.settings import session_defaults
from tallypoint.storage.scratch import eager_checkpoint

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14

# By default, a task with over 128 sketches falls back from hash aggregation to sorting its words.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"
}


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the approximate ``value`` and exact count ``n`` for each group and ``percentile``.

    Non-finite values are ignored. Each ``value`` occurs in its group, and its rank is off by at
    most ``rank_error * n``.
    """
    require_percentiles(percentiles)
    require_fraction("rank_error", rank_error)
    probabilities = [percentile / 100 for percentile in percentiles]
    group_stats = (
        df.filter(is_finite(value_col))
        .groupBy(*by)
        .agg(
            expr("count(*) AS n"),
            percentile_approx(value_col, probabilities, ceil(1 / rank_error)).alias(
                "value"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    quantiles = group_stats.select(
        *by, "n", expr("inline(arrays_zip(percentile, value))")
    )
    return quantiles.select(*by, "percentile", "n", "value")


def approx_vocabulary(documents: DataFrame, by: str) -> DataFrame:
    """Return exact ``total_words`` with estimates of ``distinct_words`` and their ``avg_length``.

    There is one row per value of ``by``, plus a grand total row where ``by`` is null. Each word
    length has its own sketch, so a few very long words cannot be missed or overweighted.
    """
    sketches = (
        explode_words(documents, by)
        .groupBy(by, utf16_length("word").alias("length"))
        .agg(
            expr("count(*) AS n"),
            expr(f"hll_sketch_agg(xxhash64(word), {_LOG_REGISTERS}) AS sketch"),
        )
    )
    with session_defaults(documents.sparkSession, _SKETCH_AGGREGATION_CONF):
        sketches = eager_checkpoint(sketches)
    length_stats = sketches.groupingSets(
        [[by, "length"], ["length"]], by, "length"
    ).agg(
        grouping_id().alias("level"),
        expr("sum(n) AS n"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
    )
    return (
        length_stats.groupBy(by, "level")
        .agg(
            expr("sum(n) AS total_words"),
            expr("sum(estimate) AS distinct_words"),
            expr("sum(estimate * length) / sum(estimate) AS avg_length"),
        )
        .drop("level")
    )


def approx_frequent_words(
    documents: DataFrame, share: float, error: float
) -> DataFrame:
    """Find the heavy hitters: all words with a relative frequency of at least ``share``.

    Returns ``word``, ``estimated_n`` and ``total_words``. Each task builds a Misra-Gries summary
    of ``1 / error`` counters, and the summaries are merged by addition (Agarwal et al., "Mergeable
    Summaries", 2012). Estimates never overcount and undercount by less than
    ``error * total_words``, so no word below ``share - error`` is reported.
    """
    require_fraction("share", share)
    require_fraction("error / share", error / share)
    max_counters = ceil(1 / error)
    min_share = share - error

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, total_words = None, 0
        for batch in batches:
            tokens = batch["words"].flatten()
            total_words += len(tokens)
            counts = pa.table(tokens.value_counts().flatten(), names=["word", "n"])
            summary = _merge_misra_gries_summaries(
                [counts] if summary is None else [summary, counts], max_counters
            )
        if summary is not None:
            yield from summary.to_batches()
            yield pa.record_batch({"word": [None], "n": [total_words]}, summary.schema)

    # The null-word sentinel row holds the total and sorts first. At most 1 / min_share words
    # can qualify.
    candidates = (
        documents.select(words("body").alias("words"))
        .mapInArrow(summarize_partition, "word string, n bigint")
        .groupBy("word")
        .agg(expr("sum(n) AS estimated_n"))
        .orderBy(desc("estimated_n"))
        .limit(ceil(1 / min_share) + 1)
    )
    return candidates.withColumn(
        "total_words", expr("max(estimated_n) OVER ()")
    ).filter(f"word IS NOT NULL AND estimated_n >= {min_share}D * total_words")


def _merge_misra_gries_summaries(
    summaries: list[pa.Table], max_counters: int
) -> pa.Table:
    """Sum the counts per word, then decrement them until at most ``max_counters`` are positive."""
    merged = pa.concat_tables(summaries).group_by("word", use_threads=False)
    merged = merged.aggregate([("n", "sum")])
    counts = merged["n_sum"].to_numpy()
    if len(counts) > max_counters:
        counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
    return pa.table({"word": merged["word"], "n": counts}).filter(counts > 0)
