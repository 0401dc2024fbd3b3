"""Benchmark three word count strategies on text files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallypoint.arguments import require_integer
from tallypoint.operators.vocabulary import vocabulary_summary
from tallypoint.operators.words import (
    word_count,
    word_count_partitioned,
    word_count_salted,
)
from tallypoint.sources.text_files import read_documents
from tallypoint.stopwatch import Stopwatch
from tallypoint.storage.scratch import cached, new_scratch_folder


def word_count_job(
    spark: SparkSession,
    k: int,
    path: str,
    output: str | None = None,
    stopwatch: Stopwatch | None = None,
) -> DataFrame:
    """Count words directly, with ``k`` salt buckets and with ``k`` document partitions.

    The documents are cached first, so only the counting is timed. Each ``method`` writes its counts
    to a new directory ``<output>/<method>``, in scratch space by default. Returns one summary row
    per method with ``total_words``, ``distinct_words`` and the ``avg_length`` of distinct words.
    """
    require_integer("k", k, 1)
    documents = read_documents(spark, path).select("doc_id", "body")
    output = output or new_scratch_folder(spark, "word-counts")
    stopwatch = stopwatch or Stopwatch()
    counts_by_method = {
        "one_round": word_count(documents),
        "random_buckets": word_count_salted(documents, k),
        "partitions": word_count_partitioned(documents, k),
    }
    summaries = []
    with cached(documents):
        documents.count()
        for method, counts in counts_by_method.items():
            with cached(counts):
                with stopwatch.step(method):
                    counts.write.format("noop").mode("append").save()
                counts.write.parquet(f"{output}/{method}")
            written = spark.read.schema(counts.schema).parquet(f"{output}/{method}")
            summaries.append(
                vocabulary_summary(written).select(lit(method).alias("method"), "*")
            )
    return reduce(DataFrame.unionByName, summaries)
