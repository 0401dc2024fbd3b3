"""Exact word counts over documents with a ``body`` and, where needed, a unique ``doc_id``.

All counts use map-side partial aggregation, so a frequent word is shuffled once per task,
regardless of how often it occurs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, explode, expr, sort_array

from tallypoint.arguments import require_integer
from tallypoint.functions.draws import random_bucket
from tallypoint.functions.words import split_words, split_lines, utf16_length, words


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``body``, deduplicating redelivered documents by ``doc_id``."""
    return documents.select("doc_id", "body").dropDuplicates(["doc_id"])


def explode_words(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``body`` into one row per ``word`` occurrence, retaining ``keep_cols``."""
    # Explode line by line instead of using ``words``, whose lambda does not support codegen.
    lines = documents.select(*keep_cols, explode(split_lines("body")).alias("line"))
    return lines.select(*keep_cols, explode(split_words("line")).alias("word"))


def tokenize(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, zero-based ``pos`` and ``word`` for every word in each document."""
    word_arrays = documents.select("doc_id", words("body").alias("words"))
    # For an inner explode, Catalyst would add a filter that splits every text a second time.
    tokens = word_arrays.selectExpr("doc_id", "posexplode_outer(words) AS (pos, word)")
    return tokens.filter("pos IS NOT NULL")


def word_count(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``word`` with its count ``n``, overall or per group."""
    return explode_words(documents, *by).groupBy(*by, "word").agg(expr("count(*) AS n"))


def term_frequencies(documents: DataFrame) -> DataFrame:
    """Return the count ``n`` for each ``doc_id`` and ``word``."""
    return _term_frequencies_outer(documents).filter("word IS NOT NULL")


def _term_frequencies_outer(documents: DataFrame) -> DataFrame:
    """Compute term frequencies, emitting a null ``word`` and ``n`` for documents without words.

    Run-length encoding each document's sorted words avoids a shuffle and only needs memory for
    one document. A ``groupBy`` would hash nearly every word in the task and spill.
    """
    boundaries_expr = "filter(sequence(0, size(sorted)), at -> NOT get(sorted, at - 1) <=> get(sorted, at))"
    run_expr = "struct(sorted[stop - 1] AS word, bigint(stop - edges[index]) AS n)"
    runs_expr = f"transform(slice(edges, 2, size(edges)), (stop, index) -> {run_expr})"
    return (
        documents.select("doc_id", sort_array(words("body")).alias("sorted"))
        .selectExpr("*", f"{boundaries_expr} AS edges")
        .selectExpr("doc_id", f"{runs_expr} AS runs")
        .selectExpr("doc_id", "inline_outer(runs)")
    )


def word_count_salted(documents: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Count words in two stages, salting each document-word pair into one of ``k`` buckets.

    ``buckets`` is the number of buckets containing the word. Subtotals are keyed by bucket and
    word, so ``k`` spreads out a hot key without limiting the number of tasks.
    """
    require_integer("k", k, 1)
    salt = random_bucket(k, seed, "doc_id", "word")
    return _count_in_pieces(
        explode_words(documents, "doc_id").withColumn("piece", salt), "buckets"
    )


def word_count_partitioned(documents: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Count words in two stages: within ``k`` evenly sized document groups, then across them.

    ``n_groups`` is the number of groups containing the word. A group is an aggregation key and is
    not tied to one task, so it can be of any size.
    """
    require_integer("k", k, 1)
    bucketed_documents = documents.withColumn("piece", random_bucket(k, seed, "doc_id"))
    return _count_in_pieces(explode_words(bucketed_documents, "piece"), "n_groups")


def _count_in_pieces(bucketed_words: DataFrame, bucket_count_col: str) -> DataFrame:
    subtotals = bucketed_words.groupBy("piece", "word").agg(
        expr("count(*) AS subtotal")
    )
    return subtotals.groupBy("word").agg(
        expr("sum(subtotal) AS n"), expr(f"int(count(*)) AS {bucket_count_col}")
    )


def document_statistics(documents: DataFrame) -> DataFrame:
    """Compute summary statistics of each document's word counts.

    The columns are ``doc_id``, ``total_words``, ``distinct_words``, ``max_count``,
    ``sum_of_squares`` and ``avg_length``. For a document without words, ``total_words`` and
    ``distinct_words`` are 0 and the other statistics are null.
    """
    frequencies = _term_frequencies_outer(documents)
    return frequencies.groupBy("doc_id").agg(
        expr("coalesce(sum(n), 0) AS total_words"),
        expr("count(word) AS distinct_words"),
        expr("max(n) AS max_count"),
        expr("sum(n * n) AS sum_of_squares"),
        avg(utf16_length("word")).alias("avg_length"),
    )
