"""Vocabulary statistics. Word lengths are in UTF-16 code units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, row_number, when

from tallypoint.arguments import require_integer
from tallypoint.functions.times import utc_day
from tallypoint.functions.words import utf16_length
from tallypoint.operators.words import word_count


def vocabulary_summary(word_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate word counts into ``total_words``, ``distinct_words`` and ``avg_length``.

    The length is averaged over distinct words.
    """
    return word_counts.groupBy(*by).agg(
        expr("coalesce(sum(n), 0) AS total_words"),
        expr("count(*) AS distinct_words"),
        avg(utf16_length("word")).alias("avg_length"),
    )


def avg_distinct_word_length(
    word_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate word counts into ``distinct_words`` and their unweighted ``avg_length``."""
    return vocabulary_summary(word_counts, by).drop("total_words")


def top_words(word_counts: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Return the ``limit`` most frequent words per group, breaking ties in code point order.

    Adds ``rank``, ``probability`` within the group and the count ``normalized`` by the maximum.
    Spark applies the limit in every task before the shuffle, so no task sorts a whole vocabulary.
    """
    require_integer("limit", limit, 1)
    window = Window.partitionBy(*by)
    rank = row_number().over(window.orderBy(desc("n"), "word"))
    top_ranked = word_counts.withColumn("rank", rank).filter(f"rank <= {limit}")
    totals = word_counts.groupBy(*by).agg(expr("sum(n) AS total"))
    return (
        top_ranked.unionByName(totals, allowMissingColumns=True)
        .select(
            *by,
            "rank",
            "word",
            "n",
            (col("n") / F.max("total").over(window)).alias("probability"),
            (col("n") / F.max("n").over(window)).alias("normalized"),
        )
        .filter("rank IS NOT NULL")
    )


def word_length_distribution(
    word_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate word counts into ``distinct_words`` and ``occurrences`` per ``word_length``.

    ``vocabulary_share`` and ``text_share`` express these as fractions of their group totals.
    """
    length_stats = word_counts.groupBy(
        *by, utf16_length("word").alias("word_length")
    ).agg(expr("count(*) AS distinct_words"), expr("sum(n) AS occurrences"))
    window = Window.partitionBy(*by)
    return length_stats.withColumns(
        {
            "vocabulary_share": col("distinct_words")
            / F.sum("distinct_words").over(window),
            "text_share": col("occurrences") / F.sum("occurrences").over(window),
        }
    )


def vocabulary_growth(documents: DataFrame, timestamp_col: str) -> DataFrame:
    """Return ``total_words`` and ``new_words`` for each UTC ``day`` of ``timestamp_col``.

    ``vocabulary_size`` and ``avg_length`` cover all distinct words up to that day. The running
    sums process one row per calendar day, regardless of corpus size.
    """
    dated_documents = documents.filter(f"`{timestamp_col}` IS NOT NULL").withColumn(
        "day", utc_day(timestamp_col)
    )
    daily_stats = (
        word_count(dated_documents, ["day"])
        .withColumn("is_new", expr("day = min(day) OVER (PARTITION BY word)"))
        .groupBy("day")
        .agg(
            expr("sum(n) AS total_words"),
            expr("count_if(is_new) AS new_words"),
            F.sum(when(col("is_new"), utf16_length("word"))).alias("new_length"),
        )
    )
    return daily_stats.selectExpr(
        "day",
        "total_words",
        "new_words",
        "sum(new_words) OVER (ORDER BY day) AS vocabulary_size",
        "sum(new_length) OVER (ORDER BY day) / sum(new_words) OVER (ORDER BY day) AS avg_length",
    )
