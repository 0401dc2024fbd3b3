"""Statistics jobs for text files of numbers.

A token that is not a finite number is counted as ``rejected``, or fails the job if ``strict``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallypoint.operators.frames import GroupTotals
from tallypoint.operators.numbers import summarize_numbers
from tallypoint.sources.text_files import require_status, read_numbers
from tallypoint.storage.scratch import eager_checkpoint


def sum_of_squares_job(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Return one row: the value count ``n``, ``rejected`` token count and ``sum_of_squares``."""
    summary = summarize_numbers(_read_finite_values(spark, path, strict), "value")
    return summary.selectExpr("n", "missing AS rejected", "sum_of_squares")


def number_statistics_job(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Compute the distribution of the values, normalized by their signed maximum.

    Returns one row per ``normalized`` value (null if the maximum is 0) with ``n`` and
    ``probability``, and the overall ``maximum``, ``total`` and ``rejected``. The files are read
    once; everything else is derived from the value counts.
    """
    counts = eager_checkpoint(
        _read_finite_values(spark, path, strict).groupBy("value").count()
    )
    totals = GroupTotals(
        counts,
        by=[],
        maximum="max(value)",
        total="sum(if(value IS NULL, 0, count))",
        rejected="sum(if(value IS NULL, count, 0))",
    )
    # Group again because distinct values can normalize to the same result.
    normalized_counts = (
        totals.joined_to(counts.filter("value IS NOT NULL"))
        .groupBy(expr("try_divide(value, maximum) AS normalized"))
        .agg(expr("sum(count) AS n"))
    )
    return totals.joined_to(normalized_counts).selectExpr(
        "normalized", "n", "n / total AS probability", "maximum", "total", "rejected"
    )


def _read_finite_values(spark: SparkSession, path: str, strict: bool) -> DataFrame:
    tokens = read_numbers(spark, path)
    if strict:
        tokens = require_status(tokens, expr("status = 'ok'"), "token")
    return tokens.selectExpr("if(status = 'ok', value, NULL) AS value")
