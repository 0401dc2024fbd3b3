"""Exact statistics for a column of doubles, computed globally or per group.

Nulls are ignored, NaN sorts above infinity, and ``0.0`` and ``-0.0`` are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tallypoint.arguments import require_integer
from tallypoint.functions.numbers import is_finite
from tallypoint.operators.frames import GroupTotals


def count_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count as column ``n``."""
    return df.groupBy(*by).agg(expr("count(*) AS n"))


def sum_of_squares(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``sum_of_squares`` of ``column``, or null if it has no non-null values."""
    return summarize_numbers(df, column, by).select(*by, "sum_of_squares")


def max_value(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the signed ``maximum`` of ``column``, or null if it has no non-null values."""
    return summarize_numbers(df, column, by).select(*by, "maximum")


def summarize_numbers(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` (non-nulls), ``missing`` (nulls), signed ``maximum`` and ``sum_of_squares``."""
    return df.groupBy(*by).agg(
        expr(f"count(`{column}`) AS n"),
        expr(f"count_if(`{column}` IS NULL) AS missing"),
        expr(f"max(`{column}`) AS maximum"),
        expr(f"sum(double(`{column}`) * `{column}`) AS sum_of_squares"),
    )


def normalize_by_max(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``normalized``: the value divided by its group's signed maximum, or null if that is zero.

    A group with only negative values therefore normalizes to values of 1 or more.
    """
    maxima = GroupTotals(df, by, group_maximum=f"max(`{column}`)")
    normalized = try_divide(column, "group_maximum")
    return (
        maxima.joined_to(df).withColumn("normalized", normalized).drop("group_maximum")
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``value`` with its row count ``n``."""
    non_null_df = df.filter(f"`{column}` IS NOT NULL")
    return non_null_df.groupBy(*by, col(column).alias("value")).agg(
        expr("count(*) AS n")
    )


def value_distribution(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``value`` with its count ``n`` and ``probability`` within its group."""
    totals = GroupTotals(df, by, total=f"count(`{column}`)")
    counts = totals.joined_to(value_counts(df, column, by))
    return counts.withColumn("probability", expr("n / total")).drop("total")


def normalize_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``normalized`` and ``probability`` columns to materialized ``value_counts`` output."""
    totals = GroupTotals(counts, by, maximum="max(value)", total="sum(n)")
    return totals.joined_to(counts).select(
        *counts.columns,
        expr("try_divide(value, maximum) + 0D AS normalized"),
        expr("n / total AS probability"),
    )


def normalized_histogram(
    df: DataFrame, column: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` and ``probability`` per ``bin`` of finite values scaled by their global maximum.

    All groups share the same bins. The maximum falls into the last bin and negative values into
    bin -1. The result is empty unless the maximum is positive.
    """
    require_integer("bins", bins, 1)
    finite_df = df.filter(is_finite(column)).select(*by, col(column).alias("value"))
    bin_no = expr(
        f"if(value < 0, -1, int(least(floor(value / maximum * {bins}), {bins - 1})))"
    )
    counts = (
        finite_df.withColumn("maximum", finite_df.agg(F.max("value")).scalar())
        .filter("maximum > 0")
        .groupBy(*by, bin_no.alias("bin"))
        .agg(expr("count(*) AS n"))
    )
    return counts.withColumn(
        "probability", col("n") / F.sum("n").over(Window.partitionBy(*by))
    )
