"""Exact ranks of finite values, without sorting any group in a single task.

Distinct values are bucketed into evenly sized ranges that are summed in parallel. Only a group's
per-range totals, a bounded number of rows, are shuffled to one task to compute the offsets.
"""

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    struct,
    zeroifnull,
)

from tallypoint.arguments import require_percentiles
from tallypoint.functions.numbers import is_finite
from tallypoint.functions.times import utc_day
from tallypoint.operators.numbers import value_counts
from tallypoint.settings import get_shuffle_partitions
from tallypoint.storage.scratch import eager_checkpoint

# Ranges are hash-partitioned; using several per task reduces the skew caused by collisions.
_RANGES_PER_TASK = 4
_MAX_RANGES = 20_000


def cumulative_distribution(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``value`` with ``n``, ``cumulative_n`` and ``cumulative_probability``."""
    probability = expr("cumulative_n / total AS cumulative_probability")
    return _running_counts(df, column, by).select(
        *by, "value", "n", "cumulative_n", probability
    )


def exact_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` and the nearest-rank ``value`` for each group and ``percentile``."""
    require_percentiles(percentiles)
    rank = "greatest((percentile * total + 99) div 100, 1)"
    return (
        _running_counts(df, column, by)
        .withColumn("percentile", explode(lit(list(percentiles))))
        .filter(f"{rank} BETWEEN cumulative_n - n + 1 AND cumulative_n")
        .select(*by, "percentile", expr("total AS n"), "value")
    )


def daily_distribution_shift(
    df: DataFrame, column: str, time_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each UTC day's distribution with that of the group's previous day with data.

    Returns, per non-null group and ``day``: ``previous_day``, the counts ``n`` and ``previous_n``,
    the maximum difference between the two empirical CDFs (``shift``, the Kolmogorov-Smirnov
    statistic), and the lowest value at which it occurs, ``at_value``. Differences are compared
    exactly, as multiples of ``1 / (n * previous_n)``.
    """
    dated_df = df.filter(f"`{time_column}` IS NOT NULL").withColumn(
        "day", utc_day(time_column)
    )
    counts = _ranged_counts(dated_df, column, [*by, "day"])
    group_window = Window.partitionBy(*by)
    day_struct = struct("day", "size")
    daily_totals = (
        counts.groupBy(*by, "day")
        .agg(expr("sum(n) AS size"))
        .withColumn("earlier", lag(day_struct).over(group_window.orderBy("day")))
        .withColumn("later", lead(day_struct).over(group_window.orderBy("day")))
    )
    # Each count adds to its own day's CDF difference and subtracts from the next day's.
    pair_keys = [*by, "day", "previous_day", "size", "previous_size"]
    stack_expr = """stack(2,
        day, earlier.day, size, earlier.size, CAST(n AS decimal(19)) * earlier.size,
        later.day, day, later.size, size, -CAST(n AS decimal(19)) * later.size
    ) AS (day, previous_day, size, previous_size, n)"""
    signed_counts = counts.join(daily_totals, [*by, "day"]).selectExpr(
        *by, "range_no", "value", stack_expr
    )
    deltas = (
        signed_counts.filter("n IS NOT NULL")
        .groupBy(*pair_keys, "range_no", "value")
        .agg(expr("sum(n) n"))
    )
    return (
        _running_sums(deltas, pair_keys)
        .groupBy(*pair_keys)
        .agg(expr("min(struct(-abs(cumulative_n) AS gap, value)) AS widest"))
        .selectExpr(
            *pair_keys[:-2],
            "size AS n",
            "previous_size AS previous_n",
            "double(-widest.gap) / (double(size) * previous_size) AS shift",
            "widest.value AS at_value",
        )
    )


def running_totals(df: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Add a 1-based ``rank`` and the values' ``running_total``, ordered by ``value``, then ``ties``."""
    bucketed_df = _with_range_bucket(df)
    preceding_window = (
        Window.partitionBy()
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = bucketed_df.groupBy("range_no").agg(
        expr("count(*) AS n"), expr("sum(value) AS total")
    )
    offsets = range_totals.select(
        "range_no",
        zeroifnull(F.sum("n").over(preceding_window)).alias("rank"),
        zeroifnull(F.sum("total").over(preceding_window)).alias("running_total"),
    )
    range_window = Window.partitionBy("range_no").orderBy("value", *ties)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_columns = {
        "rank": col("rank") + count("*").over(running_window),
        "running_total": col("running_total") + F.sum("value").over(running_window),
    }
    return (
        bucketed_df.join(broadcast(offsets), "range_no")
        .withColumns(running_columns)
        .drop("range_no")
    )


def _running_counts(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return _running_sums(_ranged_counts(df, column, by), by)


def _ranged_counts(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return _with_range_bucket(
        eager_checkpoint(value_counts(df.filter(is_finite(column)), column, by))
    )


def _running_sums(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``cumulative_n``, the running sum of ``n`` in ``value`` order, and the group ``total``."""
    group_window = Window.partitionBy(*by)
    range_window = Window.partitionBy(*by, "range_no")
    offsets = (
        counts.groupBy(*by, "range_no")
        .agg(expr("sum(n) AS range_n"))
        .select(
            *by,
            "range_no",
            (
                F.sum("range_n").over(group_window.orderBy("range_no")) - col("range_n")
            ).alias("n"),
            F.sum("range_n").over(group_window).alias("total"),
        )
    )
    # Each offset is unioned into its range as a row with a null value, which sorts first.
    running_window = range_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_columns = {
        "cumulative_n": F.sum("n").over(running_window),
        "total": F.max("total").over(running_window),
    }
    combined_df = counts.unionByName(offsets, allowMissingColumns=True)
    return combined_df.withColumns(running_columns).filter("value IS NOT NULL")


def _with_range_bucket(df: DataFrame) -> DataFrame:
    """Add ``range_no``, bucketing ``value`` into consecutive ranges of roughly equal row count."""
    num_ranges = min(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_RANGES
    )
    probabilities = [(index + 1) / num_ranges for index in range(num_ranges)]
    boundaries = sorted(
        set(df.approxQuantile("value", probabilities, 0.25 / num_ranges))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-inf, *boundaries, inf], inputCol="value", outputCol="range_no"
    )
    return bucketizer.transform(df)
