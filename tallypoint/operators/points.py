"""Utilities for point DataFrames, the input to every clustering operator.

A point DataFrame has a unique ``point_id`` and a fixed-dimension ``vector`` of finite doubles.
Two integer columns are optional: ``copies``, the number of identical points a row represents
(default 1), and ``weight``, their total weight (default ``copies``).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, assert_true, expr

from tallypoint.arguments import require_integer
from tallypoint.functions.draws import uniform
from tallypoint.functions.vectors import DIMENSION_KEY, all_finite


def filter_valid_vectors(
    df: DataFrame, dimension: int, column: str = "vector", strict: bool = False
) -> DataFrame:
    """Keep rows whose ``column`` has exactly ``dimension`` finite values, cast to doubles.

    With ``strict``, a null, wrong-length or non-finite vector fails the query instead of being
    dropped.
    """
    require_integer("dimension", dimension, 1)
    is_valid = expr(f"size(`{column}`) = {dimension}") & all_finite(column)
    if strict:
        message = expr(
            f"format_string('not {dimension} finite values: %s', string(`{column}`))"
        )
        is_valid = assert_true(is_valid, message).isNull()
    return declare_dimension(df.filter(is_valid), dimension, column)


def declare_dimension(
    df: DataFrame, dimension: int, column: str = "vector"
) -> DataFrame:
    """Store the known dimension of ``column`` in its schema metadata for ``get_dimension``."""
    vector = expr(f"CAST(`{column}` AS array<double>)")
    return df.withColumn(column, vector).withMetadata(
        column, {DIMENSION_KEY: dimension}
    )


def get_dimension(df: DataFrame, column: str = "vector") -> int:
    """Return the declared dimension, falling back to the first non-null vector's size, then 1."""
    declared = df.schema[column].metadata.get(DIMENSION_KEY)
    if declared:
        return declared
    first_row = df.select(array_size(column)).dropna().first()
    return max(first_row[0], 1) if first_row else 1


def filter_valid_weights(points: DataFrame) -> DataFrame:
    """Fill null ``weight`` values with 1 and drop points with a negative weight."""
    return points.withColumn("weight", expr("coalesce(weight, 1)")).filter(
        "weight >= 0"
    )


def select_point_columns(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` (names or SQL expressions), followed by all four point columns."""
    dtypes = dict(points.dtypes)
    for name in ("point_id", "copies", "weight"):
        if not dtypes.get(name, "bigint").endswith("int"):
            raise TypeError(f"{name} must be an integer column, got {dtypes[name]}")
    copies_sql = "copies" if "copies" in dtypes else "1"
    weight_sql = "weight" if "weight" in dtypes else copies_sql
    return points.selectExpr(
        *extra_columns,
        "bigint(point_id) AS point_id",
        f"bigint({copies_sql}) AS copies",
        f"bigint({weight_sql}) AS weight",
        "vector",
    )


def count_points(points: DataFrame) -> int:
    """Return the number of points, including copies."""
    return (
        select_point_columns(points)
        .selectExpr("coalesce(sum(copies), 0)")
        .collect()[0][0]
    )


def sample_points(
    points: DataFrame, sample_size: int, num_rows: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly by id, or return all rows if there are fewer.

    ``num_rows`` is the approximate input row count. It is used to prefilter rows within each task
    so that only likely candidates are shuffled.
    """
    random_key = uniform(seed, "point_id")
    candidates = points.filter(random_key < (2 * sample_size + 50) / max(num_rows, 1))
    return candidates.orderBy(random_key, "point_id").limit(sample_size)


def fingerprint_points(points: DataFrame) -> list[int]:
    """Return ``count_points`` and an order-independent hash of all ids, weights and vectors."""
    totals = select_point_columns(points).selectExpr(
        "coalesce(sum(copies), 0)", "coalesce(bit_xor(xxhash64(*)), 0)"
    )
    return list(totals.collect()[0])


def collapse_repeated_points(points: DataFrame) -> DataFrame:
    """Deduplicate by vector, keeping the lowest ``point_id`` and summing ``copies`` and ``weight``.

    Clustering the result is equivalent to clustering the input. ``-0.0`` becomes ``0.0``.
    """
    return (
        select_point_columns(points)
        .groupBy("vector")
        .agg(
            expr("min(point_id) AS point_id"),
            expr("sum(copies) AS copies"),
            expr("sum(weight) AS weight"),
        )
        .select("point_id", "vector", "copies", "weight")
    )
