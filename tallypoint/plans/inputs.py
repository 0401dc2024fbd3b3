"""Input readers shared by the queries, and their DuckDB SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallypoint.operators.points import filter_valid_vectors, filter_valid_weights
from tallypoint.sources.tables import read_table

POINT_DIMENSION = 16
EMBEDDING_DIMENSION = 64
SEED = 42

# Target on-disk bytes per task. Compute-heavy queries use smaller input splits.
HEAVY_BYTES_PER_TASK = 2**18
LIGHT_BYTES_PER_TASK = 2**20


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines", HEAVY_BYTES_PER_TASK)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "documents", HEAVY_BYTES_PER_TASK
    ).withColumnRenamed("text", "body")


def read_unweighted_points(
    spark: SparkSession,
    data_dir: str,
    work: int | None = LIGHT_BYTES_PER_TASK,
    strict: bool = False,
) -> DataFrame:
    """Read the ``weighted_points`` rows that have a valid vector, dropping ``weight``."""
    df = read_table(spark, data_dir, "weighted_points", work)
    return filter_valid_vectors(df.drop("weight"), POINT_DIMENSION, strict=strict)


def weighted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``weighted_points`` rows that have both a valid vector and a valid weight."""
    df = read_table(spark, data_dir, "weighted_points", LIGHT_BYTES_PER_TASK)
    return filter_valid_weights(filter_valid_vectors(df, POINT_DIMENSION))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "embeddings").toDF("point_id", "vector", "label")
    return filter_valid_vectors(df, EMBEDDING_DIMENSION)


def center_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        read_table(spark, data_dir, "center_sets"), POINT_DIMENSION, "center"
    )


def center_set(spark: SparkSession, data_dir: str, set_name: str = "base") -> DataFrame:
    return (
        center_sets(spark, data_dir)
        .filter(col("set_name") == set_name)
        .drop("set_name")
    )


def words_sql(text_col: str) -> str:
    """Return a SQL expression that splits ``text_col`` into a list of words."""
    return rf"""flatten(list_transform(regexp_split_to_array({text_col}, '\r\n|\r|\n'), lambda line:
        CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
             ELSE string_split(rtrim(line, ' '), ' ') END))"""


def valid_vector_sql(vector_col: str, dimension: int = POINT_DIMENSION) -> str:
    finite_values_expr = f"list_filter({vector_col}, lambda x: isfinite(x))"
    return (
        f"len({vector_col}) = {dimension} AND len({finite_values_expr}) = {dimension}"
    )


def utc_day_sql(timestamp_col: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_col})) AS DATE)"


def ranked_centers_sql(set_name: str) -> str:
    """Return a subquery that ranks a set's centers for each point; ``place`` 1 is the nearest."""
    return f"""(
    SELECT points.*, cluster_no, list_distance(vector, center) AS distance,
           row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_no) AS place
    FROM points JOIN centers ON set_name = '{set_name}')"""


WORD_LENGTH_SQL = (
    r"(length(word) + len(regexp_extract_all(word, '[\x{10000}-\x{10FFFF}]')))"
)

CORPUS_WORDS_SQL = f"""(
    SELECT dataset_id, created_at, unnest({words_sql("body")}) AS word FROM corpus_lines)"""

CENTERS_SQL = f"""
centers AS MATERIALIZED (SELECT * FROM center_sets WHERE {valid_vector_sql("center")})"""

WITH_UNIT_POINTS_SQL = f"""WITH RECURSIVE {CENTERS_SQL},
points AS MATERIALIZED (
    SELECT * REPLACE (1::BIGINT AS weight) FROM weighted_points
    WHERE {valid_vector_sql("vector")}),
assigned AS (SELECT * FROM {ranked_centers_sql("base")} WHERE place = 1)"""

WITH_WEIGHTED_POINTS_SQL = f"""WITH RECURSIVE {CENTERS_SQL},
points AS MATERIALIZED (
    SELECT * REPLACE (coalesce(weight, 1) AS weight) FROM weighted_points
    WHERE {valid_vector_sql("vector")} AND coalesce(weight, 1) >= 0),
assigned AS (SELECT * FROM {ranked_centers_sql("base")} WHERE place = 1)"""
