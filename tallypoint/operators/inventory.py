"""Row counts and data quality metrics for the input datasets."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

_COUNTS = ("n_rows", "n_repeats", "n_null")


def line_counts(lines: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Count rows, duplicate ids (``n_repeats``) and null texts per ``dataset_id``."""
    return lines.groupBy("dataset_id").agg(
        expr("count(*) AS n_rows"),
        expr(f"count(*) - count(DISTINCT `{id_column}`) AS n_repeats"),
        expr(f"count_if(`{text_column}` IS NULL) AS n_null"),
    )


def dataset_sizes(catalog: DataFrame, counts: Iterable[DataFrame]) -> DataFrame:
    """Join summed ``line_counts`` results to the catalog, keeping empty and unlisted datasets."""
    totals = (
        reduce(DataFrame.unionByName, counts)
        .groupBy("dataset_id")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )
    return catalog.join(totals, "dataset_id", "full").fillna(0, _COUNTS)
