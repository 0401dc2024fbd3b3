"""Distributed agglomerative clustering that merges many pairs per round (Sumengen et al., 2021).

The linkage is reducible: merging with a combined cluster never costs less than merging with the
nearer of its two children. Reciprocal nearest neighbors therefore merge regardless of other merges,
so all such pairs can be merged in parallel. The dendrogram is the same as that from sequentially
merging the lowest-cost pair.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, greatest, least, lit, sort_array, struct

from tallypoint.functions.evaluation import apply_arrow_udf
from tallypoint.kernels.block import to_batch, to_finite_matrix
from tallypoint.operators.centers import Centers, paginate_centers
from tallypoint.operators.points import declare_dimension
from tallypoint.settings import get_shuffle_partitions
from tallypoint.storage.scratch import ScratchTable, materialize_union

_LEVEL_SCHEMA = "struct<increase: double, low: int, high: int>"
_PARTNER_SCHEMA = "struct<increase: double, cluster_no: int>"
_MERGES_SCHEMA = f"cluster_no int, merged_cluster_no int, weight bigint, level {_LEVEL_SCHEMA}, round_no int"

_MIN_GROUPS_PER_TASK = 256


def merge_costs(
    means: np.ndarray, weights: np.ndarray, mean: np.ndarray, weight: int
) -> np.ndarray:
    """Return the increase in squared error from merging one cluster with each of the others."""
    differences = means - mean
    ward_factor = weights * float(weight) / (weights + weight)
    return np.where(
        ward_factor > 0, ward_factor * (differences * differences).sum(axis=1), np.inf
    )


def reciprocal_merges(clusters: DataFrame, dimension: int) -> DataFrame:
    """Compute all merges of ``clusters``, given ``cluster_no``, a positive ``weight`` and ``mean``.

    Each output row has both cluster numbers, the combined ``weight``, a ``level`` struct whose first
    field is ``increase``, and a ``round_no``. Sorting by level and round gives the sequential merge
    order. Every round compares each cluster with all others, page by page, and merges at least one
    pair.
    """
    spark = clusters.sparkSession

    def iter_round_merges(
        state_table: ScratchTable, search_table: ScratchTable
    ) -> Iterator[DataFrame]:
        active = clusters.selectExpr(
            "cluster_no", "weight", "mean", f"CAST(NULL AS {_LEVEL_SCHEMA}) AS level"
        )
        for round_no in count():
            if (n_active := active.count()) < 2:
                return
            n_partitions = min(
                get_shuffle_partitions(spark), 1 + n_active // _MIN_GROUPS_PER_TASK
            )
            active = state_table.replace(
                _merge_reciprocal_pairs(
                    _with_partners(active, dimension, n_partitions, search_table)
                )
            )
            yield active.filter("merged_cluster_no IS NOT NULL").selectExpr(
                "cluster_no",
                "merged_cluster_no",
                "weight",
                "level",
                f"{round_no} AS round_no",
            )

    with ScratchTable() as state_table, ScratchTable() as search_table:
        return materialize_union(
            spark, iter_round_merges(state_table, search_table), _MERGES_SCHEMA
        )


def _with_partners(
    clusters: DataFrame, dimension: int, n_partitions: int, search_table: ScratchTable
) -> DataFrame:
    """Add each cluster's lowest-cost merge ``partner``. Pages store weights as the last coordinate."""
    candidates = clusters.selectExpr(
        "cluster_no", "array_append(mean, double(weight)) AS center"
    )
    matched = clusters.repartition(n_partitions).withColumn(
        "partner", lit(None).cast(_PARTNER_SCHEMA)
    )
    for page in paginate_centers(
        declare_dimension(candidates, dimension + 1, "center")
    ):
        queries = matched.withColumn("own", struct("cluster_no", "weight", "mean"))
        best_partner = least(
            "partner",
            apply_arrow_udf(_make_partner_finder(page), "own", _PARTNER_SCHEMA),
        )
        matched = search_table.replace(
            queries.withColumn("partner", best_partner).drop("own")
        )
    return matched


def _make_partner_finder(page: Centers) -> Callable[[pa.StructArray], pa.Array]:
    means = page.vectors[:, :-1]
    weights = page.vectors[:, -1]

    def find_best_partners(clusters: pa.StructArray) -> pa.Array:
        cluster_nos, query_weights, query_means = clusters.flatten()
        # Spark sorts NaN last, so a page containing only the cluster itself never gives a better match.
        increases = np.full(len(clusters), np.nan)
        partners = np.array(cluster_nos)
        rows = zip(
            cluster_nos.to_numpy(),
            query_weights.to_numpy(),
            to_finite_matrix(query_means),
        )
        for row, (cluster_no, weight, mean) in enumerate(rows):
            if (is_other := page.numbers != cluster_no).any():
                costs = merge_costs(means, weights, mean, weight)[is_other]
                increases[row], partners[row] = (
                    costs.min(),
                    page.numbers[is_other][costs.argmin()],
                )
        return to_batch(increase=increases, cluster_no=partners).to_struct_array()

    return find_best_partners


def _merge_reciprocal_pairs(clusters: DataFrame) -> DataFrame:
    """Return the clusters after one round, with any absorbed cluster in ``merged_cluster_no``."""
    pair_key = struct(
        "partner.increase",
        least("cluster_no", "partner.cluster_no").alias("low"),
        greatest("cluster_no", "partner.cluster_no").alias("high"),
    )
    members = sort_array(collect_list(struct("cluster_no", "weight", "mean", "level")))
    pairs = clusters.groupBy(pair_key.alias("pair")).agg(members.alias("members"))
    merged_mean = "zip_with(a.mean, b.mean, (x, y) -> x + (y - x) * (b.weight / (a.weight + b.weight)))"
    return pairs.selectExpr(
        "pair", "members[0] AS a", "get(members, 1) AS b"
    ).selectExpr(
        "a.cluster_no AS cluster_no",
        "b.cluster_no AS merged_cluster_no",
        "a.weight + zeroifnull(b.weight) AS weight",
        f"if(b IS NULL, a.mean, {merged_mean}) AS mean",
        # A merge never costs less than the merges that formed its children, except for rounding error.
        "if(b IS NULL, a.level, greatest(pair, a.level, b.level)) AS level",
    )
