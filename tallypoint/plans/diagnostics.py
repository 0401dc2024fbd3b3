"""Diagnostic queries for the clusters defined by the supplied centers."""

from pyspark.sql import DataFrame, SparkSession

from tallypoint.operators import diagnostics, hierarchy, pruning, silhouette, sketches
from tallypoint.operators.assignment import assign_clusters
from tallypoint.plans.inputs import (
    EMBEDDING_DIMENSION,
    HEAVY_BYTES_PER_TASK,
    SEED,
    WITH_UNIT_POINTS_SQL,
    center_set,
    center_sets,
    embeddings,
    ranked_centers_sql,
    read_unweighted_points,
    valid_vector_sql,
    weighted_points,
)
from tallypoint.storage.scratch import new_scratch_folder


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, compactness and separation of each base cluster."""
    return diagnostics.cluster_profile(
        read_unweighted_points(spark, data_dir), center_set(spark, data_dir)
    )


CLUSTER_PROFILE_SQL = f"""{WITH_UNIT_POINTS_SQL},
runners_up AS (SELECT point_id, distance AS b FROM {ranked_centers_sql("base")} WHERE place = 2)
SELECT cluster_no, count(point_id) AS n, avg(distance) AS mean_distance, max(distance) AS radius,
       sum(distance * distance) AS sum_of_squares,
       avg(if(b = 0, 0, (b - distance) / b)) AS separation
FROM centers LEFT JOIN assigned USING (cluster_no) LEFT JOIN runners_up USING (point_id)
WHERE set_name = 'base' GROUP BY cluster_no
"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points whose distance to their base center exceeds three times the cluster mean."""
    points = read_unweighted_points(spark, data_dir)
    centers = center_set(spark, data_dir)
    return diagnostics.cluster_outliers(points, centers, factor=3)


CLUSTER_OUTLIERS_SQL = f"""{WITH_UNIT_POINTS_SQL}
SELECT point_id, cluster_no, distance, distance / avg(distance) OVER cluster AS ratio
FROM assigned
WINDOW cluster AS (PARTITION BY cluster_no)
QUALIFY distance > 3 * avg(distance) OVER cluster
"""


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five points in each fine cluster that are closest to its center."""
    points = read_unweighted_points(spark, data_dir)
    centers = center_set(spark, data_dir, "fine")
    return diagnostics.cluster_representatives(points, centers, limit=5)


CLUSTER_REPRESENTATIVES_SQL = f"""{WITH_UNIT_POINTS_SQL}
SELECT cluster_no,
       (row_number() OVER (PARTITION BY cluster_no ORDER BY distance, point_id))::INTEGER AS rank,
       point_id, distance
FROM {ranked_centers_sql("fine")} WHERE place = 1 QUALIFY rank <= 5
"""


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how points would be reassigned if the alt centers replaced the base centers."""
    base_centers = center_set(spark, data_dir)
    alt_centers = center_set(spark, data_dir, "alt")
    return diagnostics.cluster_migration(
        read_unweighted_points(spark, data_dir), base_centers, alt_centers
    )


CLUSTER_MIGRATION_SQL = f"""{WITH_UNIT_POINTS_SQL}
SELECT base.cluster_no AS base_cluster, alt.cluster_no AS alt_cluster, count(*) AS n,
       n / sum(n) OVER (PARTITION BY base_cluster) AS share,
       avg(base.distance) AS base_distance, avg(alt.distance) AS alt_distance
FROM assigned AS base JOIN {ranked_centers_sql("alt")} AS alt USING (point_id)
WHERE alt.place = 1 GROUP BY base_cluster, alt_cluster
"""


def dataset_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the base centers per dataset and compare its cluster distribution to the global one."""
    points = read_unweighted_points(spark, data_dir)
    centers = center_set(spark, data_dir)
    return diagnostics.cluster_mix(points, centers, by="dataset_id")


DATASET_CLUSTER_MIX_SQL = f"""{WITH_UNIT_POINTS_SQL},
cells AS (
    SELECT dataset_id, cluster_no, count(*) AS members, sum(distance) AS distance_sum,
           members / sum(members) OVER (PARTITION BY dataset_id) AS own_share,
           sum(members) OVER (PARTITION BY cluster_no) / sum(members) OVER () AS overall_share
    FROM assigned GROUP BY dataset_id, cluster_no)
SELECT dataset_id, sum(members)::BIGINT AS n, sum(distance_sum) / n AS objective,
       first(cluster_no ORDER BY members DESC, cluster_no) AS top_cluster,
       max(own_share) AS top_share, sum(least(own_share, overall_share)) AS overlap
FROM cells GROUP BY dataset_id
"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the distance to the center in each base cluster."""
    assignments = assign_clusters(
        read_unweighted_points(spark, data_dir), center_set(spark, data_dir)
    )
    quantiles = sketches.approx_quantiles(
        assignments, "distance", [50, 90, 99], by=["cluster_no"]
    )
    return quantiles.withColumnRenamed("value", "distance")


def label_centroid_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nearest-centroid confusion matrix for the labeled embeddings."""
    return diagnostics.label_centroid_confusion(embeddings(spark, data_dir))


LABEL_CENTROID_CONFUSION_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE label IS NOT NULL AND {valid_vector_sql("embedding", EMBEDDING_DIMENSION)}),
means AS (
    SELECT label, dim, avg(x) AS mean
    FROM (SELECT label, generate_subscripts(vector, 1) AS dim, unnest(vector) AS x FROM points)
    GROUP BY label, dim),
centroids AS (
    SELECT label AS nearest_label, list(mean ORDER BY dim) AS center FROM means GROUP BY 1),
assigned AS (
    SELECT label, nearest_label, list_distance(vector, center) AS distance
    FROM points JOIN centroids ON true
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, nearest_label) = 1)
SELECT label, nearest_label, count(*) AS n, n / sum(n) OVER (PARTITION BY label) AS share,
       avg(distance) AS mean_distance
FROM assigned GROUP BY label, nearest_label
"""


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each center set from pairwise point distances."""
    points = read_unweighted_points(spark, data_dir, HEAVY_BYTES_PER_TASK)
    return silhouette.silhouette_scores(points, center_sets(spark, data_dir), SEED)


def prune_centers(
    spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None
) -> DataFrame:
    """Prune the fine set to ``k`` centers, write them to ``output`` and return each step's cost."""
    points = read_unweighted_points(spark, data_dir)
    centers = center_set(spark, data_dir, "fine")
    steps, remaining_centers = pruning.prune_centers(points, centers, k)
    remaining_centers.coalesce(1).write.parquet(
        output or str(new_scratch_folder(spark, "pruned-centers"))
    )
    return steps


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fine clusters hierarchically, minimizing the increase in squared error per step."""
    centers = center_set(spark, data_dir, "fine")
    return hierarchy.cluster_hierarchy(weighted_points(spark, data_dir), centers)
