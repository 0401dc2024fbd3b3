"""Queries that fit new centers. Their draws are random, but fixed by the seed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallypoint.jobs import document_clusters
from tallypoint.jobs.center_refresh import CenterStore
from tallypoint.jobs.daily_coresets import DailyCoresets
from tallypoint.jobs.requested_runs import run_requests
from tallypoint.operators import coreset, features, kmeans, selection
from tallypoint.operators.words import deduplicate_documents
from tallypoint.plans.inputs import (
    SEED,
    center_set,
    center_sets,
    embeddings,
    read_unweighted_points,
    weighted_points,
)
from tallypoint.sources.tables import read_table
from tallypoint.storage.scratch import new_scratch_folder


def weighted_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten centers for the weighted points: seeding, then three Lloyd iterations."""
    fit = kmeans.weighted_kmeans(
        weighted_points(spark, data_dir), k=10, iterations=3, seed=SEED
    )
    totals = ("total_points", "total_weight", "objective")
    return fit.select("cluster_no", "start_point_id", "center", "weight", *totals)


def kmeans_best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five independent fits of ten centers, with the best one marked."""
    points = read_unweighted_points(spark, data_dir)
    return selection.best_of_restarts(points, k=10, iterations=3, restarts=5, seed=SEED)


def kmeans_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five centers for every dataset on its own, whatever its size."""
    points = read_unweighted_points(spark, data_dir, work=None)
    fits = kmeans.kmeans_per_group(points, "dataset_id", k=5, iterations=3, seed=SEED)
    totals = ("total_points AS dataset_points", "objective")
    return fits.selectExpr(
        "dataset_id", "cluster_no", "start_point_id", "center", "n", *totals
    )


def build_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points reduced to ten weighted centers for each of 64 parts."""
    points = read_unweighted_points(spark, data_dir, work=None)
    return coreset.build_coreset(points, k=10, parts=64, iterations=3, seed=SEED)


def coreset_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every center set scored on the points and on their coreset, to show what the latter loses."""
    points = read_unweighted_points(spark, data_dir)
    sets = center_sets(spark, data_dir)
    return coreset.coreset_distortion(points, build_coreset(spark, data_dir), sets)


def coreset_kmedian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five centers for the embeddings, found through a weighted coreset."""
    points = embeddings(spark, data_dir)
    return coreset.coreset_kmedian(points, k=5, parts=None, iterations=3, seed=SEED)


def kmedian_requested_runs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """The coreset clustering for every requested setting; a run resumes from its ``store``."""
    store = store or str(new_scratch_folder(spark, "requested-runs"))
    requests = read_table(spark, data_dir, "run_requests")
    return run_requests(
        requests, read_unweighted_points(spark, data_dir, work=None), store, SEED
    )


def rolling_coreset_kmedian(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ten centers for every trailing week, fitted to the daily coresets kept in ``store``."""
    coresets = DailyCoresets(
        spark, store or str(new_scratch_folder(spark, "daily-coresets"))
    )
    coresets.update(
        read_unweighted_points(spark, data_dir, work=None), "received_at", seed=SEED
    )
    return coresets.cluster_windows(k=10, window_days=7, seed=SEED)


def kmedian_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost of 1, 2, 4, 8, 16 and 32 centers, to help choose their number."""
    return selection.cost_by_k(
        read_unweighted_points(spark, data_dir), [1, 2, 4, 8, 16, 32], seed=SEED
    )


def kmedian_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether ten centers fitted to the earlier points still suit the latest 72 hours."""
    points = read_unweighted_points(spark, data_dir, work=None)
    return selection.holdout_scores(
        points, "created_at", timedelta(hours=72), k=10, seed=SEED
    )


def cluster_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All finite readings reduced to eight representative levels."""
    readings = read_table(spark, data_dir, "number_values")
    return features.cluster_values(readings, "reading", k=8, iterations=3, seed=SEED)


def cluster_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Eight groups of documents by their use of the top 64 words; members go to ``output``."""
    output = output or str(new_scratch_folder(spark, "document-clusters"))
    documents = deduplicate_documents(read_table(spark, data_dir, "corpus_lines"))
    return document_clusters.cluster_documents(
        documents, output, k=8, terms=64, seed=SEED
    )


def center_refresh_job(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Cluster afresh, and replace the centers in ``store``, at first the base set, if that pays."""
    centers = CenterStore(
        spark, store or str(new_scratch_folder(spark, "refreshed-centers"))
    )
    centers.start_from(center_set(spark, data_dir))
    return centers.refresh(read_unweighted_points(spark, data_dir), seed=SEED)
