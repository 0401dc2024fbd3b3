"""Tests for the approximate operators on adversarial input."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallypoint import limits
from tallypoint.operators import codebook, sketches
from tallypoint.operators.codebook import Shortlists, approx_assign_clusters
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.sampled_scores import approx_score_center_sets
from tallypoint.plans import assignment
from tests import brute_force
from tests.support import (
    make_centers_df,
    make_documents_df,
    make_points_df,
    setting,
    get_test_data_dir,
)


def test_approx_quantiles_are_accurate_across_group_sizes(spark):
    rng = np.random.default_rng(0)
    groups = {
        size: rng.standard_cauchy(size) for size in [*range(1, 210, 3), 1001, 30_000]
    }
    rows = [(size, x) for size, values in groups.items() for x in values]
    df = rows_to_df(spark, rows, "size int, x double").repartition(5)
    quantiles = sketches.approx_quantiles(
        df, "x", [1, 25, 50, 90, 99], by=["size"]
    ).collect()
    assert len(quantiles) == 5 * len(groups)
    for size, percentile, n, value in quantiles:
        assert n == size
        brute_force.assert_percentile(groups[size], percentile, value)


def test_vocabulary_estimate_accounts_for_word_length_outlier(spark):
    vocabulary = [f"w{i}" for i in range(60_000)] + ["x" * 400_000]
    documents = make_documents_df(
        spark, [" ".join(vocabulary), " ".join(vocabulary[:3])]
    )
    rows = {
        row.doc_id: row
        for row in sketches.approx_vocabulary(documents, "doc_id").collect()
    }
    assert tuple(rows[1]) == (1, 3, 3, 2.0)
    assert rows[None].total_words == len(vocabulary) + 3
    for row in (rows[0], rows[None]):
        assert row.distinct_words == pytest.approx(len(vocabulary), rel=0.03)
        assert row.avg_length == pytest.approx(
            np.mean([len(w) for w in vocabulary]), rel=0.03
        )


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    words = np.random.default_rng(0).zipf(1.2, 100_000).astype(str)
    documents = make_documents_df(
        spark, [" ".join(chunk) for chunk in np.split(words, 1000)]
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 20):
        rows = sketches.approx_frequent_words(
            documents, share=0.01, error=0.005
        ).collect()
    counts = Counter(words)
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= 1000
    }
    for word, estimate, total in rows:
        assert total == 100_000 and counts[word] >= 500
        assert counts[word] - 500 < estimate < counts[word]


@pytest.mark.parametrize("spread", [0, 10])
def test_approx_assignment_is_within_tolerance_on_clustered_and_unclustered_data(
    spark, spread
):
    rng = np.random.default_rng(0)
    blob_means = rng.normal(0, spread, (20, 16))
    centers, points = (
        blob_means[rng.integers(20, size=size)] + rng.normal(size=(size, 16))
        for size in (600, 9000)
    )
    points = np.vstack([points, points[:1000]])
    input_dfs = make_points_df(spark, points), make_centers_df(spark, centers)
    result = (
        approx_assign_clusters(*input_dfs, tolerance=0.01).toArrow().sort_by("point_id")
    )
    cluster = result["cluster_no"].to_numpy()
    distance = result["distance"].to_numpy()
    exact_cluster, exact_distance = brute_force.nearest(points, centers)
    assert distance == pytest.approx(np.linalg.norm(points - centers[cluster], axis=1))
    assert (cluster == exact_cluster).mean() >= 0.95
    assert (distance <= 1.01 * exact_distance).all()
    assert np.array_equal(cluster[:1000], cluster[-1000:])


def test_shortlists_resolve_most_points_exactly_for_structured_codebook():
    rng = np.random.default_rng(0)
    centers = rng.uniform(size=(1024, 3))
    points = rng.uniform(size=(2000, 3))
    labels, distance, others_lower_bound = Shortlists(centers).search(points)
    is_exact = distance < others_lower_bound
    assert is_exact.mean() > 0.9
    assert np.array_equal(
        labels[is_exact], brute_force.nearest(points, centers)[0][is_exact]
    )


@pytest.mark.parametrize(
    "limit, pages", [(4_000_000, [50_000]), (480_000, [30_000, 20_000])]
)
def test_large_codebook_uses_shortlist_search(spark, monkeypatch, limit, pages):
    rng, calls = np.random.default_rng(0), []
    centers, points = (rng.random((size, 3)) @ np.eye(3, 16) for size in (50_000, 50))
    monkeypatch.setattr(
        codebook, "Shortlists", lambda page: calls.append(page) or Shortlists(page)
    )
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, limit):
        input_dfs = make_points_df(spark, points).coalesce(1), make_centers_df(
            spark, centers
        )
        result = (
            approx_assign_clusters(*input_dfs, tolerance=0.01)
            .toArrow()
            .sort_by("point_id")
        )
    assert list(map(len, calls)) == pages
    assert (
        result["distance"].to_numpy() <= 1.01 * brute_force.nearest(points, centers)[1]
    ).all()


def test_sampled_objectives_are_within_two_percent(spark):
    exact = assignment.kmedian_objective(spark, get_test_data_dir("sf0.1")).collect()
    estimates = assignment.approx_kmedian_objective(
        spark, get_test_data_dir("sf0.1")
    ).collect()
    assert len(estimates) == len(exact)
    for expected, row in zip(sorted(exact), sorted(estimates)):
        assert row.points_used < row.total_points == expected.total_points
        assert row.objective == pytest.approx(expected.objective, rel=0.02)


def compute_estimate(spark, points, centers):
    center_sets = make_centers_df(spark, centers).withColumn("set_name", lit("only"))
    points_df = make_points_df(spark, points)
    (row,) = approx_score_center_sets(
        points_df, center_sets, 0.1, first_sample=3000
    ).collect()
    assert row.total_points == len(points)
    assert row.objective == pytest.approx(
        brute_force.objective(points, centers), rel=0.1
    )
    return row


def test_sample_stays_small_for_normally_distributed_points(spark):
    points = np.random.default_rng(0).normal(size=(30_000, 4))
    assert compute_estimate(spark, points, points[:3]).points_used < 4000


def test_sample_grows_when_outlier_dominates_objective(spark):
    points = np.zeros((30_000, 2))
    points[17] = 1e9
    assert compute_estimate(spark, points, points[:1]).points_used > 4000
