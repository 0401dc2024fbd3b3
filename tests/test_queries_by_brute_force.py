"""Test queries that have no SQL equivalent against brute-force implementations.

Derived values are recomputed from the points each query samples, and clustering quality is
compared with a baseline from independent runs.
"""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tallypoint.plans import (
    assignment,
    clustering,
    diagnostics,
    numbers,
    refinement,
    seeding,
    words,
)
from tests import brute_force
from tests.support import get_test_data_dir


@pytest.fixture(scope="module")
def given_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(params=["given_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def assert_good(data_dir, given_tables):
    """Return a check that the objective is at most ``factor`` times the baseline.

    Only applies to ``given_tables``, since randomness dominates on the small edge-case tables.
    """

    def check(points, centers, factor, **fit_kwargs):
        if data_dir == given_tables:
            baseline = brute_force.baseline_objective(
                points, len(centers), **fit_kwargs
            )
            assert brute_force.objective(points, centers) <= factor * baseline

    return check


def collect_sorted_by_cluster(df):
    return sorted(df.collect(), key=lambda row: row.cluster_no)


def collect_by_key(df, key):
    groups = defaultdict(list)
    for row in collect_sorted_by_cluster(df):
        groups[row[key]].append(row)
    return groups


def extract_centers(rows):
    return np.array([row.center for row in rows])


def lookup_vectors(table, ids):
    vectors = np.array(
        [table["vector"][table["point_id"] == point_id][0] for point_id in ids]
    )
    assert len(np.unique(vectors, axis=0)) == len(ids)
    return vectors


def max_center_count(points, k):
    return min(k, len(np.unique(points, axis=0)))


def test_seed_centers(spark, data_dir):
    table = brute_force.load_valid_points(data_dir, weighted=True)
    points = table["vector"]
    rows = collect_sorted_by_cluster(seeding.seed_centers(spark, data_dir))
    seeds = lookup_vectors(table, [row.point_id for row in rows])
    assert len(rows) == 10 and np.array_equal(extract_centers(rows), seeds)
    assert rows[0][3:] == (None, 1 / len(points), len(points))
    for step, row in enumerate(rows[1:], start=1):
        distance = brute_force.nearest(points, seeds[:step])[1]
        mass = table["weight"] * distance
        mask = table["point_id"] == row.point_id
        assert row.distance == pytest.approx(distance[mask][0])
        assert 0 < row.probability == pytest.approx(mass[mask][0] / mass.sum())


def test_extend_centers(spark, data_dir):
    table = brute_force.load_valid_points(data_dir, weighted=True)
    centers = brute_force.center_sets(data_dir)["base"]
    rows = collect_sorted_by_cluster(seeding.extend_centers(spark, data_dir))
    assert [row.cluster_no - max(centers) for row in rows] == [1, 2, 3, 4, 5]
    for row in rows:
        mass = (
            table["weight"] * brute_force.nearest(table["vector"], centers.values())[1]
        )
        mask = table["point_id"] == row.point_id
        assert row.center == table["vector"][mask][0].tolist()
        assert 0 < row.probability == pytest.approx(mass[mask][0] / mass.sum())
        centers[row.cluster_no] = row.center


def test_median_refine(spark, data_dir):
    table = brute_force.load_valid_points(data_dir, weighted=True)
    base = list(brute_force.center_sets(data_dir)["base"].values())
    expected = brute_force.run_kmedian_steps(table["vector"], base, 3, table["weight"])
    rows = sorted(refinement.median_refine(spark, data_dir).collect())
    assert [row.coordinate for row in rows] == pytest.approx(expected.ravel().tolist())


def test_seed_many_centers(spark, data_dir, assert_good):
    table = brute_force.load_valid_points(data_dir)
    points = table["vector"]
    rows = collect_sorted_by_cluster(seeding.seed_many_centers(spark, data_dir))
    seeds = lookup_vectors(table, [row.point_id for row in rows])
    assert [row.cluster_no for row in rows] == list(
        range(max_center_count(points, 200))
    )
    assert np.array_equal(extract_centers(rows), seeds)
    assert rows[0].objective == pytest.approx(brute_force.objective(points, seeds))
    assert_good(points, seeds, 1.05, iterations=0, runs=3)


def test_distance_weighted_sample(spark, data_dir):
    table = brute_force.load_valid_points(data_dir, weighted=True)
    base = brute_force.center_sets(data_dir)["base"].values()
    mass = table["weight"] * brute_force.nearest(table["vector"], base)[1]
    probabilities = np.minimum(1, 200 * mass / mass.sum())
    rows = seeding.distance_weighted_sample(spark, data_dir).collect()
    assert abs(len(rows) - probabilities.sum()) <= 4 * np.sqrt(probabilities.sum())
    assert {row.point_id for row in rows} >= set(table["point_id"][probabilities == 1])
    for row in rows:
        mask = table["point_id"] == row.point_id
        assert 0 < row.probability == pytest.approx(probabilities[mask][0])
        assert row.sample_weight == pytest.approx(
            table["weight"][mask][0] / row.probability
        )


def test_weighted_kmeans(spark, data_dir, assert_good):
    table = brute_force.load_valid_points(data_dir, weighted=True)
    points, weights = table["vector"], table["weight"]
    rows = collect_sorted_by_cluster(clustering.weighted_kmeans(spark, data_dir))
    seeds = lookup_vectors(table, [row.start_point_id for row in rows])
    centers = extract_centers(rows)
    assert centers == pytest.approx(brute_force.run_lloyd(points, seeds, 3, weights))
    assert [row.weight for row in rows] == brute_force.cluster_weights(
        points, centers, weights
    )
    assert (rows[0].total_points, rows[0].total_weight) == (len(points), weights.sum())
    assert rows[0].objective == pytest.approx(brute_force.objective(points, centers))
    assert_good(points, centers, 1.4, weights=weights)


def test_kmeans_best_of_restarts(spark, data_dir, assert_good):
    table = brute_force.load_valid_points(data_dir)
    points = table["vector"]
    rows = clustering.kmeans_best_of_restarts(spark, data_dir).collect()
    assert len({tuple(row.start_point_ids) for row in rows}) == 5
    for row in rows:
        refined = brute_force.run_lloyd(
            points, lookup_vectors(table, row.start_point_ids), 3
        )
        assert np.array(row.centers) == pytest.approx(refined)
        assert row.objective == pytest.approx(brute_force.objective(points, refined))
    (best,) = (row for row in rows if row.best)
    assert best == min(rows, key=lambda row: (row.objective, row.run_no))
    assert_good(points, best.centers, 1.15)


def test_kmeans_per_dataset(spark, data_dir, given_tables):
    table = brute_force.load_valid_points(data_dir)
    groups = collect_by_key(
        clustering.kmeans_per_dataset(spark, data_dir), "dataset_id"
    )
    assert groups.keys() == set(table["dataset_id"])
    cost = baseline_cost = 0
    for dataset_id, rows in groups.items():
        points = table["vector"][table["dataset_id"] == dataset_id]
        centers = extract_centers(rows)
        seeds = lookup_vectors(table, [row.start_point_id for row in rows])
        assert (len(rows), rows[0].dataset_points) == (
            max_center_count(points, 5),
            len(points),
        )
        assert centers == pytest.approx(brute_force.run_lloyd(points, seeds, 3))
        assert [row.n for row in rows] == brute_force.cluster_weights(points, centers)
        assert rows[0].objective == pytest.approx(
            brute_force.objective(points, centers)
        )
        cost += len(points) * rows[0].objective
        baseline_cost += len(points) * brute_force.baseline_objective(points, 5)
    assert data_dir != given_tables or cost <= 1.15 * baseline_cost


def test_build_coreset(spark, data_dir):
    table = brute_force.load_valid_points(data_dir)
    partitions = collect_by_key(clustering.build_coreset(spark, data_dir), "part_no")
    assert partitions.keys() == set(table["point_id"] % 64)
    for part_no, rows in partitions.items():
        points, centers = table["vector"][
            table["point_id"] % 64 == part_no
        ], extract_centers(rows)
        assert [row.weight for row in rows] == brute_force.cluster_weights(
            points, centers
        )
        assert all(row.weight > 0 and row.part_points == len(points) for row in rows)
        if len(rows) == max_center_count(points, 10):
            seeds = lookup_vectors(table, [row.start_point_id for row in rows])
            assert centers == pytest.approx(brute_force.run_lloyd(points, seeds, 3))


def test_coreset_distortion(spark, data_dir):
    points = brute_force.load_valid_points(data_dir)["vector"]
    center_sets = brute_force.center_sets(data_dir)
    coreset = clustering.build_coreset(spark, data_dir).collect()
    rows = clustering.coreset_distortion(spark, data_dir).collect()
    assert sorted(row.set_name for row in rows) == sorted(center_sets)
    for name, *scores in rows:
        distance = brute_force.nearest(
            extract_centers(coreset), center_sets[name].values()
        )[1]
        estimate = np.average(distance, weights=[row.weight for row in coreset])
        exact = brute_force.objective(points, center_sets[name].values())
        assert scores == pytest.approx(
            [len(center_sets[name]), exact, estimate, estimate / exact]
        )


def test_coreset_kmedian(spark, data_dir, assert_good):
    embeddings = (
        row["embedding"] for row in brute_force.read_table_rows(data_dir, "embeddings")
    )
    points = np.array(
        [vector for vector in embeddings if brute_force.is_valid_vector(vector, 64)]
    )
    rows = collect_sorted_by_cluster(clustering.coreset_kmedian(spark, data_dir))
    assert len(rows) == 5 and rows[0].parts >= 2 and rows[0].total_points == len(points)
    assert [row.n for row in rows] == brute_force.cluster_weights(
        points, extract_centers(rows)
    )
    assert rows[0].objective == pytest.approx(
        brute_force.objective(points, extract_centers(rows))
    )
    assert_good(points, extract_centers(rows), 1.2)


def test_kmedian_requested_runs(spark, data_dir, assert_good):
    points = brute_force.load_valid_points(data_dir)["vector"]
    rows = clustering.kmedian_requested_runs(spark, data_dir).collect()
    assert len(rows) == len(brute_force.read_table_rows(data_dir, "run_requests"))
    assert {row.status for row in rows} == {"done", "refused"}
    for row in rows:
        if row.status == "refused":
            assert set(row[2:]) == {None}
            continue
        assert max_center_count(points, row.k) <= len(row.centers) <= row.k
        assert row.total_points == len(points)
        assert row.objective == pytest.approx(
            brute_force.objective(points, row.centers)
        )
        assert_good(points, row.centers, 1.6, iterations=row.iterations, runs=3)


def test_rolling_coreset_kmedian(spark, data_dir, assert_good):
    table = brute_force.load_valid_points(data_dir)
    days = np.array([time.date() for time in table["received_at"]])
    windows = collect_by_key(clustering.rolling_coreset_kmedian(spark, data_dir), "day")
    assert windows.keys() == set(days)
    for day, rows in windows.items():
        points = table["vector"][(days <= day) & (days > day - timedelta(7))]
        assert len(rows) == max_center_count(points, 10)
        assert sum(row.weight for row in rows) == rows[0].window_points == len(points)
        assert_good(points, extract_centers(rows), 1.5, runs=3)


def test_kmedian_cost_by_k(spark, data_dir, assert_good):
    points = brute_force.load_valid_points(data_dir)["vector"]
    rows = sorted(clustering.kmedian_cost_by_k(spark, data_dir).collect())
    assert (
        [len(row.centers) for row in rows]
        == [row.k for row in rows]
        == [1, 2, 4, 8, 16, 32]
    )
    assert rows[0].centers[0] == pytest.approx(points.mean(axis=0))
    for row in rows:
        assert row.objective == pytest.approx(
            brute_force.objective(points, row.centers)
        )
        assert row.cost_ratio == pytest.approx(row.objective / rows[0].objective)
        assert_good(points, row.centers, 1.4, runs=3)


def test_kmedian_holdout(spark, data_dir, assert_good):
    table = brute_force.load_valid_points(data_dir)
    has_timestamp = table["created_at"].astype(bool)
    points = table["vector"][has_timestamp]
    timestamps = table["created_at"][has_timestamp]
    is_test = timestamps > timestamps.max() - timedelta(hours=72)
    rows = collect_sorted_by_cluster(clustering.kmedian_holdout(spark, data_dir))
    centers = extract_centers(rows)
    for split, subset in {"train": points[~is_test], "test": points[is_test]}.items():
        assert [row[f"{split}_n"] for row in rows] == brute_force.cluster_weights(
            subset, centers
        )
        assert rows[0][f"{split}_points"] == len(subset)
        assert rows[0][f"{split}_objective"] == pytest.approx(
            brute_force.objective(subset, centers)
        )
    assert_good(points[~is_test], centers, 1.4)


def load_finite_readings(data_dir):
    rows = brute_force.read_table_rows(data_dir, "number_values")
    return [row for row in rows if brute_force.is_valid_vector([row["reading"]], 1)]


def test_cluster_values(spark, data_dir, assert_good):
    values = np.array([[row["reading"]] for row in load_finite_readings(data_dir)])
    rows = collect_sorted_by_cluster(clustering.cluster_values(spark, data_dir))
    seeds = [[row.start_value] for row in rows]
    assert len(
        set(values.ravel()) & {row.start_value for row in rows}
    ) == max_center_count(values, 8)
    centers = extract_centers(rows)[:, None]
    assert centers == pytest.approx(brute_force.run_lloyd(values, seeds, 3))
    assert [row.n for row in rows] == brute_force.cluster_weights(values, centers)
    assert rows[0].total == len(values)
    assert rows[0].mean_error == pytest.approx(brute_force.objective(values, centers))
    assert_good(values, centers, 2.5)


def test_cluster_documents(spark, data_dir, store, assert_good):
    documents = brute_force.read_table_rows(data_dir, "corpus_lines")
    counts = {
        row["doc_id"]: Counter(brute_force.words(row["body"])) for row in documents
    }
    corpus_counts = Counter(
        word for document in counts.values() for word in document.elements()
    )
    terms = sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[:64]
    vectors = {
        doc_id: [document[term] for term in terms]
        for doc_id, document in counts.items()
    }
    vectors = {doc_id: v / np.linalg.norm(v) for doc_id, v in vectors.items() if any(v)}
    points = np.array(list(vectors.values()))

    rows = collect_sorted_by_cluster(
        clustering.cluster_documents(spark, data_dir, store)
    )
    centers = extract_centers(rows)
    assert (len(rows), rows[0].total_docs) == (8, len(points))
    assert [row.n for row in rows] == brute_force.cluster_weights(points, centers)
    assert rows[0].objective == pytest.approx(brute_force.objective(points, centers))
    labels = dict(spark.read.parquet(store).select("doc_id", "cluster_no").collect())
    assert labels == dict(zip(vectors, brute_force.nearest(points, centers)[0]))
    assert_good(points, centers, 1.1)


def test_approx_value_quantiles(spark, data_dir):
    readings = defaultdict(list)
    for row in load_finite_readings(data_dir):
        readings[row["dataset_id"]].append(row["reading"])
    rows = numbers.approx_value_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(readings)
    for dataset_id, percentile, n, value in rows:
        assert n == len(readings[dataset_id])
        brute_force.assert_percentile(np.array(readings[dataset_id]), percentile, value)


def test_approx_distance_quantiles(spark, data_dir):
    base = brute_force.center_sets(data_dir)["base"]
    points = brute_force.load_valid_points(data_dir)["vector"]
    nearest_index, distance = brute_force.nearest(points, base.values())
    labels = np.array(list(base))[nearest_index]
    rows = diagnostics.approx_distance_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * len(set(labels))
    for cluster_no, percentile, n, value in rows:
        cluster_distances = distance[labels == cluster_no].astype(np.float32)
        assert n == len(cluster_distances)
        brute_force.assert_percentile(cluster_distances, percentile, np.float32(value))


def test_approx_kmedian_objective(spark, data_dir):
    points = brute_force.load_valid_points(data_dir)["vector"]
    center_sets = brute_force.center_sets(data_dir)
    rows = assignment.approx_kmedian_objective(spark, data_dir).collect()
    assert sorted(row.set_name for row in rows) == sorted(center_sets)
    for name, total, sample_size, objective in rows:
        assert 0 < sample_size <= total == len(points)
        exact = brute_force.objective(points, center_sets[name].values())
        assert objective == pytest.approx(exact, rel=0.02)


def test_approx_assign_codebook(spark, data_dir):
    table = brute_force.load_valid_points(data_dir)
    codebook = brute_force.center_sets(data_dir)["codebook"]
    rows = {
        row[0]: row
        for row in assignment.approx_assign_codebook(spark, data_dir).collect()
    }
    assert rows.keys() == set(table["point_id"])
    assigned = np.array(
        [codebook[rows[point_id].cluster_no] for point_id in table["point_id"]]
    )
    distance = np.array([rows[point_id].distance for point_id in table["point_id"]])
    exact = brute_force.nearest(table["vector"], codebook.values())[1]
    assert distance == pytest.approx(np.linalg.norm(table["vector"] - assigned, axis=1))
    assert (
        np.isclose(distance, exact).mean() >= 0.95
        and distance.mean() <= 1.01 * exact.mean()
    )


def count_words_by_dataset(data_dir):
    """Return word counts by dataset ID, with corpus-wide counts under the ``None`` key."""
    counts = defaultdict(Counter)
    for row in brute_force.read_table_rows(data_dir, "corpus_lines"):
        for word in brute_force.words(row["body"]):
            counts[row["dataset_id"]][word] += 1
            counts[None][word] += 1
    return counts


def test_approx_vocabulary_stats(spark, data_dir):
    counts = count_words_by_dataset(data_dir)
    rows = words.approx_vocabulary_stats(spark, data_dir).collect()
    assert len(rows) == len(counts)
    for dataset_id, total, distinct, avg_length in rows:
        lengths = [len(word.encode("utf-16-be")) / 2 for word in counts[dataset_id]]
        assert total == counts[dataset_id].total()
        assert distinct == pytest.approx(len(lengths), rel=0.05)
        assert avg_length == pytest.approx(np.mean(lengths), rel=0.05)


def test_approx_frequent_words(spark, data_dir):
    counts = count_words_by_dataset(data_dir)[None]
    rows = words.approx_frequent_words(spark, data_dir).collect()
    total = counts.total()
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= total / 1000
    }
    for word, estimate, total_words in rows:
        assert total_words == total and counts[word] >= 0.0008 * total
        assert abs(estimate - counts[word]) <= 0.0002 * total


@pytest.mark.parametrize(
    "query, table, column",
    [
        (words.word_count_salted, "corpus_lines", "body"),
        (words.word_count_partitioned, "documents", "text"),
    ],
)
def test_two_stage_word_counts(spark, data_dir, query, table, column):
    texts = (row[column] for row in brute_force.read_table_rows(data_dir, table))
    expected = Counter(word for text in texts for word in brute_force.words(text))
    rows = query(spark, data_dir).collect()
    assert {word: n for word, n, _ in rows} == expected
    assert all(1 <= num_partials <= min(16, n) for _, n, num_partials in rows)
