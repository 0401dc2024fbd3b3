"""Naive single-machine reference implementations that share no code with the library."""

import re

import numpy as np
import pyarrow.parquet as pq


def words(text):
    tokens = []
    for line in [] if text is None else re.split("\r\n|\r|\n", text):
        line_tokens = line.split(" ")
        while line and line_tokens and not line_tokens[-1]:
            line_tokens.pop()
        tokens += line_tokens
    return tokens


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_valid_vector(values, dimension=16):
    return (
        len(values or []) == dimension
        and None not in values
        and np.isfinite(values).all()
    )


def load_valid_points(data_dir, weighted=False):
    """Return the valid rows of ``weighted_points`` as a dict of column arrays."""
    rows = [
        row
        for row in read_table_rows(data_dir, "weighted_points")
        if is_valid_vector(row["vector"])
    ]
    for row in rows:
        row["weight"] = row["weight"] if weighted and row["weight"] is not None else 1
    rows = [row for row in rows if row["weight"] >= 0]
    return {name: np.array([row[name] for row in rows]) for name in rows[0]}


def center_sets(data_dir):
    """Return the valid centers of each set in ascending ``cluster_no`` order."""
    center_sets = {}
    for row in sorted(
        read_table_rows(data_dir, "center_sets"), key=lambda row: row["cluster_no"]
    ):
        if is_valid_vector(row["center"]):
            center_sets.setdefault(row["set_name"], {})[row["cluster_no"]] = row[
                "center"
            ]
    return center_sets


def pairwise_distances(points, centers):
    return np.column_stack(
        [np.linalg.norm(points - np.array(c), axis=1) for c in centers]
    )


def nearest(points, centers):
    distances = pairwise_distances(points, centers)
    return distances.argmin(axis=1), distances.min(axis=1)


def objective(points, centers):
    return nearest(points, centers)[1].mean()


def cluster_weights(points, centers, weights=None):
    return np.bincount(nearest(points, centers)[0], weights, len(centers)).tolist()


def run_lloyd(points, centers, iterations, weights=None):
    weights = np.ones(len(points)) if weights is None else weights
    centers = np.array(centers, dtype=float)
    for _ in range(iterations):
        labels = nearest(points, centers)[0]
        for cluster_no in range(len(centers)):
            in_cluster = labels == cluster_no
            if weights[in_cluster].sum():
                centers[cluster_no] = np.average(
                    points[in_cluster], axis=0, weights=weights[in_cluster]
                )
    return centers


def run_kmedian_steps(points, centers, iterations, weights):
    centers = np.array(centers, dtype=float)
    for _ in range(iterations):
        labels, distances = nearest(points, centers)
        for cluster_no, center in enumerate(centers):
            off_center = (labels == cluster_no) & (distances > 0)
            at_center = (labels == cluster_no) & (distances == 0)
            weiszfeld_weights = weights[off_center] / distances[off_center]
            gradient_norm = np.linalg.norm(
                weiszfeld_weights @ (points[off_center] - center)
            )
            if gradient_norm > weights[at_center].sum():
                target = np.average(
                    points[off_center], axis=0, weights=weiszfeld_weights
                )
                center += (1 - weights[at_center].sum() / gradient_norm) * (
                    target - center
                )
    return centers


def seed(points, k, rng, weights=None):
    centers = [points[rng.integers(len(points))]]
    min_distances = np.inf
    while len(centers) < k:
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - centers[-1], axis=1)
        )
        sampling_weights = min_distances if weights is None else min_distances * weights
        if not sampling_weights.sum():
            break
        centers.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
    return centers


def baseline_objective(points, k, iterations=3, weights=None, runs=9):
    """Return the median objective over independent runs of seeding and Lloyd iterations."""
    rng = np.random.default_rng(0)
    initial_centers = [seed(points, k, rng, weights) for _ in range(runs)]
    return np.median(
        [
            objective(points, run_lloyd(points, c, iterations, weights))
            for c in initial_centers
        ]
    )


def assert_percentile(values, percentile, value):
    """Assert ``value`` is in ``values`` and ranks within 0.5 percentage points of ``percentile``."""
    assert value in values
    assert 100 * (values < value).sum() <= (percentile + 0.5) * len(values)
    assert 100 * (values <= value).sum() >= (percentile - 0.5) * len(values)
