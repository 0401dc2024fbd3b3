import numpy as np
import pytest
from pyspark.sql import functions as F

from tallypoint.jobs.point_tables import write_neighbors
from tallypoint.kernels.neighbors import Shortlists
from tallypoint.operators.neighbors import nearest_neighbors
from tallypoint.plans import assignment
from tests import brute_force
from tests.support import (
    assert_rows,
    get_shuffle_bytes,
    make_points_df,
    setting,
    get_test_data_dir,
)


def assert_approximate_neighbors(neighbors_df, ids, vectors, k):
    """Check neighbor ranks, distances and recall against a brute-force k-NN search."""
    ids, vectors = np.sort(ids), vectors[np.argsort(ids)]
    columns = neighbors_df.orderBy("point_id", "rank").toArrow().columns
    point_ids, ranks, neighbor_ids, distances = (
        column.to_numpy().reshape(len(ids), k) for column in columns
    )
    assert (point_ids == ids[:, None]).all() and (ranks == np.arange(1, k + 1)).all()
    assert (neighbor_ids != point_ids).all() and (
        np.diff(np.sort(neighbor_ids)) > 0
    ).all()
    true_distances = np.linalg.norm(
        vectors[np.searchsorted(ids, neighbor_ids)] - vectors[:, None], axis=2
    )
    assert (
        np.allclose(distances, true_distances, 1e-12, 0)
        and (np.diff(distances) >= 0).all()
    )
    exact = np.array(
        [
            np.sort(np.linalg.norm(vectors - query, axis=1))[1 : k + 1]
            for query in vectors
        ]
    )
    assert (
        true_distances <= exact[:, -1:]
    ).mean() >= 0.96 and distances.sum() <= 1.005 * exact.sum()


def test_job_writes_neighbors_with_high_recall(spark, store):
    data_dir = get_test_data_dir("sf0.01")
    points = brute_force.load_valid_points(data_dir)
    neighbors_df = assignment.nearest_neighbors_job(spark, data_dir, output=store)
    assert_approximate_neighbors(
        spark.read.parquet(store), points["point_id"], points["vector"], 5
    )
    assert neighbors_df.dtypes[1] == (
        "rank",
        "int",
    ) and neighbors_df.count() == 5 * len(points["vector"])


def test_handles_unclustered_points_with_many_duplicates(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, 12))
    vectors[:2000], vectors[-3:] = vectors[0], 1e6 * vectors[-3:]
    neighbors_df = nearest_neighbors(
        make_points_df(spark, vectors), k=3, block_rows=200
    )
    assert_approximate_neighbors(neighbors_df, np.arange(6000), vectors, 3)


def test_points_are_not_shuffled_once_per_probed_cell(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, 24))
    bytes_before = get_shuffle_bytes(spark)
    neighbors_df = nearest_neighbors(
        make_points_df(spark, vectors), k=2, block_rows=4096
    )
    assert_approximate_neighbors(neighbors_df, np.arange(6000), vectors, 2)
    assert vectors.nbytes < get_shuffle_bytes(spark) - bytes_before < 6 * vectors.nbytes


def test_output_files_have_disjoint_point_id_ranges(spark, store):
    points = make_points_df(
        spark, np.random.default_rng(0).normal(size=(300, 2))
    ).repartition(3)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        by_file = write_neighbors(points, store).groupBy("_metadata.file_name")
    id_ranges = sorted(
        row[1:] for row in by_file.agg(F.min("point_id"), F.max("point_id")).collect()
    )
    assert len(id_ranges) > 1 and (np.diff(np.ravel(id_ranges)) > 0).all()


@pytest.mark.parametrize("spread, gap", [(1, 0), (1, 1e9), (1e-30, 0), (1e25, 0)])
def test_shortlists_are_exact_at_any_scale(spread, gap):
    vectors = spread * np.random.default_rng(0).normal(size=(400, 3))
    vectors[::2] += gap
    shortlists = Shortlists(
        vectors, vectors, np.full((400, 4), -1), np.full((400, 4), np.inf)
    )
    for candidates in np.split(np.arange(400), 8):
        shortlists.offer(np.arange(400), candidates)
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort(axis=1)[:, :4]
    assert np.array_equal(np.sort(shortlists.positions), np.sort(exact))


def test_returns_all_other_points_when_fewer_than_k(spark):
    neighbors_df = nearest_neighbors(
        make_points_df(spark, [[0], [1], [4]]), block_rows=1
    )
    nearest = [(0, 1, 1, 1.0), (1, 1, 0, 1.0), (2, 1, 1, 3.0)]
    assert_rows(
        neighbors_df, nearest + [(0, 2, 2, 4.0), (1, 2, 2, 3.0), (2, 2, 0, 4.0)]
    )
    assert nearest_neighbors(make_points_df(spark, [[0]])).isEmpty()


def test_rejects_k_below_one(spark):
    with pytest.raises(ValueError, match="k must be"):
        nearest_neighbors(make_points_df(spark, [[0]]), k=0)
