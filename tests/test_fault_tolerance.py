"""Tests that results are unaffected by task retries or cache eviction."""

import numpy as np
import pytest
from pyspark import TaskContext

from tallypoint.operators import coreset, kmeans, seeding
from tallypoint.operators.scans import SparkScan
from tests.support import assert_rows, make_centers_df, make_points_df, rows_of

OPERATORS = {
    "kmeans": lambda points: kmeans.weighted_kmeans(points, k=3, iterations=1),
    "coreset": lambda points: coreset.coreset_kmedian(
        points, k=3, parts=4, iterations=1
    ),
    "sample": lambda points: seeding.distance_weighted_sample(
        points, make_centers_df(points.sparkSession, [[0, 0]]), size=20
    ),
}


@pytest.fixture
def points(spark):
    return make_points_df(
        spark, np.random.default_rng(0).normal(size=(200, 2))
    ).coalesce(1)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_after_emitting_rows_gives_same_result(points, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    flaky_points = points.mapInArrow(fail_first_attempt, points.schema)
    assert_rows(OPERATORS[name](flaky_points), rows_of(OPERATORS[name](points)))


def test_recomputes_points_evicted_from_cache_between_passes(
    spark, points, monkeypatch
):
    expected = rows_of(OPERATORS["kmeans"](points))
    original_collect = SparkScan.collect
    evicted = []

    def collect_and_evict_cache(scan, result):
        rows = original_collect(scan, result)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted.append(rdd.unpersist(True))
        return rows

    monkeypatch.setattr(SparkScan, "collect", collect_and_evict_cache)
    assert_rows(OPERATORS["kmeans"](points), expected)
    assert evicted
