"""Test that results are the same whether or not the centers exceed the broadcast limit."""

import os
from contextlib import contextmanager
from datetime import timedelta
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tallypoint import limits
from tallypoint.jobs.center_refresh import CenterStore
from tallypoint.jobs.refinement import CenterRefinementJob
from tallypoint.operators.centers import Centers, CenterTable, materialize_centers
from tallypoint.operators.lloyd import track_centers_daily
from tallypoint.operators.pruning import prune_centers
from tallypoint.operators.seeding import seed_centers
from tallypoint.storage.scratch import get_scratch_root
from tallypoint.streaming.clustering import AdaptiveKMeansStream
from tallypoint.streaming.labelling import HourlyClusterStream, LabellingStream
from tests.odd_tables import START_TIME
from tests.support import (
    SimulatedCrash,
    assert_rows,
    make_centers_df,
    make_points_df,
    rows_of,
    setting,
    crash_at_commit,
)
from tests.test_streaming import BEFORE_OR_AFTER_COMMIT, FileStreamSource

PAGE_SIZE = 5
VECTORS = np.random.default_rng(0).normal(0, 3, (1200, 2))

# One center is duplicated on the next page, and one is far from all points.
CENTERS = [*VECTORS[:7], VECTORS[0], [90, 90]]
CLUSTER_NUMBERS = [3, 4, 8, 9, 15, 16, 23, 42, 50]


@contextmanager
def small_pages(spark, size=PAGE_SIZE):
    """Lower the broadcast limit to ``size`` centers and fail if more are collected at once."""
    with (
        setting(spark, limits.MAX_BROADCAST_VALUES.setting, 2 * size),
        mock.patch.object(
            Centers, "from_rows", wraps=Centers.from_rows
        ) as from_rows_spy,
    ):
        yield
    assert all(len(call.args[0]) <= size for call in from_rows_spy.call_args_list)


def list_scratch_tables(spark):
    names = os.listdir(urlparse(get_scratch_root(spark)).path)
    return {name for name in names if name.startswith("table-")}


@pytest.fixture
def points(spark):
    weighted = make_points_df(
        spark, VECTORS, weights=[i % 4 for i in range(len(VECTORS))]
    )
    day = expr("timestamp_seconds(86400 * nullif(point_id % 4, 1))")
    return weighted.withColumn("created_at", day).coalesce(2)


@pytest.fixture
def centers(spark):
    return make_centers_df(spark, CENTERS, CLUSTER_NUMBERS).coalesce(1)


def test_fingerprint_is_independent_of_paging(spark, centers):
    collected = materialize_centers(centers)
    with small_pages(spark):
        table = materialize_centers(centers)
        other = materialize_centers(make_centers_df(spark, CENTERS))
        assert isinstance(table, CenterTable) and table[1:] == (collected.size, 2)
        assert table.fingerprint == collected.fingerprint != other.fingerprint


def test_refinement_resumes_and_cleans_up_scratch_tables(
    spark, points, centers, tmp_path, store
):
    unpaged = CenterRefinementJob(centers, str(tmp_path / "whole"))
    tables_before = list_scratch_tables(spark)
    unpaged.run_until_stable(points, most_iterations=2)
    with small_pages(spark):
        with crash_at_commit(2), pytest.raises(SimulatedCrash):
            CenterRefinementJob(centers, store).run_until_stable(
                points, most_iterations=2
            )
        paged = CenterRefinementJob(centers, store)
        paged.run_until_stable(points, most_iterations=2)
    assert_rows(paged.history(), rows_of(unpaged.history()))
    assert_rows(paged.centers(), rows_of(unpaged.centers()))
    assert list_scratch_tables(spark) == tables_before
    with pytest.raises(ValueError, match="paged"):
        CenterRefinementJob(centers, store)


@pytest.mark.parametrize(
    "page", [PAGE_SIZE, len(CENTERS)], ids=["many centers", "many days"]
)
def test_paged_daily_tracking_matches_unpaged(spark, points, centers, page):
    expected = track_centers_daily(points, centers, "created_at")
    with small_pages(spark, page):
        tracked = track_centers_daily(points, centers, "created_at")
    assert tracked.dtypes == expected.dtypes and tracked.inputFiles()
    assert_rows(tracked, rows_of(expected))


def test_paged_seeding_from_existing_centers_matches_unpaged(spark, points, centers):
    expected = rows_of(seed_centers(points, 3, seed=5, existing=centers))
    with small_pages(spark):
        assert_rows(seed_centers(points, 3, seed=5, existing=centers), expected)


@pytest.mark.parametrize("k", [3, 6, 20])
def test_paged_pruning_matches_unpaged(spark, points, centers, k):
    expected = prune_centers(points, centers, k)
    with (
        small_pages(spark),
        mock.patch("tallypoint.operators.pruning._STORED_CHOICES", 3),
    ):
        for actual_df, expected_df in zip(prune_centers(points, centers, k), expected):
            assert actual_df.dtypes == expected_df.dtypes
            assert_rows(actual_df, rows_of(expected_df))


def test_paged_refresh_matches_unpaged(spark, points, tmp_path):
    def run_refresh(name):
        job = CenterStore(spark, str(tmp_path / name))
        job.start_from(make_centers_df(spark, CENTERS[-3:], CLUSTER_NUMBERS[-3:]))
        return job.refresh(points, iterations=1, seedings=1), job.current(), job.moves()

    expected = list(map(rows_of, run_refresh("whole")))
    with small_pages(spark, 2):
        for actual_df, expected_rows in zip(run_refresh("paged"), expected):
            assert expected_rows
            assert_rows(actual_df, expected_rows)


@BEFORE_OR_AFTER_COMMIT
def test_lines_are_labelled_exactly_once_across_restart(
    spark, centers, tmp_path, store, after
):
    source = FileStreamSource(spark, tmp_path, "point_lines")
    texts = ["1 2", "bad", None, "80 80", "-3 0"]
    lines = [(i, 7, text, None, START_TIME) for i, text in enumerate(texts)]
    source.drop(lines[:3] * 2)
    with small_pages(spark):
        with crash_at_commit(1, after), pytest.raises(StreamingQueryException):
            LabellingStream(centers, store).catch_up(source.stream())
        source.drop(lines)
        LabellingStream(centers, store).catch_up(source.stream())
    paged, unpaged = (
        LabellingStream(centers, path) for path in (store, str(tmp_path / "whole"))
    )
    unpaged.catch_up(source.stream())
    paged.compact()
    assert paged.read().count() == 3
    assert_rows(paged.read(), rows_of(unpaged.read()))
    assert_rows(paged.quarantine(), rows_of(unpaged.quarantine()))
    with small_pages(spark), pytest.raises(ValueError, match="needs centers within"):
        LabellingStream(centers, str(tmp_path / "whole"))


@pytest.mark.parametrize("job", [HourlyClusterStream, AdaptiveKMeansStream])
def test_paged_point_streams_match_unpaged_after_restart(
    spark, centers, tmp_path, store, job
):
    source = FileStreamSource(spark, tmp_path, "weighted_points")
    tables_before = list_scratch_tables(spark)
    for ids in (range(600), range(600, 1200)):
        timestamps = {i: START_TIME + timedelta(hours=i % 2) for i in ids}
        source.drop(
            (i, 0, list(VECTORS[i]), i % 3, timestamps[i], START_TIME) for i in ids
        )
    unpaged = job(centers, str(tmp_path / "whole"))
    unpaged.catch_up(source.stream())
    with small_pages(spark):
        with crash_at_commit(1, after=True), pytest.raises(StreamingQueryException):
            job(centers, store).catch_up(source.stream())
        paged = job(centers, store)
        paged.catch_up(source.stream())
    assert_rows(paged.read(), rows_of(unpaged.read()))
    assert list_scratch_tables(spark) == tables_before
    if job is AdaptiveKMeansStream:
        assert_rows(paged.centers(), rows_of(unpaged.centers()))
        assert paged.centers().filter("center[0] = 90").isEmpty()
