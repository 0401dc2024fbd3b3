"""Test crash recovery and reruns for jobs that checkpoint their progress to a store."""

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallypoint import limits
from tallypoint.jobs import requested_runs
from tallypoint.jobs.daily_coresets import DailyCoresets
from tallypoint.jobs.refinement import CenterRefinementJob
from tallypoint.jobs.stored_counts import ValueCountStore, WordCountStore
from tallypoint.operators.frames import rows_to_df
from tallypoint.sources.text_files import read_vectors
from tallypoint.storage.commits import CommitLog
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    assert_rows,
    make_centers_df,
    make_points_df,
    recorded_work,
    rows_of,
    setting,
    crash_at_commit,
    write_text_file,
)

POINTS = np.random.default_rng(0).normal(size=(300, 2))


@pytest.fixture(params=["4000000", "1"], ids=["broadcast loads", "shuffled loads"])
def either_plan(spark, request):
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, request.param):
        yield


def test_documents_are_counted_once_across_crashes_and_replays(
    spark, store, either_plan
):
    schema = "doc_id bigint, body string"
    first = rows_to_df(spark, [(1, "a a b"), (1, "a a b"), (9, None)], schema)
    second = rows_to_df(spark, [(1, "a a b"), (2, "a a b"), (3, "c")], schema)
    assert WordCountStore(spark, store).apply(first) == 2
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        WordCountStore(spark, store).apply(second)
    assert_rows(WordCountStore(spark, store).read(), [("a", 2, 1), ("b", 1, 1)])

    batches = (second, second, first, first.limit(0))
    assert [WordCountStore(spark, store).apply(batch) for batch in batches] == [
        2,
        0,
        0,
        0,
    ]
    assert_rows(
        WordCountStore(spark, store).read(), [("a", 4, 2), ("b", 2, 2), ("c", 1, 1)]
    )
    assert CommitLog(spark, store).version == 2


def test_only_compaction_rewrites_data_and_results_are_preserved(spark, store):
    batches = [
        rows_to_df(spark, [(i, "a")], "doc_id bigint, body string") for i in range(4)
    ]
    for batch in batches[:3]:
        WordCountStore(spark, store).apply(batch)
    assert not CommitLog(spark, store).unused_folders()
    with crash_at_commit(4), pytest.raises(SimulatedCrash):
        WordCountStore(spark, store).compact()
    assert len(CommitLog(spark, store).state["counts"]) == 3

    WordCountStore(spark, store).compact()
    assert [
        len(CommitLog(spark, store).state[name]) for name in ("counts", "ledger")
    ] == [1, 1]
    assert [WordCountStore(spark, store).apply(batch) for batch in batches[2:]] == [
        0,
        1,
    ]
    assert_rows(WordCountStore(spark, store).read(), [("a", 4, 4)])


def test_single_old_id_does_not_trigger_full_ledger_scan(spark, store):
    def make_lines_df(ids_df):
        return ids_df.selectExpr(
            "id * 1000003 AS line_id", "1L AS dataset_id", "'' AS raw_line"
        )

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ValueCountStore(spark, store).apply(make_lines_df(spark.range(400_000)))
    batch = make_lines_df(spark.range(1).union(spark.range(400_000, 400_010)))
    with recorded_work(spark) as metrics:
        assert ValueCountStore(spark, store).apply(batch) == 10
    log = CommitLog(spark, store)
    assert metrics.bytes_read < (log.data / log.state["ledger"][0]).size() / 3
    assert "LessThanOrEqual(line_id,0)" in metrics.plans


def test_distribution_is_rescaled_when_maximum_changes(spark, store):
    schema = "line_id bigint, dataset_id bigint, raw_line string"
    counts = ValueCountStore(spark, store)
    counts.apply(rows_to_df(spark, [(1, 7, "-0 -2 x")], schema))
    assert_rows(counts.distribution(), [(7, 0, 1, None, 0.5), (7, -2, 1, None, 0.5)])
    counts.apply(rows_to_df(spark, [(2, 7, "0 4")], schema))
    assert_rows(
        counts.distribution(),
        [(7, 0, 2, 0, 0.5), (7, -2, 1, -0.5, 0.25), (7, 4, 1, 1, 0.25)],
    )


def test_resumed_refinement_matches_uninterrupted_run(spark, tmp_path, store):
    points = make_points_df(spark, POINTS)
    centers = make_centers_df(spark, POINTS[:3])
    baseline = CenterRefinementJob(centers, str(tmp_path / "unbroken"))
    baseline.run_until_stable(points, most_iterations=4)
    assert_rows(
        baseline.centers(),
        enumerate(brute_force.run_lloyd(POINTS, POINTS[:3], 4).tolist()),
    )

    with crash_at_commit(3), pytest.raises(SimulatedCrash):
        CenterRefinementJob(centers, store).run_until_stable(points, most_iterations=4)
    resumed = CenterRefinementJob(centers, store)
    assert resumed.history().count() == 2
    for _ in ("unfinished", "finished"):
        for other_points in (
            points.filter("point_id > 0"),
            make_points_df(spark, 100 * POINTS),
        ):
            with pytest.raises(ValueError, match="other points"):
                resumed.run_until_stable(other_points, most_iterations=4)
        resumed.run_until_stable(points.repartition(3), most_iterations=4)
    assert_rows(resumed.history(), rows_of(baseline.history()))
    with pytest.raises(ValueError, match="holds results for"):
        CenterRefinementJob(make_centers_df(spark, POINTS[:2]), store)


def test_requests_are_validated_independently(spark):
    valid = {" +5  032 -0 ": (5, 32, 0), f"2147483647 {'0' * 30}1 0": (2**31 - 1, 1, 0)}
    invalid = [
        None,
        "",
        "1 2",
        "1 2 3 4",
        "0 1 1",
        "1 0 1",
        "1 1 -1",
        "1.0 1 1",
        "one 1 1",
    ]
    invalid += ["2147483648 1 1", "1\t1 1", "1 1 1\n", "\N{ARABIC-INDIC DIGIT ONE} 1 1"]
    lines = [*valid, *invalid]
    requests = rows_to_df(spark, enumerate(lines), "run_id bigint, arg_line string")
    expected = [
        (run_id, *valid.get(line, (None,) * 3)) for run_id, line in enumerate(lines)
    ]
    assert_rows(requested_runs.parse_requests(requests), expected)


def test_only_unfinished_requests_run_after_crash(spark, tmp_path, store, monkeypatch):
    lines = ["2 3 1", "3 3 0", "2 5 1", "+2 5 1", "bad"]
    requests = rows_to_df(spark, enumerate(lines), "run_id bigint, arg_line string")
    points = make_points_df(spark, POINTS)
    expected = rows_of(
        requested_runs.run_requests(requests, points, str(tmp_path / "unbroken"))
    )
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        requested_runs.run_requests(requests, points, store)

    fit = requested_runs.fit_through_coresets
    calls = []
    monkeypatch.setattr(
        requested_runs,
        "fit_through_coresets",
        lambda *args: calls.append(args) or fit(*args),
    )
    for _ in range(2):
        assert_rows(requested_runs.run_requests(requests, points, store), expected)
    assert len(calls) == 1
    with pytest.raises(ValueError, match="holds results for"):
        requested_runs.run_requests(
            requests, make_points_df(spark, 100 * POINTS), store
        )


def test_requests_share_one_scan_and_complete_above_broadcast_limit(
    spark, tmp_path, store
):
    lines = ["3 4 1", "60 4 0", "61 4 0", "101 4 0", "2 2 0"]
    requests = rows_to_df(spark, enumerate(lines), "run_id bigint, arg_line string")
    vectors = np.random.default_rng(0).normal(size=(2000, 16))
    path = write_text_file(
        tmp_path, "\n".join(" ".join(map(str, vector)) for vector in vectors)
    )
    points = read_vectors(spark, path, 16)
    with recorded_work(spark) as metrics:
        expected = requested_runs.run_requests(
            requests, points, str(tmp_path / "roomy")
        )
    assert metrics.bytes_read < 1.5 * os.path.getsize(path)
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, 1600):
        actual = requested_runs.run_requests(requests, points, store)
    assert_rows(actual, rows_of(expected))
    assert_rows(actual.selectExpr("status", "size(centers) = k"), [("done", True)] * 5)


def test_rerunning_a_day_replaces_only_its_coreset(spark, store):
    def make_daily_points(values, days):
        day = lit(days)[col("point_id").cast("int")]
        points = make_points_df(spark, [[value] for value in values])
        return points.withColumn("time", timestamp_seconds(day * 86400 + 86399))

    DailyCoresets(spark, store).update(
        make_daily_points([1, 2, 3, 4], [0, 1, 6, 7]), "time"
    )
    rerun_days = [date(1970, 1, 2), date(1970, 1, 7)]
    DailyCoresets(spark, store).update(
        make_daily_points([99, 10, 10], [0, 6, 6]), "time", rerun_days
    )
    assert_rows(
        DailyCoresets(spark, store).cluster_windows(k=1),
        [
            (date(1970, 1, 1), 0, [1], 1, 1),
            (date(1970, 1, 7), 0, [7], 3, 3),
            (date(1970, 1, 8), 0, [8], 3, 3),
        ],
    )
