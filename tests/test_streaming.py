import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tallypoint.sources.streams import read_document_stream, read_table_stream
from tallypoint.storage.commits import CommitLog
from tallypoint.streaming.clustering import AdaptiveKMeansStream, CoresetStream
from tallypoint.streaming.counts import NumberSummaryStream, WordCountStream
from tallypoint.streaming.labelling import HourlyClusterStream, LabellingStream
from tests import brute_force
from tests.odd_tables import START_TIME, write_table
from tests.support import assert_rows, make_centers_df, crash_at_commit, write_text_file

BEFORE_OR_AFTER_COMMIT = pytest.mark.parametrize(
    "after", [False, True], ids=["before", "after"]
)


class FileStreamSource:
    """File-based streaming source for tests. Each file written becomes one micro-batch."""

    def __init__(self, spark, folder, table):
        self._spark = spark
        self._folder = folder / "inbox"
        self._table = table
        self._files = 0

    def drop(self, rows):
        self._files += 1
        write_table(self._folder / f"{self._files}.parquet", self._table, rows)

    def drop_points(self, vectors):
        first_id = self._files * 10**6
        self.drop(
            (first_id + i, 0, list(v), 1, START_TIME, START_TIME)
            for i, v in enumerate(vectors)
        )

    def stream(self):
        return read_table_stream(
            self._spark, str(self._folder), self._table, files_per_batch=1
        )


@BEFORE_OR_AFTER_COMMIT
def test_word_counts_recover_after_crash(spark, tmp_path, store, after):
    def run_stream():
        WordCountStream(spark, store).catch_up(
            read_document_stream(spark, str(tmp_path / "in"), 1)
        )

    write_text_file(tmp_path, "a b\n\n", "in/1")
    write_text_file(tmp_path, "a b\n", "in/2")
    with crash_at_commit(2, after), pytest.raises(StreamingQueryException):
        run_stream()
    write_text_file(tmp_path, "a", "in/3")
    run_stream()
    assert_rows(WordCountStream(spark, store).read(), [("a", 3), ("b", 2), ("", 1)])


@BEFORE_OR_AFTER_COMMIT
def test_number_lines_are_counted_once_after_crash(spark, tmp_path, store, after):
    source = FileStreamSource(spark, tmp_path, "number_lines")
    line = (1, 7, "-3 -4 x", START_TIME, START_TIME)
    source.drop([line, line, (2, 7, None, None, START_TIME)])
    with crash_at_commit(1, after), pytest.raises(StreamingQueryException):
        NumberSummaryStream(spark, store).catch_up(source.stream())
    source.drop([line, (3, 7, "-1", START_TIME, START_TIME + timedelta(days=400))])
    NumberSummaryStream(spark, store).catch_up(source.stream())
    assert_rows(
        NumberSummaryStream(spark, store).read(),
        [(7, START_TIME.date(), 3, 1, -1, 26), (7, None, 0, 0, None, None)],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_compaction_merges_batches_while_stream_is_running(spark, tmp_path, store):
    for i in range(2):
        write_text_file(tmp_path, "a b", f"in/{i}")
    job = WordCountStream(spark, store)
    query = job.start(read_document_stream(spark, str(tmp_path / "in"), 1))
    try:
        query.processAllAvailable()
        assert len(CommitLog(spark, store).state["counts"]) == 2
        job.compact()
        assert len(CommitLog(spark, store).state["counts"]) == 1
        os.rename(write_text_file(tmp_path, "a", "draft"), tmp_path / "in/2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(WordCountStream(spark, store).read(), [("a", 3), ("b", 2)])


def test_unseen_records_are_counted_regardless_of_lateness(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, "number_lines")
    old_rows = [(line_id, 7, "1", START_TIME, START_TIME) for line_id in (1, 2)]
    for batch in (
        [old_rows[0], (3, 7, "1", START_TIME, START_TIME + timedelta(days=3000))],
        old_rows,
    ):
        source.drop(batch)
        job = NumberSummaryStream(spark, store)
        job.catch_up(source.stream())
    assert_rows(job.read().select("n"), [(3,)])


def test_running_stream_ingests_files_of_any_age(spark, tmp_path, store):
    write_text_file(tmp_path, "new", "in/1")
    job = WordCountStream(spark, store)
    query = job.start(read_document_stream(spark, str(tmp_path / "in")))
    try:
        query.processAllAvailable()
        archived = write_text_file(tmp_path, "old", "archived")
        os.utime(archived, (0, 0))
        os.link(archived, tmp_path / "in" / "2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [("new", 1), ("old", 1)])


def test_each_line_is_labelled_or_quarantined_once(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, "point_lines")
    centers = make_centers_df(spark, [[0], [10]])
    lines = [
        (i, 7, text, None, START_TIME)
        for i, text in enumerate(["1", "bad", None, "8", "1"])
    ]
    for batch in (lines[:3] * 2, lines):
        source.drop(batch)
        LabellingStream(centers, store).catch_up(source.stream())
    job = LabellingStream(centers, store)
    assert_rows(job.read(), [(0, 7, [1], 0, 1), (3, 7, [8], 1, 2), (4, 7, [1], 0, 1)])
    assert_rows(job.quarantine(), [(1, 7, "bad", "malformed")])


def test_late_point_updates_its_hourly_window(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, "weighted_points")
    centers = make_centers_df(spark, [[0]])
    later = START_TIME + timedelta(days=300, minutes=30)
    for batch in (
        [(1, 0, [1.0], 5, START_TIME, START_TIME), (2, 0, [7.0], -1, later, later)],
        [(3, 0, [3.0], 1, START_TIME, later), (4, 0, [9.0], 1, None, later)],
    ):
        source.drop(batch)
        HourlyClusterStream(centers, store).catch_up(source.stream())
    assert_rows(
        HourlyClusterStream(centers, store).read(),
        [
            (datetime(2025, 3, 3, 22), 0, 2, 2, 3),
            (datetime(2025, 12, 28, 23), 0, 1, 7, 7),
        ],
    )
    with pytest.raises(ValueError, match="holds results for"):
        HourlyClusterStream(make_centers_df(spark, [[1]]), store)


def test_streaming_coreset_stays_bounded_and_retains_old_clusters(
    spark, tmp_path, store
):
    source = FileStreamSource(spark, tmp_path, "weighted_points")
    rng = np.random.default_rng(0)
    batches = [rng.normal(mean, 1, (300, 2)) for mean in (0, 50, 100)]
    for batch in [*batches, [[1.0]]]:
        source.drop_points(batch)
    with crash_at_commit(2, after=True), pytest.raises(StreamingQueryException):
        CoresetStream(spark, store, 2, most_rows=30).catch_up(source.stream())
    job = CoresetStream(spark, store, 2, most_rows=30)
    job.catch_up(source.stream())
    assert job.read().count() == 30
    rows = job.fit(k=3).collect()
    assert [(row.weight, row.total_points) for row in rows] == [(300, 900)] * 3
    assert (
        brute_force.objective(np.vstack(batches), [row.center for row in rows]) < 1.35
    )


def test_empty_cluster_is_reseeded_and_assigned_points(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, "weighted_points")
    centers = make_centers_df(spark, [[0], [-1e6]])
    for _ in range(2):
        source.drop_points([[0.0]] * 50 + [[100.0]] * 50)
        AdaptiveKMeansStream(centers, store).catch_up(source.stream())
    sizes = (
        AdaptiveKMeansStream(centers, store)
        .read()
        .groupBy("batch_no", "cluster_no")
        .count()
    )
    assert_rows(sizes, [(0, 0, 100), (1, 0, 50), (1, 1, 50)])


def test_decay_downweights_old_batches(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, "weighted_points")
    centers = make_centers_df(spark, [[7]])
    job = AdaptiveKMeansStream(centers, store, decay=0.25)
    for value in (0.0, 10.0):
        source.drop_points([[value]] * 4)
        job.catch_up(source.stream())
    assert_rows(job.centers(), [(0, [8])])
    assert_rows(job.read().select("batch_no", "distance").distinct(), [(0, 7), (1, 10)])
