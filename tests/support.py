"""Test helpers: a local Spark session and DataFrame assertions against expected rows or DuckDB."""

import math
import os
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
from pyspark.sql import SparkSession

from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.points import declare_dimension
from tallypoint.sources.tables import SCHEMAS
from tallypoint.storage.commits import CommitLog


def start_session():
    """Start a local session with one task retry and a non-UTC zone to expose time zone bugs."""
    spark = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_test_data_dir(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def recorded_work(spark):
    """Record the block's file ``bytes_read`` and executed physical ``plans``, available on exit."""

    def snapshot_metrics():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return sum(stats.getBytesRead() for stats in fs_stats), executions

    metrics = SimpleNamespace(plans="")
    bytes_before, prior_executions = snapshot_metrics()
    last_id = (
        prior_executions.last().executionId() if prior_executions.nonEmpty() else -1
    )
    yield metrics
    bytes_after, executions = snapshot_metrics()
    metrics.bytes_read, newest_first = (
        bytes_after - bytes_before,
        executions.reverseIterator(),
    )
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_id
    ):
        metrics.plans += execution.physicalPlanDescription()


def get_shuffle_bytes(spark):
    """Return the total shuffle bytes written by this local session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_at_commit(version, after=False):
    """Simulate a crash just before, or just ``after``, a job publishes commit ``version``."""
    original_commit = CommitLog.commit

    def commit_or_crash(log, *args, **kwargs):
        should_crash = log.version + 1 == version
        if after or not should_crash:
            original_commit(log, *args, **kwargs)
        if should_crash:
            raise SimulatedCrash

    return mock.patch.object(CommitLog, "commit", commit_or_crash)


def write_text_file(directory, content, name="input.txt"):
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return str(path)


def make_documents_df(spark, texts):
    return rows_to_df(spark, enumerate(texts), "doc_id bigint, body string")


def make_points_df(spark, vectors, weights=None, dimension=None):
    """Build points with IDs starting at 0, adding a weight column only if ``weights`` is given."""
    columns = [range(len(vectors)), [[float(x) for x in vector] for vector in vectors]]
    schema = "point_id bigint, vector array<double>"
    if weights is not None:
        columns = [*columns, weights]
        schema = f"{schema}, weight bigint"
    points = rows_to_df(spark, zip(*columns), schema)
    return declare_dimension(points, dimension or len(vectors[0]))


def make_centers_df(spark, vectors, numbers=None, dimension=None):
    rows = zip(
        numbers or range(len(vectors)),
        [[float(x) for x in vector] for vector in vectors],
    )
    centers = rows_to_df(spark, rows, "cluster_no int, center array<double>")
    return declare_dimension(centers, dimension or len(vectors[0]), "center")


def rows_of(frame):
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    return _sorted_rows(frame.toArrow())


def assert_rows(frame, expected):
    """Assert that the rows match ``expected``, ignoring order and floating-point rounding."""
    _assert_rows_close(rows_of(frame), sorted(map(tuple, expected), key=_sort_key))


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(frame, sql, data_dir):
    """Assert that the column names and rows match the result of running ``sql`` in DuckDB."""
    expected = run_sql(sql, data_dir)
    assert frame.columns == expected.column_names
    _assert_rows_close(rows_of(frame), _sorted_rows(expected))


def _sorted_rows(table):
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in values
        ]
        for values in (column.to_pylist() for column in table.columns)
    ]
    return sorted(zip(*columns), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None or value != value:
        return 0, value is None
    return 1, float(f"{value:.9e}") if isinstance(value, float) else value


def _assert_rows_close(actual, expected):
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _is_close(found, wanted):
    if isinstance(found, (list, tuple)) and wanted is not None:
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted
