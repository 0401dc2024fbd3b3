import logging
import os
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallypoint.jobs.clustering import coreset_kmedian_job, kmeans_job
from tallypoint.jobs.numbers import number_statistics_job, sum_of_squares_job
from tallypoint.jobs.point_files import LabelledPoints, load_point_files
from tallypoint.jobs.word_counts import word_count_job
from tallypoint.operators import coreset
from tallypoint.stopwatch import Stopwatch
from tests import brute_force
from tests.support import (
    assert_rows,
    make_centers_df,
    recorded_work,
    rows_of,
    write_text_file,
)

POINTS = np.vstack(
    [np.random.default_rng(0).normal(size=(200, 3)), np.full((100, 3), 5.0)]
)
POINT_LINES = [" ".join(map(str, point)) for point in POINTS] + ["", "x y z", "1 2"]


def run_kmeans(spark, path, **options):
    return kmeans_job(spark, path, k=4, iterations=2, **options)


def run_coreset(spark, path, **options):
    return coreset_kmedian_job(spark, path, k=4, parts=3, iterations=2, **options)


def test_sum_of_squares_counts_rejected_tokens(spark, tmp_path):
    assert_rows(
        sum_of_squares_job(spark, write_text_file(tmp_path, "3 -4\nNaN n/a")),
        [(2, 2, 25)],
    )
    assert_rows(
        sum_of_squares_job(spark, write_text_file(tmp_path, "", "empty")),
        [(0, 0, None)],
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("-4 -2 -2.0 x", [(2, 1, 1 / 3, -2, 3, 1), (1, 2, 2 / 3, -2, 3, 1)]),
        ("-1 0 -3", [(None, 3, 1, 0, 3, 0)]),
        (
            "1e300 1e-300 -2e-300",
            [(1, 1, 1 / 3, 1e300, 3, 0), (0, 2, 2 / 3, 1e300, 3, 0)],
        ),
        ("x", []),
    ],
)
def test_number_statistics(spark, tmp_path, text, expected):
    assert_rows(number_statistics_job(spark, write_text_file(tmp_path, text)), expected)


@pytest.mark.parametrize(
    "job", [sum_of_squares_job, number_statistics_job, run_kmeans, run_coreset]
)
def test_rejects_non_finite_input_in_strict_mode_and_missing_paths(
    spark, tmp_path, job
):
    with pytest.raises(PySparkException, match="non_finite input"):
        job(spark, write_text_file(tmp_path, "1\nInfinity"), strict=True).collect()
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "absent"))


def test_word_count_job_writes_and_times_each_method(spark, tmp_path, store):
    methods = ["one_round", "random_buckets", "partitions"]
    stopwatch = Stopwatch()
    summary = word_count_job(
        spark, 3, write_text_file(tmp_path, "a bb a\n\nbb "), store, stopwatch
    )
    assert_rows(summary, [(method, 5, 3, 1.0) for method in methods])
    assert list(stopwatch.seconds) == methods
    for method in methods:
        counts = spark.read.parquet(f"{store}/{method}").select("word", "n")
        assert_rows(counts, [("a", 2), ("bb", 2), ("", 1)])
    with pytest.raises(ValueError, match="k must be"):
        word_count_job(spark, 0, str(tmp_path))


@pytest.mark.parametrize("job", [run_kmeans, run_coreset])
def test_clustering_is_deterministic_for_same_input_and_seed(spark, tmp_path, job):
    result = job(spark, write_text_file(tmp_path, "\n".join(POINT_LINES)))
    rows = result.orderBy("cluster_no").collect()
    centers = [row.center for row in rows]
    assert [row.n for row in rows] == brute_force.cluster_weights(POINTS, centers)
    assert (rows[0].total_points, rows[0].rejected) == (300, 3)
    assert rows[0].objective == pytest.approx(brute_force.objective(POINTS, centers))

    crlf_path = write_text_file(tmp_path, "\r\n".join(POINT_LINES), "copy")
    assert_rows(job(spark, crlf_path, dimension=3), rows_of(result))


@pytest.mark.parametrize("job", [run_kmeans, run_coreset])
def test_scans_files_once_without_shuffling_raw_text(spark, tmp_path, job):
    path = write_text_file(tmp_path, "\n".join(POINT_LINES * 50))
    with recorded_work(spark) as metrics:
        job(spark, path, dimension=3).collect()
    assert os.path.getsize(path) <= metrics.bytes_read < 1.5 * os.path.getsize(path)
    assert metrics.plans and not re.search(
        r"partitioning\((raw_line|value)", metrics.plans
    )


def test_malformed_lines_do_not_affect_partition_count_or_centers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(coreset, "_PART_COORDINATES", 100)
    clean_result, dirty_result = (
        coreset_kmedian_job(
            spark, write_text_file(tmp_path, sep.join(POINT_LINES), name), 4, None, 1
        )
        for name, sep in (("clean", "\n"), ("dirty", "\njunk\n\n"))
    )
    assert clean_result.first().parts == 9
    assert_rows(dirty_result.drop("rejected"), rows_of(clean_result.drop("rejected")))


def test_heavily_duplicated_line_is_split_evenly_across_partitions(
    spark, tmp_path, monkeypatch
):
    original_fit, sizes = coreset.fit_in_tasks, []

    def record_sizes_and_fit(partitioned, *args, **options):
        sizes.extend(
            row["count"] for row in partitioned.groupBy("part_no").count().collect()
        )
        return original_fit(partitioned, *args, **options)

    monkeypatch.setattr(coreset, "fit_in_tasks", record_sizes_and_fit)
    result = run_coreset(spark, write_text_file(tmp_path, "7\n" * 10**6), dimension=1)
    assert_rows(result.select("center", "n"), [([7], 10**6)])
    assert sizes == pytest.approx([10**6 / 3] * 3, rel=0.01)


@pytest.mark.parametrize("carry_previous, center", [(False, 4), (True, 6)])
def test_kmeans_job_supports_carry_previous(spark, tmp_path, carry_previous, center):
    result = run_kmeans(
        spark,
        write_text_file(tmp_path, "4\n4"),
        dimension=1,
        carry_previous=carry_previous,
    )
    assert_rows(result.select("start_point", "center"), [([4], [center])])


def test_coreset_job_times_steps_and_logs_summary(spark, tmp_path, caplog):
    stopwatch = Stopwatch()
    with caplog.at_level(logging.INFO, "tallypoint"):
        run_coreset(
            spark, write_text_file(tmp_path, "1\n2"), dimension=1, stopwatch=stopwatch
        )
    assert list(stopwatch.seconds) == ["summarising", "final fit", "scoring"]
    assert "clustered 2 points in 3 parts with FitSpec(k=4, iterations=2" in caplog.text


def test_load_point_files_quarantines_malformed_lines(spark, tmp_path, store):
    load_point_files(spark, write_text_file(tmp_path, "1 2\n1,2"), store, dimension=2)
    assert_rows(
        spark.read.parquet(f"{store}/area=points").select("vector"), [([1, 2],)]
    )
    quarantine = spark.read.parquet(f"{store}/area=quarantine")
    assert_rows(quarantine.select("raw_line", "status"), [("1,2", "malformed")])


def test_relabelling_overwrites_only_selected_datasets(spark, tmp_path, store):
    centers = make_centers_df(spark, [[0], [10]])
    input_dir = tmp_path / "in"
    for dataset_id, text in enumerate(["1\n9\nbad", "2\n", "3"]):
        write_text_file(input_dir, text, f"dataset_id={dataset_id}/points")
    labelled = LabelledPoints(spark, store)
    labelled.label_files(str(input_dir), centers)
    assert_rows(labelled.quarantine(), [(0, "bad", "malformed")])
    assert_rows(
        labelled.listing(),
        [(0, 0, 1, 1), (0, 1, 1, 1), (0, -1, 1, None), (1, 0, 1, 2), (2, 0, 1, 3)],
    )

    for dataset_id, text in enumerate(["4", "8", ""]):
        write_text_file(input_dir, text, f"dataset_id={dataset_id}/points")
    LabelledPoints(spark, store).label_files(str(input_dir), centers, datasets=[0, 2])
    assert_rows(LabelledPoints(spark, store).points(), [(0, 0, [4], 4), (1, 0, [2], 2)])
    assert_rows(LabelledPoints(spark, store).quarantine(), [])


def test_labelling_requires_dataset_partition_directories(spark, tmp_path, store):
    path = write_text_file(tmp_path, "1")
    centers = make_centers_df(spark, [[0]])
    with pytest.raises(PySparkException, match="outside folders named dataset_id="):
        LabelledPoints(spark, store).label_files(path, centers)
