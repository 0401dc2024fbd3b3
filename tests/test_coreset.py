import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallypoint import limits
from tallypoint.operators import coreset
from tallypoint.operators.fitting import FitSpec
from tallypoint.operators.kmeans import fit_in_tasks
from tallypoint.operators.points import collapse_repeated_points
from tallypoint.operators.scans import SparkScan, TaskScan, scan_summary
from tallypoint.operators.summaries import summarize_points
from tests.support import assert_rows, make_points_df, rows_of, setting


@pytest.fixture
def two_spots(spark):
    return make_points_df(spark, [[0, 0]] * 30 + [[10, 0]] * 10)


@pytest.mark.parametrize("parts", [1, 4, 2**31 - 1])
def test_finds_both_clusters_for_any_partition_count(two_spots, parts):
    weights = (
        coreset.build_coreset(two_spots, 2, parts, 1).groupBy("center").sum("weight")
    )
    assert_rows(weights, [([0, 0], 30), ([10, 0], 10)])
    result = coreset.coreset_kmedian(two_spots, 2, parts, 1).drop("cluster_no")
    assert_rows(result, [([0, 0], 30, parts, 40, 0.0), ([10, 0], 10, parts, 40, 0.0)])


def test_final_fit_uses_coreset_weights(two_spots):
    for points in (two_spots, collapse_repeated_points(two_spots)):
        result = coreset.coreset_kmedian(points, k=1, parts=7, iterations=1)
        assert_rows(result, [(0, [2.5, 0], 40, 7, 40, 3.75)])


def test_carry_previous_applies_to_partition_fits_and_final_fit(spark):
    points = make_points_df(spark, [[4], [4]])
    result = coreset.coreset_kmedian(
        points, k=1, parts=1, iterations=2, carry_previous=True
    )
    assert_rows(result.select("center"), [([9.0],)])


@pytest.mark.parametrize("k, parts, iterations", [(0, 2, 1), (2, 0, 1), (2, 2, -1)])
@pytest.mark.parametrize("operator", [coreset.build_coreset, coreset.coreset_kmedian])
def test_rejects_invalid_arguments(two_spots, operator, k, parts, iterations):
    with pytest.raises(ValueError, match="must be an integer"):
        operator(two_spots, k, parts, iterations)


def test_hot_point_duplicates_are_split_evenly_across_partitions(spark):
    hot_point = make_points_df(spark, [[1]], weights=[7]).withColumn(
        "copies", lit(10**12 + 2)
    )
    rows = coreset.split_into_parts(hot_point, 4).collect()
    assert sorted(row.part_no for row in rows) == [0, 1, 2, 3]
    assert sorted(row.copies - 10**12 // 4 for row in rows) == [0, 0, 1, 1]
    assert sum(row.weight for row in rows) == 7


@pytest.mark.parametrize("copies", [None, "1 + id % 3"])
def test_small_partition_sizes_differ_by_at_most_one(spark, capsys, copies):
    points = spark.range(987).selectExpr(
        "*", "id AS point_id", "array(double(id)) AS vector"
    )
    points = points.withColumn("copies", expr(copies)) if copies else points
    partitioned = coreset.split_into_parts(points, 256)
    sizes = [row["count"] for row in partitioned.groupBy("part_no").count().collect()]
    assert len(sizes) == 256 and max(sizes) - min(sizes) <= 1
    fit_in_tasks(partitioned, "part_no", [FitSpec(2, 0)], within=["bundle"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "SinglePartition, ENSURE" not in plan


def test_partition_sizes_are_balanced_across_bundles(spark):
    points = spark.range(100_000).selectExpr("id AS point_id", "array(1D) AS vector")
    partitioned = coreset.split_into_parts(points, 1000)
    sizes = partitioned.groupBy("bundle", "part_no").count().collect()
    assert sorted(row.part_no for row in sizes) == list(range(1000))
    assert len({row.bundle for row in sizes}) == 6
    assert all(97 <= row["count"] <= 103 for row in sizes)


def test_default_partition_size_is_stable_as_input_grows():
    assert coreset.default_num_parts(0, 16) == 2
    for num_rows in (10**7, 10**12):
        assert num_rows / coreset.default_num_parts(num_rows, 16) == pytest.approx(
            65_536, rel=0.01
        )


def test_distributed_fallback_for_oversized_partitions_and_coresets_gives_same_result(
    spark,
):
    points = make_points_df(spark, np.random.default_rng(0).normal(size=(500, 2)))
    expected = rows_of(coreset.coreset_kmedian(points, 3, 4, 1))
    with (
        setting(spark, limits.MAX_TASK_VALUES.setting, 100),
        setting(spark, limits.MAX_BROADCAST_VALUES.setting, 70),
    ):
        assert_rows(coreset.coreset_kmedian(points.repartition(3), 3, 4, 1), expected)


@pytest.mark.parametrize("k, kind", [(10, TaskScan), (200_000, SparkScan)])
def test_final_fit_runs_locally_only_when_cheap(two_spots, k, kind):
    with scan_summary(
        two_spots, 200_000, FitSpec(k, 3).most_distances(200_000)
    ) as scan:
        assert isinstance(scan, kind)


def test_summary_preserves_count_weight_and_mean(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 3))
    weights = rng.integers(0, 9, 900)
    summary = summarize_points(make_points_df(spark, vectors, weights.tolist()), 40)
    rows = summarize_points(summary, 10, seed=1).collect()
    assert len(rows) == 10
    assert sum(row.copies for row in rows) == 900
    weighted_sum = sum(row.weight * np.array(row.vector) for row in rows)
    assert weighted_sum == pytest.approx(weights @ vectors)
