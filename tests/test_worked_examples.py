"""Test reports against hand-computed results on small inputs."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallypoint.jobs.refinement import CenterRefinementJob
from tallypoint.operators import diagnostics, inventory, lloyd, vocabulary, words
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.ranks import daily_distribution_shift
from tests.support import assert_rows, make_centers_df, make_points_df

SECONDS_PER_DAY = 86_400


def january_date(day):
    return date(1970, 1, day)


def make_timestamped_df(spark, rows, schema):
    """Build a DataFrame, converting each row's first value (epoch seconds) to a ``time`` column."""
    df = rows_to_df(spark, rows, f"time bigint, {schema}")
    return df.withColumn("time", timestamp_seconds("time"))


def make_1d_points_df(spark, values, **columns):
    point_index = col("point_id").cast("int")
    points = make_points_df(spark, [[value] for value in values])
    return points.withColumns(
        {name: lit(col_values)[point_index] for name, col_values in columns.items()}
    )


def test_dataset_sizes_include_empty_and_uncataloged_datasets(spark):
    catalog = rows_to_df(
        spark, [(1, "text"), (2, None)], "dataset_id bigint, kind string"
    )
    tables = [
        [(7, 1, "a"), (7, 1, "a"), (7, 1, "a"), (8, 1, None)],
        [(7, 1, ""), (9, 3, None)],
    ]
    schema = "id bigint, dataset_id bigint, line string"
    counts = [
        inventory.line_counts(rows_to_df(spark, rows, schema), "id", "line")
        for rows in tables
    ]
    expected = [(1, "text", 5, 2, 1), (2, None, 0, 0, 0), (3, None, 1, 0, 1)]
    assert_rows(inventory.dataset_sizes(catalog, counts), expected)


def test_word_length_distribution_handles_null_language_and_surrogate_pair(spark):
    rows = [("en", "ab ab c"), ("en", "😀"), (None, " x"), ("de", None)]
    counts = words.word_count(
        rows_to_df(spark, rows, "lang string, body string"), ["lang"]
    )
    assert_rows(
        vocabulary.word_length_distribution(counts, ["lang"]),
        [
            ("en", 1, 1, 1, 1 / 3, 1 / 4),
            ("en", 2, 2, 3, 2 / 3, 3 / 4),
            (None, 0, 1, 1, 0.5, 0.5),
            (None, 1, 1, 1, 0.5, 0.5),
        ],
    )


def test_vocabulary_growth_accumulates_across_date_gaps(spark):
    rows = [
        (SECONDS_PER_DAY - 1, "a bbb a"),
        (SECONDS_PER_DAY, "bbb"),
        (5 * SECONDS_PER_DAY, "a ccccc"),
        (None, "undated"),
    ]
    assert_rows(
        vocabulary.vocabulary_growth(
            make_timestamped_df(spark, rows, "body string"), "time"
        ),
        [
            (january_date(1), 3, 2, 2, 2),
            (january_date(2), 1, 0, 2, 2),
            (january_date(6), 2, 1, 3, 3),
        ],
    )


def test_representatives_break_ties_by_cluster_and_then_by_id(spark):
    points = make_1d_points_df(spark, [5, 11, 9, 10, 12])
    centers = make_centers_df(spark, [[0], [10], [99]])
    expected = [(0, 1, 0, 5), (1, 1, 3, 0), (1, 2, 1, 1)]
    assert_rows(diagnostics.cluster_representatives(points, centers, limit=2), expected)


def test_cluster_mix_handles_tie_and_null_group(spark):
    points = make_1d_points_df(spark, [1, 13, 10, 8], group=[7, 7, None, None])
    mix = diagnostics.cluster_mix(points, make_centers_df(spark, [[0], [10]]), "group")
    assert_rows(mix, [(7, 2, 2, 0, 0.5, 0.25 + 0.5), (None, 2, 1, 1, 1, 0.75)])


def test_point_equidistant_from_centroids_is_assigned_to_lower_label(spark):
    points = make_1d_points_df(spark, [0, 2, 3, 7, 1000], label=[1, 1, 2, 2, None])
    expected = [(1, 1, 2, 1, 1), (2, 1, 1, 0.5, 2), (2, 2, 1, 0.5, 2)]
    assert_rows(diagnostics.label_centroid_confusion(points), expected)


def test_tracked_centers_carry_forward_across_days_without_points(spark):
    rows = [
        (0, 0, [5.0], 1),
        (SECONDS_PER_DAY - 1, 1, [1.0], 3),
        (3 * SECONDS_PER_DAY, 2, [6.0], 2),
    ]
    rows += [(3 * SECONDS_PER_DAY, 3, [20.0], 0), (None, 4, [50.0], 9)]
    points = make_timestamped_df(
        spark, rows, "point_id bigint, vector array<double>, weight bigint"
    )
    assert_rows(
        lloyd.track_centers_daily(points, make_centers_df(spark, [[0], [10]]), "time"),
        [
            (january_date(1), 0, [2], 4),
            (january_date(1), 1, [10], 0),
            (january_date(4), 0, [6], 2),
            (january_date(4), 1, [10], 0),
        ],
    )


@pytest.mark.parametrize("last, errors", [(2, [8000, 7992]), (0, [7992, 7984, 7984])])
def test_refinement_stops_when_relative_improvement_equals_tolerance(
    spark, store, last, errors
):
    refinement = CenterRefinementJob(make_centers_df(spark, [[1]]), store)
    refinement.run_until_stable(
        make_1d_points_df(spark, [62, 12, 2, last, -62, -12, -2, -last])
    )
    assert_rows(
        refinement.history().select("round_no", "squared_error"), enumerate(errors)
    )


def test_refinement_counts_reassigned_points(spark, store):
    refinement = CenterRefinementJob(make_centers_df(spark, [[0], [3]]), store)
    refinement.run_until_stable(make_1d_points_df(spark, [0, 2, 10]))
    expected = [(0, 50, 8 / 3, None), (1, 20, 2, 1), (2, 2, 2 / 3, 0), (3, 2, 2 / 3, 0)]
    assert_rows(refinement.history(), expected)


def test_daily_distribution_shift_handles_equal_tied_and_disjoint_samples(spark):
    values_by_day = {
        0: [-0.0, 2],
        1: [0, 0, 2, 2, float("nan")],
        4: [1, 3],
        5: [7],
        6: [None],
    }
    rows = [
        (day * SECONDS_PER_DAY, value)
        for day, values in values_by_day.items()
        for value in values
    ] + [(None, 5)]
    assert_rows(
        daily_distribution_shift(
            make_timestamped_df(spark, rows, "x double"), "x", "time"
        ),
        [
            (january_date(2), january_date(1), 4, 2, 0, 0),
            (january_date(5), january_date(2), 2, 4, 0.5, 0),
            (january_date(6), january_date(5), 1, 2, 1, 3),
        ],
    )
