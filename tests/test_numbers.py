from math import inf, nan

import numpy as np
import pytest

from tallypoint import limits
from tallypoint.operators import numbers, ranks
from tallypoint.operators.frames import rows_to_df
from tests.support import assert_rows, setting

SAMPLE = [1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, 10, 10]


def values(spark, readings):
    return rows_to_df(spark, zip(readings), "x double")


def test_count_maximum_and_sum_of_squares(spark):
    df = values(spark, SAMPLE)
    assert_rows(numbers.count_rows(df), [(13,)])
    assert_rows(numbers.max_value(df, "x"), [(10,)])
    assert_rows(numbers.sum_of_squares(df, "x"), [(594,)])


@pytest.mark.parametrize(
    "readings, expected",
    [
        ([], (0, 0, None, None)),
        ([None], (0, 1, None, None)),
        ([1, nan, inf], (3, 0, nan, nan)),
    ],
)
def test_summary_handles_empty_null_and_non_finite_input(spark, readings, expected):
    assert_rows(numbers.summarize_numbers(values(spark, readings), "x"), [expected])


@pytest.mark.parametrize(
    "readings, expected",
    [
        ([-4, -2, None], [2, 1, None]),
        ([-1, 0], [None, None]),
        ([3, inf], [0, nan]),
        ([3, nan], [nan, nan]),
        ([], []),
    ],
)
def test_normalize_divides_by_signed_maximum(spark, readings, expected):
    assert_rows(
        numbers.normalize_by_max(values(spark, readings), "x"), zip(readings, expected)
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_normalize_joins_all_groups_above_broadcast_limit(spark, limit):
    keys = [0] * 30 + [1, 1, 2, 3, 4, None, None]
    df = rows_to_df(spark, zip(keys, range(1, 38)), "key int, x double")
    maxima = dict(zip(keys, range(1, 38)))
    with setting(spark, limits.MAX_BROADCAST_GROUPS.setting, limit):
        normalized = numbers.normalize_by_max(df, "x", by=["key"])
    assert_rows(
        normalized, [(key, x, x / maxima[key]) for x, key in enumerate(keys, start=1)]
    )


def test_distribution_of_normalized_values(spark):
    normalized = numbers.normalize_by_max(values(spark, SAMPLE), "x")
    expected = [(x / 10, SAMPLE.count(x), SAMPLE.count(x) / 13) for x in set(SAMPLE)]
    assert_rows(numbers.value_distribution(normalized, "normalized"), expected)


def test_distribution_groups_signed_zeros_as_positive_zero(spark):
    (row,) = numbers.value_distribution(values(spark, [-0.0, 0.0, None]), "x").collect()
    assert (str(row.value), row.n, row.probability) == ("0.0", 2, 1.0)


@pytest.mark.parametrize("distinct", [1, 3, 5000])
def test_counts_accumulate_across_range_partitions(spark, distinct):
    readings = [
        *np.random.default_rng(0).integers(distinct, size=8000).tolist(),
        *[0] * 4000,
    ]
    unique_values, counts = np.unique(readings, return_counts=True)
    assert_rows(
        ranks.cumulative_distribution(values(spark, [*readings, nan, inf, None]), "x"),
        zip(unique_values, counts, counts.cumsum(), counts.cumsum() / 12000),
    )


def test_exact_quantiles_of_skewed_null_key_and_single_value_groups(spark):
    rows = [*((1, x) for x in range(1, 1001)), (None, 3), (None, 5), (2, 7), (3, nan)]
    df = rows_to_df(spark, rows, "key int, x double")
    expected = {
        (1, 1000): [1, 500, 510, 1000],
        (None, 2): [3, 3, 5, 5],
        (2, 1): [7, 7, 7, 7],
    }
    percentiles = [0, 50, 51, 100]
    assert_rows(
        ranks.exact_quantiles(df, "x", percentiles, by=["key"]),
        [
            (key, p, n, x)
            for (key, n), xs in expected.items()
            for p, x in zip(percentiles, xs)
        ],
    )
    with pytest.raises(ValueError, match="percentiles must be"):
        ranks.exact_quantiles(df, "x", [0.5])


def test_histogram_edges(spark):
    histogram = numbers.normalized_histogram(
        values(spark, [-1e-300, -0.0, 4.9, 5, 10]), "x", 2
    )
    assert_rows(histogram, [(-1, 1, 0.2), (0, 2, 0.4), (1, 2, 0.4)])
    assert_rows(numbers.normalized_histogram(values(spark, [-1, 0]), "x", 2), [])
