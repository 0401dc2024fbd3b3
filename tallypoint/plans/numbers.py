"""Queries for numeric statistics and dataset row counts."""

from pyspark.sql import DataFrame, SparkSession

from tallypoint.functions.numbers import is_finite
from tallypoint.operators import inventory, numbers, ranks, sketches
from tallypoint.plans.inputs import utc_day_sql
from tallypoint.sources.tables import read_table

_PERCENTILES = [1, 25, 50, 75, 99]


def _read_number_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_values").drop(
        "created_at", "received_at"
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, duplicate and null lines in each dataset, including empty datasets."""
    counts = [
        inventory.line_counts(
            read_table(spark, data_dir, "number_lines"), "line_id", "raw_line"
        ),
        inventory.line_counts(
            read_table(spark, data_dir, "corpus_lines"), "doc_id", "body"
        ),
        inventory.line_counts(
            read_table(spark, data_dir, "point_lines"), "line_id", "raw_line"
        ),
    ]
    return inventory.dataset_sizes(read_table(spark, data_dir, "datasets"), counts)


COUNT_ROWS_SQL = """
WITH lines AS (
    SELECT 'numbers' AS origin, dataset_id, line_id AS id, raw_line AS text FROM number_lines
    UNION ALL SELECT 'corpus', dataset_id, doc_id, body FROM corpus_lines
    UNION ALL SELECT 'points', dataset_id, line_id, raw_line FROM point_lines)
SELECT dataset_id, kind, folder, count(id) AS n_rows,
       count(id) - count(DISTINCT origin || id) AS n_repeats, count(id) - count(text) AS n_null
FROM datasets FULL JOIN lines USING (dataset_id)
GROUP BY ALL
"""


def sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum of squares of all finite readings."""
    return numbers.sum_of_squares(
        _read_number_values(spark, data_dir).filter(is_finite("reading")), "reading"
    )


SUM_OF_SQUARES_SQL = """
SELECT sum(reading * reading) AS sum_of_squares FROM number_values WHERE isfinite(reading)
"""


def max_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed maximum of all finite readings."""
    return numbers.max_value(
        _read_number_values(spark, data_dir).filter(is_finite("reading")), "reading"
    )


MAX_VALUE_SQL = (
    "SELECT max(reading) AS maximum FROM number_values WHERE isfinite(reading)"
)


def number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, null count, maximum and sum of squares of each dataset's readings."""
    return numbers.summarize_numbers(
        _read_number_values(spark, data_dir), "reading", by=["dataset_id"]
    )


NUMBER_SUMMARY_SQL = """
SELECT dataset_id, count(reading) AS n, count(*) - count(reading) AS missing,
       max(reading) AS maximum, sum(reading * reading) AS sum_of_squares
FROM number_values GROUP BY dataset_id
"""


def normalize_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each reading by the signed maximum of its dataset."""
    return numbers.normalize_by_max(
        _read_number_values(spark, data_dir), "reading", by=["dataset_id"]
    )


NORMALIZE_BY_MAX_SQL = """
SELECT value_id, dataset_id, reading,
       reading / nullif(max(reading) OVER (PARTITION BY dataset_id), 0) AS normalized
FROM number_values
"""


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and probability of each distinct reading within its dataset."""
    return numbers.value_distribution(
        _read_number_values(spark, data_dir), "reading", by=["dataset_id"]
    )


VALUE_DISTRIBUTION_SQL = """
SELECT dataset_id, if(reading = 0, 0, reading) AS value, count(*) AS n,
       n / sum(n) OVER (PARTITION BY dataset_id) AS probability
FROM number_values WHERE reading IS NOT NULL GROUP BY dataset_id, value
"""


def cumulative_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cumulative distribution of all finite readings."""
    return ranks.cumulative_distribution(
        _read_number_values(spark, data_dir), "reading"
    )


CUMULATIVE_VALUE_DISTRIBUTION_SQL = """
WITH counts AS (
    SELECT if(reading = 0, 0, reading) AS value, count(*) AS n
    FROM number_values WHERE isfinite(reading) GROUP BY value)
SELECT value, n, (sum(n) OVER (ORDER BY value))::BIGINT AS cumulative_n,
       cumulative_n / sum(n) OVER () AS cumulative_probability
FROM counts
"""


def normalized_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram per event type, with values normalized by the global maximum."""
    events = read_table(spark, data_dir, "events")
    return numbers.normalized_histogram(events, "value", bins=20, by=["event_type"])


NORMALIZED_HISTOGRAM_SQL = """
WITH finite AS (SELECT *, max(value) OVER () AS maximum FROM events WHERE isfinite(value))
SELECT event_type, if(value < 0, -1, least(floor(value / maximum * 20), 19))::INTEGER AS bin,
       count(*) AS n, n / sum(n) OVER (PARTITION BY event_type) AS probability
FROM finite WHERE maximum > 0 GROUP BY event_type, bin
"""


def exact_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five exact percentiles of each dataset's finite readings."""
    readings = _read_number_values(spark, data_dir)
    return ranks.exact_quantiles(readings, "reading", _PERCENTILES, by=["dataset_id"])


EXACT_VALUE_QUANTILES_SQL = f"""
WITH ranked AS (
    SELECT dataset_id, reading, count(*) OVER (PARTITION BY dataset_id) AS n,
           row_number() OVER (PARTITION BY dataset_id ORDER BY reading) AS place
    FROM number_values WHERE isfinite(reading))
SELECT dataset_id, percentile, n, min(if(reading = 0, 0, reading)) AS value
FROM ranked JOIN unnest({_PERCENTILES}) AS wanted(percentile) ON 100 * place >= percentile * n
GROUP BY ALL
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each dataset's finite readings."""
    readings = _read_number_values(spark, data_dir)
    return sketches.approx_quantiles(
        readings, "reading", _PERCENTILES, by=["dataset_id"]
    )


def value_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift of each dataset's readings from its previous day with data."""
    readings = read_table(spark, data_dir, "number_values")
    return ranks.daily_distribution_shift(
        readings, "reading", "created_at", by=["dataset_id"]
    )


VALUE_DISTRIBUTION_SHIFT_SQL = f"""
WITH dated AS (
    SELECT dataset_id, {utc_day_sql("created_at")} AS day, if(reading = 0, 0, reading) AS value
    FROM number_values WHERE isfinite(reading) AND created_at IS NOT NULL),
days AS (
    SELECT dataset_id, day, lag(day) OVER by_day AS previous_day,
           count(*) AS n, lag(count(*)) OVER by_day AS previous_n
    FROM dated GROUP BY dataset_id, day WINDOW by_day AS (PARTITION BY dataset_id ORDER BY day)),
gaps AS (
    SELECT days.*, value, abs(sum(if(dated.day = days.day, previous_n, -n))
           OVER (PARTITION BY days.dataset_id, days.day ORDER BY value)) AS gap
    FROM days JOIN dated
      ON dated.dataset_id = days.dataset_id AND dated.day IN (days.day, previous_day))
SELECT dataset_id, day, previous_day, n, previous_n, gap / (n * previous_n) AS shift,
       value AS at_value
FROM gaps WHERE previous_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset_id, day ORDER BY gap DESC, value) = 1
"""
