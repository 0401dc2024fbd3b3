"""Streaming aggregations for numeric statistics and word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallypoint.functions.times import utc_day
from tallypoint.operators.words import explode_words
from tallypoint.sources.text_files import parse_numbers
from tallypoint.storage.commits import StateChange
from tallypoint.storage.tables import AppendOnlyTable
from tallypoint.streaming.base import FoldingJob, deduplicate_lines


class NumberSummaryStream(FoldingJob):
    """Aggregate ``number_lines`` into ``n``, ``rejected``, ``maximum`` and ``sum_of_squares``.

    Results are grouped by ``dataset_id`` and the UTC ``day`` of ``created_at``, which may be null.
    Input is deduplicated by ``line_id``.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._table = AppendOnlyTable(
            self._log,
            "summary",
            "dataset_id bigint, day date, n bigint, rejected bigint, maximum double, "
            "sum_of_squares double",
            merge={
                "n": "sum",
                "rejected": "sum",
                "maximum": "max",
                "sum_of_squares": "sum",
            },
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        day = utc_day("created_at").alias("day")
        lines = stream_df.select("line_id", "dataset_id", "raw_line", day)
        return deduplicate_lines(lines)

    def _fold(self, batch_df: DataFrame, batch_no: int) -> StateChange:
        token_stats = parse_numbers(batch_df, keep_blank=True).selectExpr(
            "dataset_id",
            "day",
            "if(status = 'ok', 1L, 0L) AS n",
            "if(status != 'ok', 1L, 0L) AS rejected",
            "if(status = 'ok', value, NULL) AS maximum",
            "if(status = 'ok', value * value, NULL) AS sum_of_squares",
        )
        return self._table.add(token_stats)

    def read(self) -> DataFrame:
        return self._table.read()


class WordCountStream(FoldingJob):
    """Maintain a running count ``n`` of each ``word`` in a stream of documents."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._table = AppendOnlyTable(
            self._log, "counts", "word string, n bigint", merge={"n": "sum"}
        )

    def _fold(self, batch_df: DataFrame, batch_no: int) -> StateChange:
        return self._table.add(explode_words(batch_df).withColumn("n", expr("1L")))

    def read(self) -> DataFrame:
        return self._table.read()
