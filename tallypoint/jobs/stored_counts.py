"""Count tables that are updated incrementally, without rereading earlier batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, shiftright

from tallypoint import limits
from tallypoint.operators.numbers import normalize_counts
from tallypoint.operators.words import term_frequencies
from tallypoint.sources.text_files import parse_numbers
from tallypoint.storage.commits import CommitLog
from tallypoint.storage.scratch import cached
from tallypoint.storage.tables import AppendOnlyTable

# Approximate number of ranges covering a batch's ids. Only these ranges are read from the ledger.
_ID_RANGES = 128


class StoredCounts(ABC):
    """A table of counts with a ledger of processed row ids.

    Both are updated in one commit, and only rows missing from the ledger are counted. Applying a
    batch is therefore idempotent: retrying a completed or interrupted batch counts every row
    exactly once.
    """

    id_column: str
    content_columns: tuple[str, ...]
    schema: str
    count_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, store: str):
        self._log = CommitLog(spark, store)
        self._log.require_settings(schema=self.schema)
        self._ledger = AppendOnlyTable(self._log, "ledger", f"{self.id_column} bigint")
        aggregations = dict.fromkeys(self.count_columns, "sum")
        self._counts = AppendOnlyTable(self._log, "counts", self.schema, aggregations)

    @abstractmethod
    def _count(self, df: DataFrame) -> DataFrame:
        """Return the count increments for ``df``. Keys need not be unique."""

    def apply(self, batch_df: DataFrame) -> int:
        """Upsert the counts of unprocessed rows and return the number of those rows."""
        with cached(self._unseen(batch_df)) as new_df:
            row_count = new_df.count()
            if row_count:
                counts_change = self._counts.add(self._count(new_df))
                self._log.commit(
                    counts_change, self._ledger.add(self._sorted_ids(new_df))
                )
        return row_count

    def compact(self) -> None:
        """Compact all batches into one to speed up reads without changing results."""
        ledger_change = self._ledger.replace(self._sorted_ids(self._ledger.read()))
        self._log.commit(self._counts.replace(self._counts.read()), ledger_change)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _sorted_ids(self, df: DataFrame) -> DataFrame:
        """Return the ids sorted, so Parquet scans can skip id ranges outside a batch."""
        return df.select(self.id_column).orderBy(self.id_column)

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        key = self.id_column
        deduplicated_df = batch_df.select(key, *self.content_columns).dropDuplicates(
            [key]
        )
        if self._ledger.is_new:
            return deduplicated_df
        ((min_id, max_id, id_count),) = batch_df.agg(
            F.min(key), F.max(key), count(key)
        ).collect()
        if not id_count:
            return deduplicated_df
        id_bucket = shiftright(key, ((max_id - min_id) // _ID_RANGES).bit_length())
        ranges = batch_df.groupBy(id_bucket).agg(F.min(key), F.max(key)).collect()
        range_filter = " OR ".join(
            f"{key} BETWEEN {first} AND {last}" for _, first, last in ranges
        )
        processed_ids = self._ledger.read().filter(range_filter)
        if id_count <= limits.MAX_BROADCAST_VALUES.of(batch_df):
            # Broadcast a small batch's ids to filter the ledger without shuffling it.
            processed_ids = processed_ids.join(
                broadcast(batch_df.select(key)), key, "left_semi"
            )
        return deduplicated_df.join(processed_ids, key, "left_anti")


class ValueCountStore(StoredCounts):
    """Occurrence counts of each finite number per dataset in ``number_lines``."""

    id_column = "line_id"
    content_columns = ("dataset_id", "raw_line")
    schema = "dataset_id bigint, value double, n bigint"
    count_columns = ("n",)

    def _count(self, df: DataFrame) -> DataFrame:
        return parse_numbers(df).filter("status = 'ok'").selectExpr("*", "1L AS n")

    def distribution(self) -> DataFrame:
        """Return the counts with ``normalized`` and ``probability`` as of the latest batch."""
        return normalize_counts(self.read(), ["dataset_id"])


class WordCountStore(StoredCounts):
    """Occurrence count and document frequency of each word in ``corpus_lines``."""

    id_column = "doc_id"
    content_columns = ("body",)
    schema = "word string, n bigint, n_docs bigint"
    count_columns = ("n", "n_docs")

    def _count(self, df: DataFrame) -> DataFrame:
        return term_frequencies(df).selectExpr("word", "n", "1L AS n_docs")
