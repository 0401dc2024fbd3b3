"""Base classes for streaming jobs that keep their checkpoint and results in a single store."""

from abc import ABC, abstractmethod
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallypoint.functions.evaluation import apply_arrow_udf
from tallypoint.settings import session_defaults
from tallypoint.storage.commits import StateChange, CommitLog
from tallypoint.storage.tables import AppendOnlyTable

# Use RocksDB to keep state on disk instead of the heap. Existing session values take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and result in ``store`` and resumes on restart."""

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self._store = store

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query from input to sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self._store}/checkpoint"
        )
        with session_defaults(self._spark, _STATE_STORE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available input, then return."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class FoldingJob(StreamJob):
    """A streaming job that merges each micro-batch into a stored table.

    Aggregates are kept in that table rather than in Spark's state store, so no watermark is needed
    to bound memory and late rows are never dropped. Each commit records its batch ID, so a batch
    that Spark replays after a restart is not applied twice.
    """

    _table: AppendOnlyTable

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._log = CommitLog(spark, store)
        self._writing = Lock()

    def compact(self) -> None:
        """Compact all committed batches into one. If the job is active, this runs between batches."""
        with self._writing:
            self._log.commit(self._table.replace(self._table.read()))

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    @abstractmethod
    def _fold(self, batch_df: DataFrame, batch_id: int) -> StateChange:
        """Write the batch's changes without committing them."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._prepare(stream).writeStream.foreachBatch(self._absorb)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self._log.state.get("last_batch", -1)
        if batch_id == last_batch_id:
            # Run the replayed batch to update Spark's own state, which did not commit the first time.
            batch_df.write.format("noop").mode("append").save()
        elif batch_id == last_batch_id + 1:
            with self._writing:
                self._log.commit(self._fold(batch_df, batch_id), last_batch=batch_id)
        else:
            raise RuntimeError(
                f"the checkpoint in {self._store} does not match its tables"
            )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``line_id``, regardless of how late rows or their duplicates arrive.

    This keeps one state key per line. Each task first deduplicates its Arrow batches by ID alone,
    so a line that is delivered millions of times does not skew the shuffle partition for its key.
    """

    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    locally_deduplicated = lines.filter(
        apply_arrow_udf(is_first_in_batch, "line_id", "boolean")
    )
    return locally_deduplicated.dropDuplicates(["line_id"])
