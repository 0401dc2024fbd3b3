"""Helpers that control when expensive expressions and Python UDFs are evaluated."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, explode

BURST_BYTES = 128 * 2**20

# Flush early once buffered results use this much worker memory.
HELD_BYTES = 16 * 2**20


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a generator to block predicate pushdown without changing its value."""
    return explode(array(expr))


def apply_arrow_udf(
    function: Callable[[pa.Array], pa.Array], column: str, return_type: str
) -> Column:
    """Apply ``function`` to batches of ``column`` as an Arrow UDF the optimizer cannot move."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_in_bursts(function, batches)

    apply.__name__ = function.__name__
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def map_in_bursts(function: Callable, batches: Iterable) -> Iterator:
    """Like ``map``, but buffer results until ``BURST_BYTES`` of input or ``HELD_BYTES`` of output.

    Spark reads a worker's output only once it can send no more input. Yielding after every batch
    would keep the socket full in both directions, which can stall the connection.
    """
    buffer, input_bytes, buffered_bytes = [], 0, 0
    for batch in batches:
        buffer.append(function(batch))
        input_bytes += batch.nbytes
        buffered_bytes += getattr(buffer[-1], "nbytes", 0)
        if input_bytes >= BURST_BYTES or buffered_bytes >= HELD_BYTES:
            yield from buffer
            buffer, input_bytes, buffered_bytes = [], 0, 0
    yield from buffer
