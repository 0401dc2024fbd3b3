"""Select the row at a given rank from a large DataFrame without a global sort or shuffle."""

from itertools import count
from math import isqrt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count_if, lit, struct

from tallypoint import limits
from tallypoint.functions.draws import uniform

_MAX_SAMPLE_ROWS = 100_000


def row_at_rank(df: DataFrame, rank: int, num_rows: int) -> Row:
    """Return the ``rank``-th smallest row (1-based).

    ``df`` must contain ``num_rows`` distinct numeric rows with no nulls or NaNs.

    Each iteration samples two pivots around the rank, counts the rows up to each pivot, and keeps
    only the range that contains the rank (Floyd and Rivest, 1975). An iteration takes two passes
    and retains about 1% of the rows. This repeats until few enough rows remain to collect.
    """
    max_rows = max(
        8, min(_MAX_SAMPLE_ROWS, limits.MAX_BROADCAST_VALUES.of(df) // len(df.columns))
    )
    sort_key = struct(*df.columns)

    def is_at_most(pivot: Row) -> Column:
        fields = zip(pivot, df.dtypes)
        return sort_key <= struct(
            *(lit(value).cast(dtype).alias(name) for value, (name, dtype) in fields)
        )

    for seed in count():
        if num_rows <= max_rows:
            return sorted(df.collect())[rank - 1]
        sample = sorted(
            df.filter(uniform(seed, *df.columns) < max_rows / (2 * num_rows)).collect()
        )
        if len(sample) < 2:
            continue
        sample_rank, margin = (
            rank * len(sample) // num_rows,
            3 * isqrt(len(sample)) // 2,
        )
        pivot_indices = (
            min(max(sample_rank + offset, 0), len(sample) - 2)
            for offset in (-margin, margin)
        )
        le_low, le_high = (is_at_most(sample[i]) for i in pivot_indices)
        low_rank, high_rank = df.agg(count_if(le_low), count_if(le_high)).first()
        ranges = [
            (le_low, 0, low_rank),
            (le_high & ~le_low, low_rank, high_rank),
            (~le_high, high_rank, num_rows),
        ]
        predicate, start, end = next(
            rank_range for rank_range in ranges if rank <= rank_range[2]
        )
        df, rank, num_rows = df.filter(predicate), rank - start, end - start
