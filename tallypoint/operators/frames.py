"""Helpers for moving size-bounded results between DataFrames and the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallypoint import limits
from tallypoint.storage.scratch import eager_checkpoint


def rows_to_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class GroupTotals:
    """Per-group aggregates that can be joined back to the rows without skew from hot keys.

    Up to ``limits.MAX_BROADCAST_GROUPS`` groups are broadcast. Above that limit, only groups with
    more than ``1 / limit`` of the rows are broadcast, so the shuffle join for the rest has no skew.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str], **aggregates: str):
        """Eagerly aggregate ``rows``. Each keyword maps an output column to its SQL expression."""
        self._by = list(by)
        self._names = list(aggregates)
        group_keys = [col(name).alias(f"group_{name}") for name in by]
        agg_exprs = [expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
        self._totals = rows.groupBy(*group_keys).agg(
            expr("count(*) AS group_rows"), *agg_exprs
        )
        limit = limits.MAX_BROADCAST_GROUPS.of(rows)
        self._largest = self._totals.limit(limit + 1).toArrow()
        self._has_more = self._largest.num_rows > limit
        if self._has_more:
            self._totals = eager_checkpoint(self._totals)
            total_rows = self._totals.agg(F.sum("group_rows")).scalar()
            self._largest = self._totals.where(
                col("group_rows") > total_rows / limit
            ).toArrow()

    def joined_to(self, rows: DataFrame) -> DataFrame:
        """Add each group's aggregates to ``rows`` using a null-safe join on the group keys."""
        if not self._by:
            schema, (totals,) = self._totals.schema, self._largest.to_pylist()
            return rows.withColumns(
                {
                    name: lit(totals[name]).cast(schema[name].dataType)
                    for name in self._names
                }
            )
        join_condition = expr(
            " AND ".join(f"`{name}` <=> `group_{name}`" for name in self._by)
        )
        broadcast_totals = broadcast(
            rows.sparkSession.createDataFrame(self._largest, self._totals.schema)
        )
        joined = rows.join(broadcast_totals, join_condition)
        if self._has_more:
            unmatched = rows.join(broadcast_totals, join_condition, "left_anti")
            joined = joined.unionByName(unmatched.join(self._totals, join_condition))
        return joined.select(*rows.columns, *self._names)
