"""Audit the removals and redundancy of document filters across all filter orderings.

The corpus is first aggregated to counts per part and set of failed filters, so the cost of
evaluating orderings is independent of corpus size. Each set is a row of a mask matrix, with 0 for a
failed filter and infinity for a passed one. Each ordering is stored as its inverse permutation in a
row of a position matrix. The min-plus product of the two gives the step at which each ordering
removes each set, from which all counts are derived.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallypoint import limits
from tallypoint.llm.frames import unique_column_name

_KEY_SCHEMA = "part string, filter_order string, step int, filter string"
_RESERVED_COLUMNS = (
    "part filter_order step filter kept removed redundant unique_fails shapley".split()
)


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``failures`` maps filter names to failure conditions. ``orders`` defaults to all permutations of
    the names, which are joined with ``separator`` to form ``filter_order``. Each row has the step's
    ``filter`` and these metrics for the part:

    - ``kept`` and ``removed``: rows remaining after the step, and rows removed by it;
    - ``redundant``: rows that fail the filter but were removed earlier;
    - ``unique_fails``: rows that fail only this filter;
    - one column per boolean or integer expression in ``losses``: its sum over the removed rows;
    - ``shapley``: rows removed by the filter, summed over all orderings. If all permutations are
      used, dividing by their count gives the filter's Shapley value.

    Null conditions are treated as false and a null part as the empty string. Duplicate rows are all
    counted, and empty input returns no rows. Only the given expressions are selected, so input
    column names cannot conflict.
    """
    names, losses = list(failures), dict(losses or {})
    if not names:
        raise ValueError("at least one filter is required")
    if conflicts := set(_RESERVED_COLUMNS) & {name.lower() for name in losses}:
        raise ValueError(f"the audit has its own columns {sorted(conflicts)}")
    n_orders = factorial(len(names)) if orders is None else len(orders)
    if 2 ** len(names) * n_orders > limits.MAX_TASK_VALUES.of(docs):
        raise ValueError(
            f"{n_orders} orders of {names} exceed {limits.MAX_TASK_VALUES.setting}"
        )
    orders = list(permutations(names)) if orders is None else orders
    if not orders or any(sorted(order) != sorted(names) for order in orders):
        raise ValueError(f"every order must be a permutation of {names}")
    filters = np.array([[names.index(name) for name in order] for order in orders])
    step_columns = {
        "filter_order": np.repeat(
            [separator.join(order) for order in orders], len(names)
        ),
        "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
        "filter": np.array(names)[filters.ravel()],
    }
    metric_names = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_name, failure_sets in zip(batch["part"], batch["sets"]):
                masks, weights = failure_sets.values.flatten()
                fails = masks.to_numpy()[:, None] >> np.arange(len(names)) & 1 == 1
                weights = weights.flatten().to_numpy().reshape(len(masks), -1)
                counts = map(np.ravel, step_counts(fails, weights, filters))
                columns = {"part": pa.repeat(part_name, filters.size), **step_columns}
                yield pa.record_batch(columns | dict(zip(metric_names, counts)))

    schema = ", ".join([_KEY_SCHEMA, *(f"`{name}` bigint" for name in metric_names)])
    return _aggregate_failure_masks(docs, failures, part, losses).mapInArrow(
        audit_batches, schema
    )


def flag_duplicates(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add or replace ``output_col``, flagging rows that share ``key`` with a smaller ``doc_id``.

    Joining on both key and ID avoids skew by spreading large groups of duplicates across tasks.
    Null keys compare equal. Rows tied for the smallest ID and rows with a null ID are not flagged.
    ``df`` is scanned twice.
    """
    key_col = unique_column_name(df, f"{output_col}_group")
    min_id_col = unique_column_name(df, f"{output_col}_first")
    min_ids = df.groupBy(col(key).alias(key_col)).agg(F.min("doc_id").alias(min_id_col))
    is_first = col(key).eqNullSafe(col(key_col)) & (col("doc_id") == col(min_id_col))
    is_duplicate = col("doc_id").isNotNull() & col(min_id_col).isNull()
    return (
        df.join(min_ids, is_first, "left")
        .withColumn(output_col, is_duplicate)
        .drop(key_col, min_id_col)
    )


def removal_steps(fails: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Return the 0-based step at which each ordering in ``filters`` removes each row of ``fails``.

    Rows that pass every filter get the number of filters, a sentinel that also serves as infinity.
    """
    sentinel = filters.shape[1]
    masks = np.where(fails, 0, sentinel)
    positions = filters.argsort(axis=1)
    steps = np.full((len(fails), len(filters)), sentinel)
    for mask, position in zip(masks.T, positions.T):
        np.minimum(steps, mask[:, None] + position, out=steps)
    return steps


def step_counts(
    fails: np.ndarray, weights: np.ndarray, filters: np.ndarray
) -> list[np.ndarray]:
    """Return the ``audit_filters`` metrics in column order, each of shape ``(n_orders, n_steps)``.

    Each row of ``weights`` holds the document count for that row of ``fails``, then its loss sums.
    """
    n_orders, n_steps = filters.shape
    steps = removal_steps(fails, filters)
    n_docs = weights[:, 0]
    step_totals = np.zeros((n_orders, n_steps + 1, weights.shape[1]), np.int64)
    np.add.at(step_totals, (np.arange(n_orders), steps), weights[:, None])
    removed, *losses = step_totals[:, :n_steps].transpose(2, 0, 1)
    redundant = [
        n_docs @ (fails[:, idx] & (steps < step)) for step, idx in enumerate(filters.T)
    ]
    unique = n_docs @ (fails & (fails.sum(axis=1, keepdims=True) == 1))
    shapley = np.zeros(n_steps, np.int64)
    np.add.at(shapley, filters, removed)
    kept = n_docs.sum() - removed.cumsum(axis=1)
    return [
        kept,
        removed,
        np.stack(redundant, axis=1),
        unique[filters],
        *losses,
        shapley[filters],
    ]


def _aggregate_failure_masks(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column | None,
    losses: dict[str, Column],
) -> DataFrame:
    """Collect, per part, the bitmask and summed weights of each distinct set of failed filters."""
    bits = (
        when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(failures.values())
    )
    part = lit("") if part is None else coalesce(part.cast("string"), lit(""))
    weights = [lit(1), *losses.values()]
    masks = docs.select(
        part.alias("part"),
        sum(bits).cast("bigint").alias("mask"),
        *(
            weight.cast("bigint").alias(f"weight_{i}")
            for i, weight in enumerate(weights)
        ),
    )
    sums = array(*(zeroifnull(F.sum(name)) for name in masks.columns[2:]))
    totals = masks.groupBy("part", "mask").agg(sums.alias("weights"))
    return totals.groupBy("part").agg(
        collect_list(struct("mask", "weights")).alias("sets")
    )
