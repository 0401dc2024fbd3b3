"""Exact set membership without a join, using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the lookup keys, the second holds the first's false positives among the corpus
keys, the third holds the second's false positives among the lookup keys, and so on until none remain.
Filters are built by aggregation and probed by column expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    expr,
    forall,
    from_json,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from tallypoint import limits
from tallypoint.llm.frames import RollingCheckpoint, Workspace

_LATER_LEVEL_PROBES = 6
_MAX_PROBES = 28

# Filters are embedded in the query plan, which Spark copies and prints, so use a fraction of the limit.
_KEYS_PER_BROADCAST_VALUE = 0.25


class BloomFilter(NamedTuple):
    """A Bloom filter stored in 64-bit ``words``, with ``probes`` hash functions salted by ``level``."""

    level: int
    probes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, level: int, probes: int
    ) -> BloomFilter:
        """Build a filter over ``num_keys`` values of ``key`` with a false positive rate of ``2 ** -probes``."""
        words = [0] * math.ceil(num_keys * probes / math.log(2) / 64)
        bloom = cls(level, probes, words)
        positions = transform(
            bloom._probe_numbers(), lambda n: bloom._position(col("key"), n)
        )
        words_df = (
            keys_df.select(explode(positions).alias("position"))
            .groupBy(shiftright("position", 6))
            .agg(expr("bit_or(shiftleft(1L, int(position % 64)))"))
        )
        for index, word in words_df.collect():
            words[index] = word
        return bloom

    def accepts(self, key: Column) -> Column:
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            position = self._position(key, probe)
            word = get(words, shiftright(position, 6).cast("int"))
            return getbit(word, (position % 64).cast("int")) == 1

        return forall(self._probe_numbers(), is_bit_set)

    def _probe_numbers(self) -> Column:
        return sequence(lit(1), lit(self.probes))

    def _position(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(lit(self.level), probe, key), 64 * len(self.words))


def build_cascade(lookup_df: DataFrame, universe_df: DataFrame) -> list[BloomFilter]:
    """Build filters that identify exactly which ``key`` values in ``universe_df`` are in ``lookup_df``.

    The first filter is sized for about as many false positives as there are lookup keys, so the
    cascade grows with the lookup table and barely with the universe. Only the universe keys that
    pass the first filter are shuffled.
    """
    num_keys = lookup_df.count()
    if not num_keys:
        return []
    log_size_ratio = math.log2(1 + universe_df.count() / num_keys)
    cascade = [
        BloomFilter.of(
            lookup_df, num_keys, 0, min(math.ceil(log_size_ratio) + 1, _MAX_PROBES)
        )
    ]
    accepted_df = universe_df.filter(cascade[0].accepts(col("key")))
    tagged_df = lookup_df.selectExpr("key", "0 AS side").union(
        accepted_df.selectExpr("key", "1 AS side")
    )
    with Workspace() as workspace:
        unresolved_df = workspace.store(
            tagged_df.groupBy("key").agg(F.min("side").alias("side"))
        )
        while True:
            level = len(cascade)
            false_positives_df = unresolved_df.filter(col("side") == level % 2)
            if not (num_keys := false_positives_df.count()):
                return cascade
            cascade.append(
                BloomFilter.of(false_positives_df, num_keys, level, _LATER_LEVEL_PROBES)
            )
            unresolved_df = unresolved_df.filter(cascade[-1].accepts(col("key")))


def cascade_contains(cascade: Sequence[BloomFilter], key: Column) -> Column:
    """Test ``key`` for membership. Exact only for the universe that the cascade was built over."""
    is_member = lit(False)
    for bloom in reversed(cascade):
        is_member = bloom.accepts(key) & ~is_member
    return is_member


def filter_listed_keys(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Filter the arrays in ``column`` to the values found in the ``key`` column of ``lookup_df``.

    A cascade needs less than 8 bytes per lookup key. A lookup table too large for
    ``limits.MAX_BROADCAST_VALUES`` is sharded by hash, with a separate pass over ``df`` per shard.
    """
    lookup_df = lookup_df.filter(col("key").isNotNull()).select("key").distinct()
    keys_per_shard = _KEYS_PER_BROADCAST_VALUE * limits.MAX_BROADCAST_VALUES.of(df)
    num_shards = max(1, math.ceil(lookup_df.count() / keys_per_shard))
    checkpoint = RollingCheckpoint()
    for shard in range(num_shards):
        df = _filter_key_shard(
            checkpoint.store(df) if shard else df, column, lookup_df, shard, num_shards
        )
    return df


def _filter_key_shard(
    df: DataFrame, column: str, lookup_df: DataFrame, shard: int, num_shards: int
) -> DataFrame:
    def is_in_shard(key: Column) -> Column:
        return pmod(xxhash64(key), num_shards) == shard if num_shards > 1 else lit(True)

    universe_df = df.select(explode_outer(column).alias("key")).filter(
        "key IS NOT NULL"
    )
    cascade = build_cascade(
        *(
            keys_df.filter(is_in_shard(col("key")))
            for keys_df in (lookup_df, universe_df)
        )
    )
    filtered_keys = F.filter(
        column, lambda key: ~is_in_shard(key) | cascade_contains(cascade, key)
    )
    return df.withColumn(column, filtered_keys)
