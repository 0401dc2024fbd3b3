"""Deterministic pseudo-random values derived by hashing row keys.

Unlike ``rand``, they are stable across task retries and independent of partitioning and row order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def random_bucket(num_buckets: int | Column, seed: int, *keys: str) -> Column:
    """Hash ``keys`` to a bucket in ``0 .. num_buckets - 1``; equal keys get the same bucket."""
    return pmod(xxhash64(lit(seed), *keys), num_buckets)


def uniform(seed: int, *keys: str) -> Column:
    """Hash ``keys`` to a uniform double strictly between 0 and 1; equal keys get the same value."""
    num_buckets = 2**52
    return (random_bucket(num_buckets, seed, *keys) + 0.5) / num_buckets
