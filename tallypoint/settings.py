"""Helpers for reading Spark session configuration and applying temporary defaults."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Number of active contexts using each default, keyed by session and config key.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = Lock()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to the session; values set by the user take precedence.

    Contexts may overlap across threads. A default stays set until the last context using it exits.
    """
    with _conf_lock:
        managed_keys = [
            key
            for key in defaults
            if _ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in managed_keys:
            spark.conf.set(key, defaults[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
