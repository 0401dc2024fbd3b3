"""Size limits for data that is collected, broadcast or held by a single task.

Each limit is a Spark session setting. It affects which plan is used but never changes the result.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ConfigLimit(NamedTuple):
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum 8-byte values in one collected or broadcast set of centers, coreset or partial sums.
MAX_BROADCAST_VALUES = ConfigLimit("spark.tallypoint.maxBroadcastValues", 4_000_000)

# Maximum rows of per-group aggregates in one broadcast join.
MAX_BROADCAST_GROUPS = ConfigLimit("spark.tallypoint.maxBroadcastGroups", 100_000)

# Maximum 8-byte values in a group of points that a single task may cluster locally.
MAX_TASK_VALUES = ConfigLimit("spark.tallypoint.maxTaskValues", 4_000_000)
