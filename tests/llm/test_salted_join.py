import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallypoint.llm.frames import Workspace, salted_join
from tests.support import rows_of, setting

NUM_ROWS = 60_000


@pytest.fixture
def shuffling(spark):
    """Yield a session with auto-broadcast joins and AQE disabled so they cannot mask key skew."""
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        yield spark


def make_skewed_tables(spark):
    """Return a skewed DataFrame and a lookup table.

    Two hot keys each cover a third of the rows. Only one of them is in the lookup table.
    """
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 < 2, id % 3, id) AS key", "id", "'own' AS salt"
    )
    return skewed_df, spark.range(0, NUM_ROWS, 2).selectExpr(
        "id AS key", "-id AS salts"
    )


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_salted_join_matches_plain_join_and_reduces_skew(shuffling, how):
    skewed_df, lookup_df = make_skewed_tables(shuffling)

    def get_max_partition_rows(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    with Workspace() as workspace:
        plain_df = skewed_df.join(lookup_df, "key", how)
        salted_df = salted_join(skewed_df, lookup_df, "key", "id", workspace, how)
        assert salted_df.columns == plain_df.columns and rows_of(salted_df) == rows_of(
            plain_df
        )
        assert (
            get_max_partition_rows(plain_df) >= NUM_ROWS / 3
            and get_max_partition_rows(salted_df) < NUM_ROWS / 10
        )


def test_empty_input_returns_empty_result(spark):
    skewed_df, lookup_df = make_skewed_tables(spark)
    with Workspace() as workspace:
        assert salted_join(
            skewed_df.filter("id < 0"), lookup_df, "key", "id", workspace
        ).isEmpty()
