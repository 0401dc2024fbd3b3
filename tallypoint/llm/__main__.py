"""Apply one corpus operator to the tables in a folder, and write its whole result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallypoint.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query. The cluster and Spark configuration come from ``spark-submit``."""
    parser = argparse.ArgumentParser(prog="tallypoint.llm", description=__doc__)
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    QUERIES[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
