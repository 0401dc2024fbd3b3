"""Command-line interface for running jobs on text files and queries on the typed tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallypoint.jobs.clustering import coreset_kmedian_job, kmeans_job
from tallypoint.jobs.numbers import number_statistics_job, sum_of_squares_job
from tallypoint.jobs.point_files import LabelledPoints, load_point_files
from tallypoint.jobs.point_tables import write_balanced_clusters, write_neighbors
from tallypoint.jobs.stored_counts import StoredCounts, ValueCountStore, WordCountStore
from tallypoint.jobs.word_counts import word_count_job
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.points import get_dimension, filter_valid_vectors
from tallypoint.plans import (
    assignment,
    clustering,
    diagnostics,
    numbers,
    refinement,
    seeding,
    words,
)
from tallypoint.sources.streams import read_document_stream, read_table_stream
from tallypoint.storage.commits import CommitLog
from tallypoint.streaming.base import FoldingJob
from tallypoint.streaming.clustering import AdaptiveKMeansStream, CoresetStream
from tallypoint.streaming.counts import NumberSummaryStream, WordCountStream
from tallypoint.streaming.labelling import HourlyClusterStream, LabellingStream

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        numbers,
        words,
        assignment,
        diagnostics,
        seeding,
        refinement,
        clustering,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    return QUERIES[name](spark, data_dir)


def _label_points(
    spark: SparkSession, path: str, centers: str, store: str, datasets: list[int] | None
) -> DataFrame:
    labelled = LabelledPoints(spark, store)
    labelled.label_files(path, spark.read.parquet(centers), datasets)
    return labelled.listing()


def _balance_points(
    spark: SparkSession,
    points: str,
    centers: str,
    output: str,
    capacity: int | None,
    seed: int,
) -> DataFrame:
    centers_df = spark.read.parquet(centers)
    valid_df = filter_valid_vectors(
        spark.read.parquet(points), get_dimension(centers_df, "center")
    )
    assigned_df = write_balanced_clusters(valid_df, centers_df, output, capacity, seed)
    return assigned_df.groupBy("cluster_no", "capacity").count()


def _nearest_neighbors(
    spark: SparkSession, points: str, output: str, dimension: int, k: int, seed: int
) -> DataFrame:
    return write_neighbors(
        filter_valid_vectors(spark.read.parquet(points), dimension), output, k, seed
    )


def _merge(count_store: StoredCounts, load: DataFrame, compact: bool) -> DataFrame:
    count_store.apply(load)
    if compact:
        count_store.compact()
    return count_store.read()


def _merge_value_counts(
    spark: SparkSession, load: str, store: str, compact: bool
) -> DataFrame:
    count_store = ValueCountStore(spark, store)
    _merge(count_store, spark.read.parquet(load), compact)
    return count_store.distribution()


def _merge_word_counts(
    spark: SparkSession, load: str, store: str, compact: bool
) -> DataFrame:
    return _merge(WordCountStore(spark, store), spark.read.parquet(load), compact)


def _unused_folders(spark: SparkSession, store: str) -> DataFrame:
    return rows_to_df(
        spark, zip(CommitLog(spark, store).unused_folders()), "folder string"
    )


def _run_stream_to_completion(
    job: FoldingJob, stream: DataFrame, compact: bool
) -> DataFrame:
    job.catch_up(stream)
    if compact:
        job.compact()
    return job.read()


def _stream_numbers(
    spark: SparkSession, inbox: str, store: str, compact: bool
) -> DataFrame:
    lines = read_table_stream(spark, inbox, "number_lines")
    return _run_stream_to_completion(NumberSummaryStream(spark, store), lines, compact)


def _stream_words(
    spark: SparkSession, inbox: str, store: str, compact: bool
) -> DataFrame:
    return _run_stream_to_completion(
        WordCountStream(spark, store), read_document_stream(spark, inbox), compact
    )


def _stream_labels(
    spark: SparkSession, inbox: str, centers: str, store: str, compact: bool
) -> DataFrame:
    job = LabellingStream(spark.read.parquet(centers), store)
    return _run_stream_to_completion(
        job, read_table_stream(spark, inbox, "point_lines"), compact
    )


def _stream_hours(
    spark: SparkSession, inbox: str, centers: str, store: str, compact: bool
) -> DataFrame:
    points = read_table_stream(spark, inbox, "weighted_points")
    return _run_stream_to_completion(
        HourlyClusterStream(spark.read.parquet(centers), store), points, compact
    )


def _stream_adaptive(
    spark: SparkSession, inbox: str, centers: str, store: str, compact: bool
) -> DataFrame:
    job = AdaptiveKMeansStream(spark.read.parquet(centers), store)
    _run_stream_to_completion(
        job, read_table_stream(spark, inbox, "weighted_points"), compact
    )
    return job.centers()


def _stream_coreset(
    spark: SparkSession, inbox: str, store: str, dimension: int, k: int
) -> DataFrame:
    job = CoresetStream(spark, store, dimension)
    job.catch_up(read_table_stream(spark, inbox, "weighted_points"))
    return job.fit(k)


_ARGUMENTS = {
    "path": {"help": "a text file, or a folder of them"},
    "inbox": {"help": "the folder in which files arrive"},
    "load": {"help": "Parquet files with the new rows"},
    "points": {"help": "Parquet files with a unique point_id and a vector"},
    "centers": {"help": "Parquet files with cluster_no and center"},
    "store": {"help": "the folder that keeps the job's tables and progress"},
    "output": {"help": "a new folder"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder that holds the typed tables"},
    "k": {
        "type": int,
        "help": "number of centers or neighbours, or of buckets for a word count",
    },
    "parts": {"type": int, "help": "number of parts to split the points into"},
    "iterations": {"type": int, "help": "number of Lloyd iterations"},
    "dimension": {"type": int, "help": "coordinates per point"},
    "--dimension": {
        "type": int,
        "help": "coordinates per point; by default the commonest number",
    },
    "--output": {"help": "a new folder for the full counts"},
    "--datasets": {
        "type": int,
        "nargs": "+",
        "help": "replace only the output of these datasets",
    },
    "--seed": {"type": int, "default": 0, "help": "fixes the random draws"},
    "--capacity": {
        "type": int,
        "help": "most points per cluster; by default 110%% of their mean",
    },
    "--compact": {
        "action": "store_true",
        "help": "afterwards, rewrite the stored loads as one",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--carry-previous": {
        "action": "store_true",
        "help": "add the previous center into each sum",
    },
}

_FIT_OPTIONS = "--seed --dimension --strict --carry-previous"

# Each entry is (command name, handler, handler arguments, description).
_COMMANDS = [
    (
        "sum-of-squares",
        sum_of_squares_job,
        "path --strict",
        "sum the squares of numbers",
    ),
    (
        "number-statistics",
        number_statistics_job,
        "path --strict",
        "distribution over the maximum",
    ),
    ("word-count", word_count_job, "k path --output", "count words in three ways"),
    (
        "kmeans",
        kmeans_job,
        f"path k iterations {_FIT_OPTIONS}",
        "seed and refine centers",
    ),
    (
        "coreset-kmedian",
        coreset_kmedian_job,
        f"path k parts iterations {_FIT_OPTIONS}",
        "cluster through a weighted coreset",
    ),
    (
        "load-points",
        load_point_files,
        "path output dimension --strict",
        "parse points to Parquet",
    ),
    (
        "label-points",
        _label_points,
        "path centers store --datasets",
        "store points by cluster",
    ),
    (
        "balance-points",
        _balance_points,
        "points centers output --capacity --seed",
        "store points in clusters of limited size",
    ),
    (
        "nearest-neighbors",
        _nearest_neighbors,
        "points output dimension k --seed",
        "store every point's nearest others",
    ),
    (
        "merge-value-counts",
        _merge_value_counts,
        "load store --compact",
        "count more number lines",
    ),
    (
        "merge-word-counts",
        _merge_word_counts,
        "load store --compact",
        "count more documents",
    ),
    (
        "unused-folders",
        _unused_folders,
        "store",
        "list what can be removed from an idle store",
    ),
    (
        "stream-numbers",
        _stream_numbers,
        "inbox store --compact",
        "update daily number summaries",
    ),
    (
        "stream-words",
        _stream_words,
        "inbox store --compact",
        "count the words of new text files",
    ),
    (
        "stream-labels",
        _stream_labels,
        "inbox centers store --compact",
        "label new point lines",
    ),
    (
        "stream-hours",
        _stream_hours,
        "inbox centers store --compact",
        "update clusters by hour",
    ),
    (
        "stream-adaptive",
        _stream_adaptive,
        "inbox centers store --compact",
        "let centers drift",
    ),
    (
        "stream-coreset",
        _stream_coreset,
        "inbox store dimension k",
        "cluster all points so far",
    ),
    ("query", _query, "name data_dir", "run a ready-made query over the typed tables"),
]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallypoint", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler, arguments, description in _COMMANDS:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print otherwise"
        )
        subparser.set_defaults(function=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The cluster and its configuration come from ``spark-submit``."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    handler, save_path, num_rows = (
        arguments.pop(name) for name in ("function", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallypoint").setLevel(logging.INFO)
    try:
        result = handler(SparkSession.builder.getOrCreate(), **arguments)
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
