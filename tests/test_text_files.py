from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException

from tallypoint.sources.tables import read_table
from tallypoint.sources.text_files import (
    infer_dimension,
    read_documents,
    read_lines,
    read_numbers,
    read_vectors,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_rows, setting, write_text_file


def test_read_numbers_returns_raw_token_and_status(spark, tmp_path):
    path = write_text_file(
        tmp_path, " 1.0\t2e1  .5d\n\n1,5 1\N{NO-BREAK SPACE}2 inf\f-NaN 1e999"
    )
    assert_rows(
        read_numbers(spark, path).select("token", "status", "value"),
        [
            ("1.0", "ok", 1.0),
            ("2e1", "ok", 20.0),
            (".5d", "ok", 0.5),
            ("1,5", "malformed", None),
            ("1\N{NO-BREAK SPACE}2", "malformed", None),
            ("inf", "malformed", None),
            ("-NaN", "non_finite", nan),
            ("1e999", "non_finite", inf),
        ],
    )


def test_strict_read_numbers_fails_only_on_malformed_tokens(spark, tmp_path):
    assert (
        read_numbers(
            spark, write_text_file(tmp_path, "1 NaN", "a"), strict=True
        ).count()
        == 2
    )
    with pytest.raises(SparkRuntimeException, match="malformed input: '1,5'"):
        read_numbers(
            spark, write_text_file(tmp_path, "1 1,5", "b"), strict=True
        ).count()


def test_read_documents_handles_all_line_endings(spark, tmp_path):
    write_text_file(
        tmp_path, "a\r\n\r\n  \rb\N{LINE SEPARATOR}c\nlast", "dataset_id=1/x"
    )
    write_text_file(tmp_path, "a\n", "dataset_id=5000000000/y")
    documents = read_documents(spark, str(tmp_path), partitions=3)
    assert_rows(
        documents.drop("doc_id"),
        [
            (1, "a"),
            (1, ""),
            (1, "  "),
            (1, "b\N{LINE SEPARATOR}c"),
            (1, "last"),
            (5 * 10**9, "a"),
        ],
    )
    assert documents.select("doc_id").distinct().count() == 6
    assert documents.rdd.getNumPartitions() == 3


def test_lines_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 5 else "" for i in range(200)]
    path = write_text_file(tmp_path, "\r\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 97):
        assert_rows(read_documents(spark, path).select("body"), zip(lines))


def test_subdirectories_are_read_recursively(spark, tmp_path):
    write_text_file(tmp_path, "top", "a.txt")
    write_text_file(tmp_path, "deep", "more/still/b.txt")
    assert_rows(read_lines(spark, str(tmp_path)), [(None, "top"), (None, "deep")])


def test_nested_partitions_are_read_alongside_unpartitioned_files(spark, tmp_path):
    for name in (
        "loose",
        "dataset_id=-1/a",
        "dataset_id=-1/late/b",
        "old/dataset_id=2/c",
    ):
        write_text_file(tmp_path, name[-1], f"my input/{name}")
    lines = read_lines(spark, str(tmp_path / "my input"))
    assert_rows(lines, [(None, "e"), (-1, "a"), (-1, "b"), (2, "c")])


def test_dataset_filter_prunes_partitions(spark, tmp_path):
    write_text_file(tmp_path, "a", "dataset_id=1/lines")
    # Deliberately invalid gzip file: the read fails unless this partition is pruned.
    write_text_file(tmp_path, "broken", "dataset_id=2/lines.gz")
    assert_rows(
        read_lines(spark, str(tmp_path)).filter("dataset_id IN (1, 3)"), [(1, "a")]
    )


def test_missing_path_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="path is required"):
        read_lines(spark, "")


def test_read_vectors_assigns_first_matching_status(spark, tmp_path):
    expected = [
        ("1 2.5 ", "ok", [1.0, 2.5]),
        ("+1.e0f -.5D", "ok", [1.0, -0.5]),
        ("", "blank", None),
        ("  ", "blank", None),
        (" 1 2", "malformed", None),
        ("1  2", "malformed", None),
        ("1\t2", "malformed", None),
        ("NaN x 3", "malformed", None),
        ("1" * 50_000 + "x", "malformed", None),
        ("1 1e999 3", "non_finite", None),
        ("-Infinity 2", "non_finite", None),
        ("1 " * 50_000, "wrong_dimension", None),
    ]
    path = write_text_file(tmp_path, "\n".join(line for line, _, _ in expected))
    assert_rows(
        read_vectors(spark, path, 2).select("raw_line", "status", "vector"), expected
    )


def test_strict_read_vectors_fails_on_invalid_line(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="wrong_dimension input: '1 2 3'"):
        read_vectors(
            spark, write_text_file(tmp_path, "1 2\n1 2 3"), 2, strict=True
        ).count()


def test_infer_dimension_ignores_malformed_lines(spark, tmp_path):
    path = write_text_file(tmp_path, "1\n1 2 3\n4 5 6\nx y\nx y\nx y")
    assert infer_dimension(read_lines(spark, path)) == 3


def test_read_table_repartitions_only_when_beneficial(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path / "my tables")

    def is_shuffled(bytes_per_task):
        table = read_table(spark, data_dir, "corpus_lines", bytes_per_task)
        return table.rdd.getNumPartitions() > 1

    assert is_shuffled(100) == (spark.sparkContext.defaultParallelism > 2)
    assert not is_shuffled(10**9)
