import pytest

from tallypoint.cli import main
from tests.odd_tables import START_TIME, write_table
from tests.support import (
    assert_rows,
    make_centers_df,
    get_test_data_dir,
    write_text_file,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command and return its saved result; ``@`` expands to the sample data directory."""
    write_text_file(tmp_path, "3\n5\n", "text/dataset_id=7/lines")
    make_centers_df(spark, [[0]]).write.parquet(str(tmp_path / "centers"))
    for table in ("number_lines", "corpus_lines", "point_lines"):
        write_table(
            tmp_path / table / "rows.parquet", table, [(1, 7, "3", None, START_TIME)]
        )
    points = [(1, 7, [3.0], 1, START_TIME, START_TIME)]
    write_table(tmp_path / "points" / "rows.parquet", "weighted_points", points)

    def run_command(command):
        main(f"{command} --save @/result".replace("@", str(tmp_path)).split())
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("sum-of-squares @/text --strict", "sum_of_squares", [34]),
        ("number-statistics @/text", "normalized", [0.6, 1]),
        ("word-count 2 @/text", "distinct_words", [2, 2, 2]),
        ("kmeans @/text 1 2 --carry-previous", "center", [[6]]),
        ("coreset-kmedian @/text 1 2 1 --seed 5", "objective", [1]),
        ("load-points @/text @/out 1", "vector", [[3], [5]]),
        ("label-points @/text @/centers @/out --datasets 7", "distance_sum", [8]),
        ("balance-points @/points @/centers @/out --capacity 4", "capacity", [4]),
        ("nearest-neighbors @/points @/out 1 2", "rank", []),
        ("merge-word-counts @/corpus_lines @/out --compact", "n", [1]),
        ("stream-hours @/points @/centers @/out --compact", "n", [1]),
        ("merge-value-counts @/number_lines @/out", "value", [3]),
        ("merge-word-counts @/corpus_lines @/out", "word", ["3"]),
        ("stream-numbers @/number_lines @/out", "sum_of_squares", [9]),
        ("stream-words @/text @/out", "word", ["3", "5"]),
        ("stream-labels @/point_lines @/centers @/out", "distance", [3]),
        ("stream-hours @/points @/centers @/out", "mean_distance", [3]),
        ("stream-adaptive @/points @/centers @/out", "center", [[3]]),
        ("stream-coreset @/points @/out 1 4", "center", [[3]]),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_saves_expected_result(run, command, column, expected):
    assert_rows(run(command).select(column), zip(expected))


def test_query_command_prints_result(spark, capsys):
    main(["query", "max_value", get_test_data_dir("sf0.001")])
    assert "maximum" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("word-count 4", "required: path"),
        ("kmeans somewhere 0 1", "k must be"),
        ("coreset-kmedian somewhere 2 0 1", "parts must be"),
        ("sum-of-squares /no/such/folder", "no such file"),
    ],
)
def test_rejects_invalid_arguments(spark, capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err
