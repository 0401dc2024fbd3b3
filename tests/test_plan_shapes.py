"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

from tallypoint.cli import QUERIES
from tallypoint.sources.text_files import read_vectors
from tests.support import get_test_data_dir, write_text_file


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query):
        df = (
            QUERIES[query](spark, get_test_data_dir("sf0.001"))
            if isinstance(query, str)
            else query
        )
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["assign_clusters", "assign_codebook", "normalize_by_max"]
)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (
        " Exchange " not in plan
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )


@pytest.mark.parametrize(
    "name, columns",
    [("word_count", "body:string"), ("cluster_sizes", "vector:array<double>")],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan_of(name)


@pytest.mark.parametrize(
    "name", ["word_count", "term_frequencies", "document_statistics"]
)
def test_counts_use_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count(" Exchange ") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["tokenize", "term_frequencies", "document_statistics"]
)
def test_text_is_tokenized_once(plan_of, name):
    assert plan_of(name).count("flatten(") == 1


@pytest.mark.parametrize("name", ["top_words", "cluster_representatives"])
def test_top_n_applies_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["kmedian_objective", "approx_distance_quantiles", "cluster_migration"]
)
def test_distances_are_computed_once(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1


def test_status_filter_does_not_reparse_lines(spark, plan_of, tmp_path):
    points = read_vectors(spark, write_text_file(tmp_path, "1"), 1).filter(
        "status = 'ok'"
    )
    assert plan_of(points).count("RLIKE") == 1
