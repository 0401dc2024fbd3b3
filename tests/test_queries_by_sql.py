"""Test every query that has an SQL equivalent against DuckDB."""

import inspect
import sys

import pytest

from tallypoint.cli import QUERIES
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, get_test_data_dir

SQL_EQUIVALENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}

CENTER_SET_QUERIES = [
    name for name, query in QUERIES.items() if "center_set" in inspect.getsource(query)
]

# One row per center set, per request, and per coordinate of the five base centers.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_kmedian_objective": 5,
    "silhouette_score": 5,
    "kmedian_requested_runs": 6,
    "median_refine": 5 * 16,
}


@pytest.fixture
def given_tables():
    return get_test_data_dir("sf0.001")


@pytest.mark.parametrize("name", SQL_EQUIVALENTS)
@pytest.mark.parametrize("tables", ["given_tables", "odd_tables", "empty_tables"])
def test_query_matches_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_EQUIVALENTS[name], data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_EQUIVALENTS.keys()))
def test_queries_without_sql_handle_empty_tables(spark, empty_tables, name):
    rows = QUERIES[name](spark, empty_tables).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(row.asDict().get("objective") is None for row in rows)


@pytest.mark.parametrize("name", CENTER_SET_QUERIES)
def test_empty_center_sets_return_no_rows(spark, tmp_path, name):
    assert (
        QUERIES[name](spark, write_edge_case_tables(tmp_path, center_sets=[])).collect()
        == []
    )
