"""Check that every query with a DuckDB reference statement returns exactly the same result.

Each runs on the sample tables with default settings, and on the edge-case tables with
``LARGE_DATA_CONF`` to simulate large inputs.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings


def discover_sql_queries():
    for package in ("catalog", "artists", "listening", "traffic", "plans", "streaming"):
        sql_module = import_module(f"tonearm.{package}.duckdb_sql")
        query_module = import_module(f"tonearm.{package}.queries")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if sql := getattr(sql_module, name.upper(), None):
                yield name, (query, sql)


SQL_QUERIES = dict(discover_sql_queries())


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def compare(query, sql):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    names = [case["name"] for case in cases if case["comparisons"] == request.param]
    with settings(spark, LARGE_DATA_CONF if request.param == "odd_dir" else {}):
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(compare, *SQL_QUERIES[name]) for name in names}


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
