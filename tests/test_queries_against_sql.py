"""Check that each query with a SQL equivalent returns the same rows as its reference SQL."""

import inspect

import pytest

from reachwise.queries import (
    clustering,
    clustering_sql,
    coverage,
    coverage_sql,
    files,
    files_sql,
    ongoing,
    ongoing_sql,
    retail,
    retail_sql,
)
from tests.support import assert_same_rows

SQL_MODULES = {
    files: files_sql,
    retail: retail_sql,
    coverage: coverage_sql,
    clustering: clustering_sql,
    ongoing: ongoing_sql,
}
REFERENCE_SQL = {
    query: getattr(sql_module, name.upper())
    for query_module, sql_module in SQL_MODULES.items()
    for name, query in inspect.getmembers(query_module, inspect.isfunction)
    if query.__module__ == query_module.__name__ and hasattr(sql_module, name.upper())
} | {
    retail.popularity_two_phase: retail_sql.POPULARITY,
    ongoing.stream_top_products: retail_sql.TOP_PRODUCTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    expected = tables.sql(REFERENCE_SQL[query])
    assert expected
    assert_same_rows(query(spark, tables.folder), expected)
