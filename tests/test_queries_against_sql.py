"""Each query with a SQL equivalent returns the same rows as DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.comparison import assert_matches_sql
from undertone.queries.catalog import all_queries


def queries_with_sql():
    """Yield queries paired with their SQL, found by uppercase name in a sibling ``_sql`` module."""
    for name, query in all_queries().items():
        module_name = f"{query.__module__}_sql"
        if find_spec(module_name) and (
            sql := getattr(import_module(module_name), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("query, sql", list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
