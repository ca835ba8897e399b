"""Compare queries that have a SQL equivalent against DuckDB on the sample tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_rows
from undertone.llm import queries, queries_sql


def assert_equals_sql(result, sql: str, data_dir: str):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = pa.table(conn.sql(sql))
    assert result.columns == expected.column_names and len(expected)
    assert_same_rows(result, collect_rows(expected))


@pytest.mark.parametrize(
    "name",
    ["archived_pages", "benchmark_leaks", "deduplicated_texts", "spelling_variants"],
)
def test_query_matches_reference_sql(spark, labelled_sample, name):
    data_dir = labelled_sample[0]
    result = getattr(queries, name)(spark, data_dir)
    assert_equals_sql(result, getattr(queries_sql, name.upper()), data_dir)
