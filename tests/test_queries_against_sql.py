"""Tests that queries with a SQL equivalent return the same result as that SQL, on typical and edge-case tables."""

from __future__ import annotations

from datetime import date
from importlib import resources

import pyarrow as pa
import pytest

from panelcast.cli import discover_queries
from panelcast.queries import sql
from tests.comparison import assert_tables_equal, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name in QUERIES if (resources.files(sql) / f"{name}.sql").is_file()
]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> int:
    result = QUERIES[name](spark, data_dir).toArrow()
    assert_tables_equal(result, run_sql(data_dir, sql.build_statement(name)))
    return result.num_rows


@pytest.mark.parametrize(
    "name", ["master_panel", "top_branches", "revenue_concentration", "revenue_drift"]
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, odd_tables, nothing_is_small, name
):
    assert_query_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize(("key", "value"), [("a", 1.000001), ("A", 1.0), ("a", 1)])
def test_table_comparison_detects_small_differences(key, value):
    with pytest.raises(AssertionError):
        assert_tables_equal(
            pa.table({"key": ["a"], "value": [1.0]}),
            pa.table({"key": [key], "value": [value]}),
        )
