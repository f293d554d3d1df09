"""Helpers for comparing results and looking up each query's reference SQL."""

import math
import os
from importlib import import_module
from importlib.util import find_spec

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type

from stitchcast.queries.index import QUERIES
from stitchcast.sources.tables import SCHEMAS


def _find_sql_statement(name):
    module = f"{QUERIES[name].__module__}_sql"
    return find_spec(module) and getattr(import_module(module), name.upper(), None)


STATEMENTS = {
    name: statement for name in QUERIES if (statement := _find_sql_statement(name))
}


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = os.path.join(data_dir, f"{table}.parquet")
            pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(statement))


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both lists contain the same rows in any order, with a 1e-9 float tolerance."""

    def sort_rows(rows):
        rows = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
        return sorted(
            rows, key=lambda row: [str(v) for v in row if not isinstance(v, float)]
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(spark, name, data_dir):
    """Assert that a query returns the same columns, types and rows as its reference SQL."""
    result_df = QUERIES[name](spark, str(data_dir))
    expected = run_sql(STATEMENTS[name], data_dir)
    expected_dtypes = [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    assert result_df.dtypes == expected_dtypes, set(result_df.dtypes) ^ set(
        expected_dtypes
    )
    assert_same_rows(result_df.toArrow().to_pylist(), expected.to_pylist())
