"""Compare Spark results with reference SQL that DuckDB runs on the same files."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from ringledger.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with every table in ``data_dir`` as a view, and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.execute(sql).fetchall()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(map(tuple, rows), key=get_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, tolerating float error from summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, column order, types and rows match the reference SQL."""
    sql_schema = run_sql(data_dir, f"DESCRIBE {sql}")
    expected_dtypes = [
        (name, _SPARK_TYPES.get(sql_type, sql_type))
        for name, sql_type, *_ in sql_schema
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result.collect(), run_sql(data_dir, sql))
