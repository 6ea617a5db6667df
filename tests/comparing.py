"""Helpers for comparing Spark results with DuckDB reference queries, ignoring row order."""

import math
from collections.abc import Callable, Iterable, Sequence
from importlib import resources
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from realmscope.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def load_reference_sql(job: Callable) -> str | None:
    """Return the job's DuckDB reference query from its package's ``sql`` directory, if present."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text() if sql_file.is_file() else None


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return conn


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual_rows = sorted(map(tuple, actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    unmatched = actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    assert (
        not unmatched
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}; unmatched: {unmatched[:3]}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``result`` has the same schema and rows as the query, and return the row count."""
    with connect_duckdb(data_dir) as conn:
        relation = conn.sql(sql)
        expected_types = [_SPARK_TYPES[str(dtype)] for dtype in relation.types]
        assert result.dtypes == list(zip(relation.columns, expected_types))
        expected = relation.fetchall()
    assert_same_rows(result.collect(), expected)
    return len(expected)
