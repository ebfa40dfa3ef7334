"""Compare Spark results with DuckDB's: same column names and types, and the same rows in any order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.samples import SCHEMAS
from tillhouse.definitions import load_sql_definition

AUDIT_TIMESTAMP_COLUMNS = ("loaded_at", "checked_at")


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables present in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            if path.exists():
                connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def run_sql_definition(source_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_sql(source_dir, load_sql_definition(name))


def _normalised_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "").replace("Etc/", ""))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [
            (field.name, "ascending")
            for field in fields_floats_last
            if not pa.types.is_list(field.type)
        ]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _normalised_schema(actual_table) == _normalised_schema(expected_table), set(
        _normalised_schema(actual_table)
    ) ^ set(_normalised_schema(expected_table))
    assert actual_table.num_rows == expected_table.num_rows, (
        actual_table.num_rows,
        expected_table.num_rows,
    )
    for left, right in zip(_sorted_rows(actual_table), _sorted_rows(expected_table)):
        assert all(map(_is_close, left, right)), (left, right)
