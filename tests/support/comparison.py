"""Helpers for comparing Spark results with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.sources.tables import DECLARED_SCHEMAS, table_path


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in DECLARED_SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order (float tolerance: 1e-9 relative)."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} are not {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            key: (row[key], expected_row[key])
            for key in row
            if not _values_match(row[key], expected_row[key])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
