"""Compare Spark and DuckDB results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sidewatch.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order. Floats use 1e-9 relative tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names, key=lambda c: pa.types.is_floating(actual[c].type)
    )
    sort_keys = [(c, "ascending") for c in columns]
    rows = (
        table.select(columns).sort_by(sort_keys).to_pylist()
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*rows):
        if actual_row != expected_row:
            assert all(_is_close(actual_row[c], expected_row[c]) for c in columns), (
                actual_row,
                expected_row,
            )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of the DuckDB query."""
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
