"""Helpers for comparing Spark results with DuckDB over the same Parquet tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, summed: bool = False
) -> None:
    """Assert that the column names, types and rows match the output of the SQL query."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(actual, expected, summed)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, summed: bool = False
) -> None:
    """Assert that two tables contain the same rows, in any order.

    Doubles must match exactly unless ``summed`` is set, as floating-point sums depend on order.
    """
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    if summed and len(extra) == len(missing):
        pairs = zip(
            sorted(extra, key=_non_float_key), sorted(missing, key=_non_float_key)
        )
        assert [pair for pair in pairs if not all(map(_is_close, *pair))][:5] == []
    else:
        message = f"{len(extra)} surplus, {len(missing)} missing"
        assert (extra[:5], missing[:5]) == ([], []), message


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _row_counts(table: pa.Table) -> Counter:
    return Counter(zip(*(values.to_pylist() for values in table.columns)))


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right
