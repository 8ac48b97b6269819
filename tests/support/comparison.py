"""Helpers for comparing DataFrames with DuckDB reference results on the same input tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starwright.catalog import all_queries, get_reference_sql

# Surrogate keys whose values the reference SQL does not specify. The first key listed per query must be unique.
NONDETERMINISTIC_KEYS = {
    "fact_gl_entry_load": ["gl_entry_key"],
    "stream_fact_load": ["gl_entry_key"],
    "nightly_delivery_cycle": ["gl_entry_key", "account_key"],
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the SQL result in column names, order and types, and in rows, including duplicates."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _count_row_occurrences(actual)
    expected_rows = _count_row_occurrences(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_query_result(query_name: str, df: DataFrame, data_dir: str) -> None:
    """Assert that `df` matches the result of the named query's reference SQL."""
    if surrogate_keys := NONDETERMINISTIC_KEYS.get(query_name):
        assert df.select(surrogate_keys[0]).dropna().distinct().count() == df.count()
        df = df.drop(*surrogate_keys)
    assert_matches_sql(df, get_reference_sql(all_queries()[query_name]), data_dir)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _count_row_occurrences(table: pa.Table) -> Counter:
    # Floating-point sums depend on summation order, so compare doubles in single precision.
    columns = (
        column.cast(pa.float32()) if column.type == pa.float64() else column
        for column in table.columns
    )
    return Counter(zip(*(column.to_pylist() for column in columns), strict=True))
