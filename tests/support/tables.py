"""Helpers for reading, writing and comparing tables as Python rows, independently of Spark."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from biotarn.sources.tables import SCHEMAS

_DUCKDB_TYPE_REPLACEMENTS = {
    "array<struct<": "struct(",
    ">>": ")[]",
    "array<string>": "string[]",
    ":": "",
    "_ntz": "",
}


def _arrow_schema(table_name: str) -> pa.Schema:
    schema_ddl = SCHEMAS[table_name]
    for spark_syntax, duckdb_syntax in _DUCKDB_TYPE_REPLACEMENTS.items():
        schema_ddl = schema_ddl.replace(spark_syntax, duckdb_syntax)
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE declared ({schema_ddl})")
        return pa.table(connection.table("declared")).schema


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every lake table to ``folder`` as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        arrow_table = pa.Table.from_pylist(
            tables.get(table_name, []), _arrow_schema(table_name)
        )
        pq.write_table(arrow_table, folder / f"{table_name}.parquet")
    return str(folder)


def load(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats so comparisons ignore floating-point noise."""
    return Counter(
        map(
            _normalize_value,
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows in any order, reporting the first few differences."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame has the same columns, rows and value types as the DuckDB statement's result."""

    def get_column_types(rows: Iterable) -> set[tuple[str, type]]:
        return {
            (name, type(value)) for row in rows for name, value in zip(columns, row)
        }

    columns, expected = run_sql(data_dir, statement)
    actual = [tuple(row.values()) for row in collect_records(df)]
    assert df.columns == columns
    assert_same_rows(actual, expected)
    assert get_column_types(actual) == get_column_types(expected), get_column_types(
        actual
    ) ^ get_column_types(expected)
