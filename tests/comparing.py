"""Compare Spark results with their reference SQL by column names, types and rows (as a multiset)."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.definitions import build_standalone_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps converted to naive UTC."""
    if isinstance(result, DataFrame):
        result = (result.selectExpr(*columns) if columns else result).toArrow()
    values = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in result.columns
    )
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    actual_counts, expected_counts = (
        Counter(rows if isinstance(rows, list) else rows_of(rows))
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def query_reference_rows(
    name: str, data_dir: str, columns: str = "*", where: str = "true"
) -> list[tuple]:
    """Return the rows of the named reference query, with an optional projection and filter."""
    return rows_of(
        run_sql(
            f"SELECT {columns} FROM ({build_standalone_sql(name)}) WHERE {where}",
            data_dir,
        )
    )


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert_same_rows(actual, expected)


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return round(value, 12) if isinstance(value, float) else value
