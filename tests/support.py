"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tickfolio.schemas import TABLES
from tickfolio.sources import filesystem


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-01-01."""
    return date(2025, 12, 31) + timedelta(days=number)


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and casting numbers in decimal columns to ``Decimal``."""

    def coerce_value(value, field):
        return (
            Decimal(str(value))
            if value is not None and isinstance(field.dataType, DecimalType)
            else value
        )

    records = [
        {field.name: coerce_value(value, field) for value, field in zip(row, schema)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Unspecified tables are written empty."""
    for name, spec in TABLES.items():
        pq.write_table(
            make_arrow_table(spec.schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=100,
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or as sorted scalars for a single column."""
    selected = df.select(*columns) if columns else df
    sorted_rows = sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return (
        [row[0] for row in sorted_rows] if len(selected.columns) == 1 else sorted_rows
    )


def collect_ordered_values(df: DataFrame, column: str, order_by: str = "date") -> list:
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return [value for _, value in values(df, order_by, column)]


@contextmanager
def crash_after_write(monkeypatch, folder: str = "") -> Iterator[None]:
    """Simulate an application crash right after a write commits to a table whose path contains ``folder``."""
    original_create_marker = filesystem.create_marker

    def create_marker_and_raise(spark, path):
        original_create_marker(spark, path)
        if folder in path:
            raise OSError("lost the application")

    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "create_marker", create_marker_and_raise)
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing a 1e-9 tolerance for floats."""
    actual_table, expected_table = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(
            _sorted_rows(actual_table), _sorted_rows(expected_table)
        )
        if actual_row != expected_row
        and not all(map(_values_match, actual_row, expected_row))
    ]
    assert not mismatches, f"{len(mismatches)} row(s) differ, such as {mismatches[:3]}"
