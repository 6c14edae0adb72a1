"""Helpers for comparing query results with each other and with the reference SQL statements."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftledger.plans import sql
from shiftledger.sources.schemas import SCHEMAS


def run_sql(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the named reference SQL in DuckDB over ``data_dir``, with optional table overrides."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if table in overrides:
                connection.register(
                    table, overrides[table].select(list(SCHEMAS[table]))
                )
            else:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).to_view(table)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def sorted_records(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting only the given columns."""
    table = as_arrow(result)
    table = table.select(list(columns)) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot misalign them."""
    names = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return sorted_records(table, *names)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same schema and the same rows, ignoring row order."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
