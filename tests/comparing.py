"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.sources.schemas import SCHEMAS
from frostbay.statements import load_statement

Rows = DataFrame | pa.Table | Sequence[dict]


def run_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in `data_dir` registered as views.

    Tables are read through Arrow because DuckDB relies on Parquet statistics, which exclude NaN.
    """
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists() and name in sql:
                schema = to_arrow_schema(SCHEMAS[name])
                connection.register(
                    name, pq.read_table(path, schema=schema, partitioning=None)
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str | Path, name: str) -> pa.Table:
    """Run the library's SQL file `name` in DuckDB and return the result."""
    return run_duckdb(data_dir, load_statement(name))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted with nulls first."""
    table = df.selectExpr(*columns).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def group_by_room(table: pa.Table, time_column: str) -> Iterator[list[dict]]:
    """Yield each room's rows, sorted by `time_column`."""
    room_key = itemgetter(*ROOM_KEY_COLUMNS)
    rows = sorted(table.to_pylist(), key=itemgetter(*ROOM_KEY_COLUMNS, time_column))
    return (list(group) for _, group in groupby(rows, room_key))


def data_files(folder: str | Path) -> set[Path]:
    """Return the relative Parquet file paths under `folder`. Names change on every rewrite."""
    return {
        path.relative_to(folder)
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match. Expected dicts use the schema of `actual`."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif not isinstance(expected, pa.Table):
        expected = pa.Table.from_pylist(list(expected), _make_nullable(actual.schema))
    assert _make_nullable(actual.schema) == _make_nullable(
        expected.schema
    ), f"{actual.schema}\n-- expected --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        mismatches = np.flatnonzero(
            ~_values_match(actual[name], expected[name], tolerance)
        )
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}, such as\n{actual.take(mismatches[:2]).to_pylist()}\n"
            f"-- expected --\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _make_nullable(schema: pa.Schema) -> pa.Schema:
    return pa.schema([(field.name, field.type) for field in schema])


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    float_columns = [field.name for field in table.schema if field.type == pa.float64()]
    keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    keys.update({name: pc.round(table[name], 6) for name in float_columns})
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def _values_match(
    left: pa.ChunkedArray, right: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    both_null = np.asarray(pc.and_(pc.is_null(left), pc.is_null(right)), dtype=bool)
    if left.type == pa.float64():
        return both_null | np.isclose(
            np.asarray(left), np.asarray(right), tolerance, tolerance
        )
    return both_null | np.asarray(pc.equal(left, right).fill_null(False), dtype=bool)
