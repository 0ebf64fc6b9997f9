"""Compare results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from exdate.plans.sql import render_statement
from exdate.sources.tables import SCHEMAS

RELATIVE, ABSOLUTE = 1e-9, 1e-11

Rows = DataFrame | pa.Table | Iterable[Sequence]


def parametrize_queries(
    *queries: str, on: Sequence[str] = ("sample", "messy")
) -> pytest.MarkDecorator:
    """Parametrize a test with the ``result`` of each named query on each dataset."""
    return pytest.mark.parametrize(("query", "dataset"), list(product(queries, on)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the input tables as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def run_named_statement(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return run_sql(data_dir, render_statement(name))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), RELATIVE, ABSOLUTE
            )
            matches |= (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(actual_col, expected_col, strict=True)]
            )
        mismatches = np.flatnonzero(~matches)
        assert not mismatches.size, (
            f"{field.name} differs in {mismatches.size} rows, such as "
            f"{actual.take(mismatches[:1]).to_pylist()} for {expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, ignoring order."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{actual_rows[:20]} for {expected_rows[:20]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} for {expected_row}"


def _sort_rows(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [f"{v:.8g}" if isinstance(v, int | float) else str(v) for v in row]

    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*rows.to_pydict().values(), strict=True)
    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=RELATIVE, abs_tol=ABSOLUTE)
    return actual == expected
