"""Assertions that compare results regardless of row order, with floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riverledger.plans.catalog import read_reference_sql
from riverledger.sources.inputs import SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if name in statement:
                # Load via Arrow: Parquet statistics exclude NaN, so DuckDB would infer from them that there are none.
                connection.from_arrow(pq.read_table(path)).create(name)
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[tuple],
    atol: float = 1e-12,
) -> None:
    """Assert that both inputs have the same rows in any order. Tables must also match in column names and types."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(
            [dict(zip(actual.column_names, row, strict=True)) for row in expected],
            actual.schema,
        )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert (
            pa.types.is_nested(actual_col.type) or actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} != {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=atol,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ],
                bool,
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in "
            f"{actual.take(mismatches[:1]).to_pylist()} != {expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_matches_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str | Path
) -> None:
    """Assert that `actual` matches the result of the reference SQL for `query_name` on the tables in `data_dir`."""
    assert_same_rows(actual, run_sql(read_reference_sql(query_name), data_dir))
