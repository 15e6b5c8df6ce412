"""Helpers for order-independent table assertions and for running DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import SCHEMAS

TOLERANCE = 1e-9


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override config values on the shared session."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(folder) / f"{name}.parquet").exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error rarely affects row order."""
    float_columns = [
        name for name in table.column_names if pa.types.is_floating(table[name].type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {
        name: pc.round(pc.add(table[name], 1e-7 / 3), 6) for name in float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names,
        _sort_for_comparison(actual).columns,
        _sort_for_comparison(expected).columns,
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=TOLERANCE,
                atol=TOLERANCE,
                err_msg=name,
            )
        else:
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {name}"


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring row order."""
    table = actual.toArrow()
    expected_rows = [
        dict(zip(table.column_names, row, strict=True)) for row in expected
    ]
    assert_same_table(
        table,
        pa.Table.from_pylist(
            expected_rows, pa.schema([(f.name, f.type) for f in table.schema])
        ),
    )
