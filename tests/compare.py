"""Compare Spark results with expected rows or SQL, ignoring row order and rounding error."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.sources.tables import SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = table_path(data_dir, table)
            if Path(path).exists():
                connection.read_parquet(path).create_view(table)
        return connection.sql(query).to_arrow_table()


def _sort_canonically(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    table = pa.table(columns, table.column_names)
    # Sort by non-float columns, then by rounded floats; full precision only breaks ties.
    exact_cols = [column for column in columns if not pa.types.is_floating(column.type)]
    float_cols = [column for column in columns if pa.types.is_floating(column.type)]
    sort_cols = (
        exact_cols + [column.cast(pa.float32()) for column in float_cols] + float_cols
    )
    keys = pa.table({str(i): column for i, column in enumerate(sort_cols)})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_canonically(actual)
    expected = _sort_canonically(expected)
    assert actual.schema.types == expected.schema.types
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_float64(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=1e-13, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {mismatch[0]}, wanted {mismatch[1]}"
            )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of a SQL query against the source tables."""
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_rows(
    df: DataFrame, expected_rows: Sequence[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` contains exactly ``expected_rows``, in any order."""
    actual = df.toArrow()
    records = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected_rows
    ]
    assert_same_table(actual, pa.Table.from_pylist(records, actual.schema), tolerance)
