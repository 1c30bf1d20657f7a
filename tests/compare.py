"""Test helpers for comparing Spark results with DuckDB results or expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.schema import INPUT_TABLES, quote_identifier


def run_sql_to_arrow(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(sql).arrow())


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Return the result of ``run_sql_to_arrow`` as a pandas DataFrame."""
    return run_sql_to_arrow(sql, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def collect_sorted_tuples(df: DataFrame, *sort_columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``sort_columns`` or by all columns if none are given."""
    return [
        tuple(row)
        for row in df.orderBy(
            *map(quote_identifier, sort_columns or df.columns)
        ).collect()
    ]


def column(df: DataFrame, name: str, sort_column: str) -> list:
    """Collect the values of one column, sorted by ``sort_column``."""
    return [row[name] for row in df.orderBy(sort_column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a 1e-9 tolerance; null and NaN differ."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist(), strict=True)
                if pair[0] != pair[1]
            ]
            assert not mismatches, f"{name}: {mismatches[:5]}"


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.schema.names, types, strict=True)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
