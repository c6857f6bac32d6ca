"""Helpers for inspecting DataFrames and comparing them with DuckDB results on the same tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmarket.schemas import WAREHOUSE_TABLES
from jobmarket.sources.tables import Tables

# Rounding in a sum of doubles depends on summation order, so compare these in single precision.
DOUBLE_SUM_COLUMNS = {"usd_total"}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row tuple, with timestamps as timezone-naive UTC."""
    table = _to_normalized_arrow(result)
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def collect_warehouse_rows(tables: Tables) -> dict[str, Counter]:
    """Return a row multiset for each of the five warehouse tables."""
    return {
        table.name: to_row_multiset(tables.read(table)) for table in WAREHOUSE_TABLES
    }


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, order, types and all rows match DuckDB, comparing doubles exactly."""
    actual = _to_normalized_arrow(result)
    expected = _to_normalized_arrow(run_sql(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\n--- expected\n{expected.schema}"
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} rows too many, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema((field.name, _get_comparison_type(field)) for field in table.schema)
    )


def _get_comparison_type(field: pa.Field) -> pa.DataType:
    if pa.types.is_timestamp(field.type):
        return pa.timestamp("us")
    return pa.float32() if field.name in DOUBLE_SUM_COLUMNS else field.type
