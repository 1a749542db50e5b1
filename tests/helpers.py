"""Test helpers for building DataFrames, querying inputs with DuckDB, and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecast.session import run_concurrently


def make_arrow_table(schema_ddl: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema string and ``rows``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    """Build a small DataFrame via Arrow, so reading it does not start Python workers."""
    return spark.createDataFrame(make_arrow_table(schema_ddl, list(rows)), schema_ddl)


def run_duckdb(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB with the input tables and ``extra_tables`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_job_per_input(
    spark: SparkSession, job, folders: list[str], **options
) -> dict[str, pa.Table]:
    """Return the job's output for each input directory. Jobs are small, so run them concurrently."""

    def run_job(data_dir: str) -> pa.Table:
        return job(spark.newSession(), data_dir, **options).toArrow()

    return dict(zip(folders, run_concurrently(spark, run_job, folders)))


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_double, expected_row))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def _approx_if_double(value):
    is_double = isinstance(value, float)
    return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True) if is_double else value


def _sort_key(row: tuple):
    exact_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact_keys, float_keys, [value is None for value in row]
