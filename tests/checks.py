"""Helpers for comparing Spark results with DuckDB reference results."""

import importlib
import importlib.util
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tests.datasets import SCHEMAS

_SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with the tables in `data_dir`."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE TABLE {name} AS FROM '{file_pattern}'")
    return connection


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against `data_dir` and return the rows as tuples."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against `data_dir` and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    partition_ids_df = df.selectExpr("spark_partition_id() AS part")
    return list(
        Counter(partition_id for (partition_id,) in partition_ids_df.collect()).values()
    )


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference query from its sibling `*_sql` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that a DataFrame's column names, types and rows match those of a DuckDB query."""
    with connect_duckdb(data_dir, tables) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def _sort_key(row: Sequence) -> list[str]:
    # Adding zero normalizes -0.0 to 0.0.
    return [
        repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
