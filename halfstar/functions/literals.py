"""Convert Python values to SQL literals and small DataFrames.

The library builds wide expressions as SQL strings because Spark parses them in one call,
whereas every operator on a Column is a separate call into the JVM.
"""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sql_double(value: float | None) -> str:
    """Format a value as an exact SQL double. A bare `13.5` would be parsed as a decimal."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def sql_array(elements: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(elements)})"


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
