"""Data profiling: table schema and per-column summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from halfstar.functions.literals import sql_array, sql_double
from halfstar.operators.quantiles import exact_quantiles
from halfstar.operators.sketching import QUARTILES


def profile(df: DataFrame, fields: Sequence[StructField] | None = None) -> DataFrame:
    """Return the position and type of each column (or each of `fields`), with row and column counts."""
    fields = fields or df.schema.fields
    columns_sql = sql_array(
        f"""struct('{field.name}' AS column_name, {position} AS position,
            '{field.dataType.simpleString()}' AS data_type)"""
        for position, field in enumerate(fields, start=1)
    )
    row_count_df = df.selectExpr("count(*) AS n_rows")
    return row_count_df.selectExpr(
        f"inline({columns_sql})", "n_rows", f"{len(fields)} AS n_columns"
    )


def summarise_columns(df: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """Return one row per column: missing count and, if numeric, range, mean and exact quartiles.

    Quartiles require several scans. If `df` is the result of a join, pass the source table of its
    numeric columns as `numbers` so that the join runs only once.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    quartiles = (
        exact_quantiles(numbers or df, numeric_cols, QUARTILES) if numeric_cols else {}
    )

    def build_summary_sql(name: str) -> str:
        value_sql = (
            f"nanvl(double({name}), NULL)" if name in numeric_cols else "double(NULL)"
        )
        q1, median, q3 = map(sql_double, quartiles.get(name, [None] * 3))
        return f"""struct(
            '{name}' AS column_name, count(*) AS n_rows,
            count(*) - count({value_sql if name in numeric_cols else name}) AS n_missing,
            min({value_sql}) AS min_value, {q1} AS q1, {median} AS median,
            avg({value_sql}) AS mean, {q3} AS q3, max({value_sql}) AS max_value)"""

    summaries_df = df.selectExpr(
        f"{sql_array(map(build_summary_sql, df.columns))} AS summaries"
    )
    return summaries_df.selectExpr("inline(summaries)")
