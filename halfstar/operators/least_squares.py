"""Small per-key ridge regressions, fitted from aggregates without collecting each key's rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_array


def fit_ridge_per_key(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    penalties: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Fit a ridge regression of `target` on `features` per key; return `key` and `coefficients`.

    Features, target and weight are SQL expressions, and each feature's penalty is a positive SQL
    constant or aggregate. The normal equations are plain sums, which Spark partially aggregates
    before the shuffle. The system is positive definite, so Gauss-Jordan elimination needs no
    pivoting and can be written as column expressions.
    """
    operands = [*features, target]
    return solve_per_key(
        df,
        key,
        lambda i, j: f"({weight}) * ({operands[i]}) * ({operands[j]})",
        penalties,
    )


def solve_per_key(
    df: DataFrame,
    key: str,
    build_product_sql: Callable[[int, int], str],
    penalties: Sequence[str],
) -> DataFrame:
    """Solve the normal equations per key like `fit_ridge_per_key`, using custom product terms.

    `build_product_sql(i, j)` returns SQL for the weighted product of operands i <= j, or for a
    partial sum of it. The operands are the features, one per penalty, followed by the target.
    """
    n = len(penalties)

    def build_entry_sql(i: int, j: int) -> str:
        total = f"sum({build_product_sql(min(i, j), max(i, j))})"
        return f"{total} + {penalties[i]}" if i == j else total

    def build_elimination_sql(i: int, j: int, pivot: int) -> str:
        scaled = f"a_{pivot}_{j} / a_{pivot}_{pivot}"
        return scaled if i == pivot else f"a_{i}_{j} - a_{i}_{pivot} * ({scaled})"

    equations = df.groupBy(key).agg(
        *(
            F.expr(f"{build_entry_sql(i, j)} AS a_{i}_{j}")
            for i in range(n)
            for j in range(n + 1)
        )
    )
    for pivot in range(n):
        remaining = [(i, j) for i in range(n) for j in range(pivot + 1, n + 1)]
        entry_exprs = (
            f"{build_elimination_sql(i, j, pivot)} AS a_{i}_{j}" for i, j in remaining
        )
        equations = equations.selectExpr(key, *entry_exprs)
    solution_sql = sql_array(f"a_{i}_{n}" for i in range(n))
    return equations.selectExpr(key, f"{solution_sql} AS coefficients")
