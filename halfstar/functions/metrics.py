"""Aggregate metrics for evaluating predictions. Rows with a null prediction are not scored."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_array, sql_double


def rmse(prediction: str = "prediction", label: str = "rating") -> Column:
    """Compute the RMSE of a column or SQL expression; null if there are no predictions."""
    return F.expr(f"sqrt(avg(pow({label} - ({prediction}), 2)))")


def score_columns(prediction: str = "prediction") -> list[Column]:
    """Return `n_rows`, `n_scored` and `rmse`, so the error is always reported with its coverage."""
    return [
        F.expr("count(*) AS n_rows"),
        F.expr(f"count({prediction}) AS n_scored"),
        rmse(prediction).alias("rmse"),
    ]


def score_predictions(
    df: DataFrame, predictions: Mapping[str, str], name_col: str
) -> DataFrame:
    """Compute one row of `score_columns` per named SQL prediction in a single pass."""
    scores = [
        F.struct(F.lit(name).alias(name_col), *score_columns(prediction))
        for name, prediction in predictions.items()
    ]
    return df.agg(F.array(*scores).alias("scores")).selectExpr("inline(scores)")


def list_quality_columns(n_users: int, k: int) -> list[Column]:
    """Return mean precision, recall and NDCG at `k` over `n_users`, and the distinct movie count.

    Input rows need `position`, `movie_id`, `is_hit` and the user's `n_relevant`. Each metric is a
    sum over hits, so per-user lists are never collected and an empty list scores zero.
    """
    ideal_dcg = sql_array(
        map(sql_double, accumulate(1 / math.log2(n + 2) for n in range(k)))
    )
    hit_weights = {
        "precision": f"1D / {k}",
        "recall": "1D / n_relevant",
        "ndcg": f"1 / log2(position + 1) / {ideal_dcg}[int(least(n_relevant, {k})) - 1]",
    }
    mean_exprs = (
        f"try_divide(coalesce(sum(if(is_hit, {weight}, 0)), 0), {n_users}) AS {name}_at_{k}"
        for name, weight in hit_weights.items()
    )
    columns = (
        f"{n_users}L AS n_users",
        *mean_exprs,
        "count(DISTINCT movie_id) AS n_movies",
    )
    return list(map(F.expr, columns))
