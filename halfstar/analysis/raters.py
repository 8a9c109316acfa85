"""Compare each user's ratings with those of all other users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import join_lookups, build_lookup


def compute_user_disagreement(ratings: DataFrame) -> DataFrame:
    """Compute `n_ratings`, `n_repeats`, `n_compared` and `disagreement` for each user.

    Each rating is compared with the mean of all other users' ratings of that movie, if any exist.
    Disagreement is the root mean square of those differences. The leave-one-out mean subtracts the
    user's contribution from the movie's totals, which avoids a pairwise self-join.
    """
    movie_stats = ratings.groupBy("movie_id").agg(
        F.expr("count(*) AS movie_n"), F.expr("sum(rating) AS movie_total")
    )
    user_movie_stats = ratings.groupBy("user_id", "movie_id").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(rating) AS total"),
        F.expr("var_pop(rating) AS spread"),
    )
    deviations = join_lookups(
        user_movie_stats, build_lookup(movie_stats, "movie_id"), sample_from=ratings
    ).selectExpr(
        "*", "total / n - try_divide(movie_total - total, movie_n - n) AS difference"
    )
    n_compared = "sum(nvl2(difference, n, 0))"
    sum_of_squares = "sum(n * (spread + difference * difference))"
    return deviations.groupBy("user_id").agg(
        F.expr("sum(n) AS n_ratings"),
        F.expr("sum(n - 1) AS n_repeats"),
        F.expr(f"{n_compared} AS n_compared"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, {n_compared})) AS disagreement"),
    )
