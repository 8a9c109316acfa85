"""Building blocks for the DuckDB reference queries used to verify job results.

The queries favour clarity over performance: rows are explicitly exploded by genre, and every
model is fitted on its own copy of the data. They share no code with the jobs they verify.
"""

from collections.abc import Sequence

TERM_KEY_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "age": "movie_age",
    "genre": "genre",
}
RATING_COLUMNS_SQL = "user_id, movie_id, rating, rated_at"
IS_VALID_RATING = "rating BETWEEN 0.5 AND 5"
RELEASE_YEAR = r"try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT)"
REVIEW_DATE = "make_timestamp(rated_at * 1000000)::DATE"
RMSE = "sqrt(avg((rating - prediction) ** 2))"
SCORE_AGGREGATES = f"count(*) AS n_rows, count(prediction) AS n_scored, {RMSE} AS rmse"

ALL_SUBSETS = """(
    SELECT 'train' AS subset, * FROM ratings
    UNION ALL SELECT 'test', * FROM test_ratings
    UNION ALL SELECT 'validation', * FROM validation_ratings)"""


def with_features_sql(source: str) -> str:
    """Build a subquery that adds title, genres, years and ages to every row of `source`."""
    return f"""(
        SELECT *,
               year({REVIEW_DATE})::INT AS review_year,
               {RELEASE_YEAR} AS release_year,
               review_year - release_year AS raw_age,
               CASE WHEN raw_age < 0 THEN 0 ELSE raw_age END AS movie_age
        FROM {source} LEFT JOIN movies USING (movie_id))"""


def explode_genres_sql(source: str, where: str = IS_VALID_RATING) -> str:
    """Build a subquery that adds features to `source`, filters it and explodes it by genre."""
    return f"""(
        SELECT *, unnest(coalesce(string_split(genres, '|'), [NULL])) AS genre
        FROM {with_features_sql(source)} WHERE {where})"""


def copies(source: str, models: str = "[0]") -> str:
    """Build a subquery that replicates `source` for each `model` in the SQL list `models`."""
    return f"(SELECT *, unnest({models}) AS model FROM {source})"


_HISTORY = copies(explode_genres_sql("ratings"))


def fit(training: str = _HISTORY, lams: Sequence = (13.5,) * 4) -> str:
    """Build the `means` and `<term>_effects` CTEs, fitting each `model` separately.

    `lams` holds one lambda per term as a SQL expression; a null lambda disables that term.
    """
    ctes = [
        f"training AS {training}",
        "means AS (SELECT model, avg(rating) AS mu FROM training GROUP BY model)",
        "step_0 AS (SELECT *, rating - mu AS residual FROM training JOIN means USING (model))",
    ]
    for step, ((term, key), lam) in enumerate(
        zip(TERM_KEY_COLUMNS.items(), lams, strict=True)
    ):
        ctes.append(f"""
            {term}_effects AS (
                SELECT model AS {term}_model, {key} AS {term}_key, count(*) AS {term}_rows,
                       coalesce(sum(residual) / (count(*) + {lam}), 0) AS {term}_effect
                FROM step_{step} GROUP BY model, {key}),
            step_{step + 1} AS (
                SELECT s.* REPLACE (residual - {term}_effect AS residual)
                FROM step_{step} s {_join_effects_sql(term)})""")
    return ",\n".join(ctes)


def predict_sql(source: str) -> str:
    """Build a subquery that adds the effects and `prediction` of each row's `model` to `source`."""
    return f"""(
        SELECT *, mu + movie_effect + user_effect + age_effect + genre_effect AS prediction
        FROM {source} LEFT JOIN means USING (model) {" ".join(map(_join_effects_sql, TERM_KEY_COLUMNS))})"""


def final_predictions_sql(source: str) -> str:
    """Build a subquery that explodes `source` by genre and scores it with the final model."""
    return f"(WITH {fit()} FROM {predict_sql(copies(explode_genres_sql(source)))})"


def coefficients(training: str = _HISTORY) -> str:
    """Build a query for the coefficients of the final model fitted on `training`."""
    term_unions = "".join(
        f"""
        UNION ALL
        SELECT '{term}', {term}_key::VARCHAR, {term}_rows, {term}_effect FROM {term}_effects"""
        for term in TERM_KEY_COLUMNS
    )
    return f"""
        WITH {fit(training)}
        SELECT 'mean' AS term, NULL::VARCHAR AS level, count(*) AS n_rows, avg(rating) AS effect
        FROM training {term_unions}"""


def union_with_labels(label_col: str, queries: dict[str, str]) -> str:
    """Combine `queries` with UNION ALL, prepending each query's label as `label_col`."""
    selects = (
        f"SELECT '{label}' AS {label_col}, * FROM ({sql})"
        for label, sql in queries.items()
    )
    return "\nUNION ALL\n".join(selects)


def _join_effects_sql(term: str) -> str:
    key_condition = f"{TERM_KEY_COLUMNS[term]} IS NOT DISTINCT FROM {term}_key"
    return f"LEFT JOIN {term}_effects ON model = {term}_model AND {key_condition}"
