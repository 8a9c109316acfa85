"""DuckDB reference queries for the diagnostic jobs."""

from halfstar.plans.inputs_sql import (
    TERM_KEY_COLUMNS,
    RMSE,
    copies,
    explode_genres_sql,
    final_predictions_sql,
    fit,
    union_with_labels,
    predict_sql,
)

_PREDICTED_CTE = f"WITH predicted AS (FROM {final_predictions_sql('test_ratings')} WHERE prediction IS NOT NULL)"

ERROR_BY_SEGMENT = _PREDICTED_CTE + union_with_labels(
    "segment",
    {
        segment: f"""
            SELECT {key}::VARCHAR AS level, count(*) AS n_scored,
                   avg(rating - prediction) AS mean_error, {RMSE} AS rmse
            FROM predicted GROUP BY {key}"""
        for segment, key in (
            ("genre", "genre"),
            ("age", "movie_age"),
            ("year", "review_year"),
        )
    },
)

_BOTH_LAMBDAS_CTE = f"""
    WITH {fit(copies(explode_genres_sql("ratings"), "[0, 13.5]"), ("model",) * 4)},
    predicted AS (
        FROM {predict_sql(copies(explode_genres_sql("test_ratings"), "[0, 13.5]"))}
        WHERE prediction IS NOT NULL)"""

ERROR_BY_SUPPORT = _BOTH_LAMBDAS_CTE + union_with_labels(
    "side",
    {entity: f"""
            SELECT (10 ** (length({entity}_rows::VARCHAR) - 1))::BIGINT AS support,
                   count(*) FILTER (model = 0) AS n_scored,
                   sqrt(avg((rating - prediction) ** 2) FILTER (model = 0)) AS rmse_plain,
                   sqrt(avg((rating - prediction) ** 2) FILTER (model > 0)) AS rmse_shrunk
            FROM predicted GROUP BY support""" for entity in ("movie", "user")},
)

_UNSEEN_COUNTS = ", ".join(
    f"count(*) - count({term}_rows) AS n_unseen_{term}" for term in TERM_KEY_COLUMNS
)

UNSCORED_ROWS_AUDIT = union_with_labels(
    "subset",
    {
        subset: f"""
            SELECT count(*) AS n_rows, {_UNSEEN_COUNTS}, count(*) - count(prediction) AS n_unscored
            FROM {final_predictions_sql(f"{subset}_ratings")}"""
        for subset in ("test", "validation")
    },
)

PREDICTION_CALIBRATION = f"""
    {_PREDICTED_CTE}
    SELECT floor(2 * prediction)::INT AS band, count(*) AS n_scored,
           avg(prediction) AS avg_prediction, avg(rating) AS avg_rating, {RMSE} AS rmse
    FROM predicted GROUP BY band"""
