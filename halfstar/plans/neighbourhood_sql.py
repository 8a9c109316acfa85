"""DuckDB SQL reference queries for the neighbourhood jobs."""

from halfstar.plans.inputs_sql import RATING_COLUMNS_SQL, IS_VALID_RATING

_MODEL_CTES = f"""
    history AS (SELECT *, avg(rating) OVER () AS mu FROM ratings WHERE {IS_VALID_RATING}),
    movie_effects AS (
        SELECT movie_id, sum(rating - mu) / (count(*) + 13.5) AS movie_effect
        FROM history GROUP BY ALL),
    user_effects AS (
        SELECT user_id, sum(rating - mu - movie_effect) / (count(*) + 13.5) AS user_effect
        FROM history JOIN movie_effects USING (movie_id) GROUP BY ALL),
    residuals AS (
        SELECT user_id, movie_id, avg(rating - mu - movie_effect - user_effect) AS x
        FROM history JOIN movie_effects USING (movie_id) JOIN user_effects USING (user_id)
        GROUP BY ALL),
    others AS (SELECT user_id, movie_id AS other_id, x AS y FROM residuals),
    neighbours AS (
        SELECT movie_id, other_id, count(*) AS n_common,
               n_common / (n_common + 13.5) * sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0)
                   AS similarity
        FROM residuals JOIN others USING (user_id) WHERE movie_id != other_id
        GROUP BY movie_id, other_id HAVING n_common >= 5 AND round(similarity, 9) > 0)"""

SIMILAR_MOVIES = f"""
    WITH {_MODEL_CTES}
    SELECT n.movie_id,
           (row_number() OVER (
               PARTITION BY n.movie_id ORDER BY round(similarity, 9) DESC, other_id))::INT
               AS position,
           other_id AS similar_movie_id, title AS similar_title, n_common, similarity
    FROM neighbours n LEFT JOIN movies ON other_id = movies.movie_id
    QUALIFY position <= 10"""

NEIGHBOUR_MODEL_PREDICTIONS = f"""
    WITH {_MODEL_CTES},
    test AS (FROM test_ratings WHERE {IS_VALID_RATING}),
    corrections AS (
        SELECT user_id, movie_id, count(*) AS n,
               sum(similarity * y) / (1 + sum(similarity)) AS shift
        FROM (SELECT DISTINCT user_id, movie_id FROM test)
        JOIN others USING (user_id) JOIN neighbours USING (movie_id, other_id) GROUP BY ALL)
    SELECT {RATING_COLUMNS_SQL}, coalesce(n, 0) AS n_neighbours,
           mu + coalesce(movie_effect, 0) + coalesce(user_effect, 0) AS baseline,
           baseline + coalesce(shift, 0) AS prediction
    FROM test LEFT JOIN movie_effects USING (movie_id) LEFT JOIN user_effects USING (user_id)
    LEFT JOIN corrections USING (user_id, movie_id), (SELECT avg(rating) AS mu FROM history)"""

NEIGHBOUR_RECOMMENDATIONS = f"""
    WITH {_MODEL_CTES},
    listed AS (
        FROM neighbours QUALIFY row_number() OVER (
            PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_id) <= 10),
    candidates AS (
        SELECT user_id, other_id, count(*) AS n_neighbours,
               sum(similarity * x) / (1 + sum(similarity)) AS shift,
               first(movie_id ORDER BY round(similarity * x, 9) DESC, movie_id) AS because_of
        FROM residuals JOIN listed USING (movie_id)
        GROUP BY user_id, other_id HAVING max(round(similarity * x, 9)) > 0),
    unrated AS (FROM candidates ANTI JOIN others USING (user_id, other_id))
    SELECT user_id,
           (row_number() OVER (
               PARTITION BY user_id ORDER BY round(movie_effect + shift, 9) DESC, movie_id))::INT
               AS position,
           movie_id,
           (SELECT avg(rating) FROM history) + movie_effect + user_effect + shift AS prediction,
           n_neighbours, because_of
    FROM unrated JOIN movie_effects ON other_id = movie_id JOIN user_effects USING (user_id)
    QUALIFY position <= 10"""
