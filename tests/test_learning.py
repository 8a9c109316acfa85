"""Test singular values, latent factors and recommendations against NumPy and held-out ratings."""

import numpy as np
import pytest

from halfstar.functions.literals import local_table
from halfstar.models.factors import FactorModel, fit_factors, compute_pair_means
from halfstar.operators import inner_product
from halfstar.operators.least_squares import fit_ridge_per_key
from halfstar.operators.spectrum import leading_singular_values
from halfstar.operators.unseen import find_top_unseen_ranks
from halfstar.plans import learning
from halfstar.sources.tables import read_table
from tests import brute_force
from tests.brute_force import root_mean_square, read_usable_ratings
from tests.checks import assert_same_rows, query_pandas


def test_residual_singular_values_match_dense_decomposition(spark, sample_data):
    ratings = read_usable_ratings(sample_data, "ratings")
    ratings["residual"] = ratings["rating"] - brute_force.predict(
        ratings, ratings, [13.5, 13.5]
    )
    matrix = ratings.pivot_table(
        "residual", "user_id", "movie_id", fill_value=0
    ).to_numpy()
    eigenvalues = np.linalg.eigvalsh(matrix.T @ matrix)[::-1]
    expected = [
        range(1, 6),
        np.sqrt(eigenvalues[:5]),
        eigenvalues[:5] / eigenvalues.sum(),
    ]
    actual = sorted(learning.residual_singular_values(spark, sample_data).collect())
    np.testing.assert_allclose(np.transpose(actual), expected, rtol=0.002)


@pytest.mark.parametrize(
    ("shape", "values"),
    [
        ((3, 40), [5, 2, 1]),
        ((40, 30), [7, 7]),
        ((60, 50), [300, *np.linspace(3, 1, 49)]),
        ((8, 6), [0]),
    ],
    ids=["three rows", "low rank and repeated", "one dominant value", "all zero"],
)
def test_singular_values_of_edge_case_matrices(spark, shape, values):
    rng = np.random.default_rng(0)
    left, right = (np.linalg.qr(rng.normal(size=(n, len(values))))[0] for n in shape)
    entries = [
        (*index, value) for index, value in np.ndenumerate(left * values @ right.T)
    ]
    matrix_df = local_table(spark, entries, "i bigint, j bigint, value double")
    spectrum = leading_singular_values(matrix_df, "i", "j", k=5)
    assert spectrum.values == pytest.approx(
        [*values, 0, 0, 0, 0][: min(5, *shape)], rel=0.002
    )
    assert spectrum.energy == pytest.approx(np.square(values).sum())


def test_ridge_regression_is_fitted_per_key(spark):
    data = np.random.default_rng(0).normal(size=(2, 20, 4))
    rows = [(key, *row) for key, group in enumerate(data) for row in group]
    df = local_table(spark, rows, "key int, a double, b double, c double, y double")
    fits_df = fit_ridge_per_key(
        df, "key", ["a", "b", "c"], "y", ["1", "2", "count(*) / 10"], "abs(a)"
    )
    for key, coefficients in fits_df.collect():
        x, y = data[key, :, :3], data[key, :, 3]
        weighted_xt = x.T * np.abs(x[:, 0])
        expected = np.linalg.solve(
            weighted_xt @ x + np.diag([1, 2, 2]), weighted_xt @ y
        )
        assert coefficients == pytest.approx(expected)


def test_factor_model_outperforms_additive_model_on_held_out_ratings(
    spark, sample_data
):
    train = read_usable_ratings(sample_data, "ratings")
    test = read_usable_ratings(sample_data, "test_ratings")
    additive_predictions = brute_force.predict(train, test, [13.5, 13.5], unseen=0)
    predictions = learning.factor_model_predictions(spark, sample_data).toPandas()
    assert len(predictions) == len(test)
    assert predictions["prediction"].between(0.5, 5).all()
    assert (
        predictions.groupby(["user_id", "movie_id"])["prediction"].nunique().max() == 1
    )
    rmse = root_mean_square(predictions["rating"] - predictions["prediction"])
    assert rmse < 0.93 * root_mean_square(test["rating"] - additive_predictions)


def test_recommendations_match_top_scores_of_stored_model(
    spark, awkward_data, store, monkeypatch
):
    monkeypatch.setattr(inner_product, "MOVIES_PER_BLOCK", 2)
    monkeypatch.setattr(inner_product, "BLOCKS_IN_FIRST_TIER", 16)
    monkeypatch.setattr(inner_product, "USERS_PER_GROUP", 20)
    recs = learning.factor_recommendations(spark, awkward_data, store.folder).toPandas()
    model = FactorModel.load(store)
    users = dict(model.users.rows.collect())
    movies = dict(model.movies.rows.collect())

    def score(user_id, movie_id):
        (user_bias, *user_factors), (movie_bias, *movie_factors) = (
            users[user_id],
            movies[movie_id],
        )
        return model.mu + user_bias + movie_bias + np.dot(user_factors, movie_factors)

    for user_id, seen in read_usable_ratings(awkward_data, "ratings").groupby(
        "user_id"
    )["movie_id"]:
        unseen_scores = {
            movie_id: score(user_id, movie_id) for movie_id in movies.keys() - set(seen)
        }
        top_k = recs[recs["user_id"] == user_id].sort_values("position")
        assert (
            top_k["position"].tolist() == list(range(1, 11))
            and top_k["movie_id"].is_unique
        )
        assert top_k["score"].tolist() == pytest.approx(
            sorted(unseen_scores.values())[:-11:-1]
        )
        assert top_k["score"].tolist() == pytest.approx(
            top_k["movie_id"].map(unseen_scores).tolist()
        )

    test_df = model.predict(read_table(spark, awkward_data, "test_ratings")).where(
        "is_fitted"
    )
    errors = [
        row.rating - score(row.user_id, row.movie_id) for row in test_df.collect()
    ]
    assert store.read("test_score").first().rmse == pytest.approx(
        root_mean_square(errors)
    )


def test_factors_are_unchanged_without_broadcast_joins(spark, awkward_data, request):
    def fit_movie_factors():
        model = fit_factors(
            *compute_pair_means(read_table(spark, awkward_data, "ratings")), sweeps=2
        )
        return [(movie_id, *vector) for movie_id, vector in model.movies.rows.collect()]

    broadcast_result = fit_movie_factors()
    request.getfixturevalue("as_if_large")
    assert_same_rows(fit_movie_factors(), broadcast_result)


def test_pruning_preserves_exact_top_k(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "MOVIES_PER_BLOCK", 2)
    monkeypatch.setattr(inner_product, "BLOCKS_IN_FIRST_TIER", 16)
    monkeypatch.setattr(inner_product, "BOXES_PER_NODE", 32)
    rng = np.random.default_rng(0)
    users = rng.normal(size=(40, 3))
    movies = rng.normal(size=(300, 3)) * [2, 1, 0.1] + [0, 1, 0]
    biases = rng.normal(size=300)
    is_seen = rng.random((40, 300)) < np.linspace(0, 1, 40)[:, None] ** 0.3
    assert_top_unseen_movies(spark, users, movies, biases, is_seen)


@pytest.mark.parametrize("spread", [0.05, 1], ids=["jittered copies", "independent"])
def test_scored_pair_count_stays_flat_as_catalogue_grows(spark, monkeypatch, spread):
    rng = np.random.default_rng(0)
    original_search = inner_product._search
    n_scored = []

    def search_and_count_pairs(visits_df, ranked_df, *args):
        n_scored[-1] += visits_df.select("block").join(ranked_df, "block").count()
        return original_search(visits_df, ranked_df, *args)

    monkeypatch.setattr(inner_product, "_search", search_and_count_pairs)
    users = rng.normal(size=(30, 4)) / 2
    base_vectors = rng.normal(size=(2048, 5))
    for n_copies in (1, 100):
        copies = np.tile(base_vectors, (n_copies, 1))
        vectors = (1 - spread) * copies + spread * rng.normal(size=copies.shape)
        n_scored.append(0)
        is_seen = rng.random((len(users), len(vectors))) < 0.001
        assert_top_unseen_movies(spark, users, vectors[:, 1:], vectors[:, 0], is_seen)
    assert n_scored[1] < 1.5 * n_scored[0]


def assert_top_unseen_movies(spark, user_factors, movie_factors, movie_biases, is_seen):
    actual_df = inner_product.find_top_k_unseen(
        local_table(
            spark, enumerate(user_factors), "user_id bigint, factors array<double>"
        ),
        local_table(
            spark,
            zip(range(len(movie_factors)), movie_biases, movie_factors, strict=True),
            "movie_id bigint, bias double, factors array<double>",
        ).checkpoint(),
        local_table(spark, np.argwhere(is_seen), "user_id bigint, movie_id bigint"),
        k=5,
    )
    scores = np.where(is_seen, -np.inf, movie_biases + user_factors @ movie_factors.T)
    expected = [
        (user_id, movie_id, float(scores[user_id, movie_id]), position)
        for user_id, ranking in enumerate(np.argsort(-scores)[:, :5].tolist())
        for position, movie_id in enumerate(ranking, start=1)
        if not is_seen[user_id, movie_id]
    ]
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("k", [10, 70])
def test_top_unseen_ranks_when_most_movies_are_seen(spark, k):
    is_seen = (
        np.random.default_rng(0).random((6, 500)) < np.c_[[0, 0.5, 0.85, 0.95, 0.99, 1]]
    )
    seen_df = local_table(spark, np.argwhere(is_seen), "user_id bigint, rank bigint")
    actual_df = find_top_unseen_ranks(
        spark.range(6).toDF("user_id"), seen_df.union(seen_df), n_ranks=500, k=k
    )
    expected = [
        (user_id, rank, position)
        for user_id, seen_mask in enumerate(is_seen)
        for position, rank in enumerate(
            np.flatnonzero(~seen_mask)[:k].tolist(), start=1
        )
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_cold_start_model_outperforms_global_mean(spark, data_folders, store):
    data_dir = f"{data_folders}/sf0.1"
    predictions = learning.unrated_movie_model(spark, data_dir, store.folder).toPandas()
    train = read_usable_ratings(data_dir, "ratings")
    movie_ids = query_pandas(data_dir, "FROM movies")["movie_id"]
    assert sorted(predictions["movie_id"]) == sorted(
        set(movie_ids) - set(train["movie_id"])
    )
    test = read_usable_ratings(data_dir, "test_ratings").merge(predictions)
    rmse = root_mean_square(test["rating"] - test["expected_rating"])
    assert rmse < 0.97 * root_mean_square(test["rating"] - train["rating"].mean())
    assert store.read("test_score").first().rmse == pytest.approx(rmse)


def test_cold_start_model_scores_every_unrated_movie(spark, awkward_data):
    predictions = dict(learning.unrated_movie_model(spark, awkward_data).collect())
    assert predictions.keys() == {113, 114, 115, 116}
    assert all(0.5 <= rating <= 5 for rating in predictions.values())
    assert predictions[114] == predictions[115]


def test_cold_start_model_handles_high_cardinality_genres(spark, many_genres_data):
    predictions = dict(learning.unrated_movie_model(spark, many_genres_data).collect())
    assert len(predictions) == 1_500
    assert all(
        rating > 3.3 if movie_id % 2 else rating < 2.7
        for movie_id, rating in predictions.items()
    )
