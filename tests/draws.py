"""Helpers for validating stratified samples and holdout splits."""

import math
from collections import Counter

import numpy as np

from halfstar.plans.inputs_sql import IS_VALID_RATING

USABLE_RATINGS = f"FROM ratings WHERE {IS_VALID_RATING}"
TITLED_RATINGS = (
    f"FROM ratings LEFT JOIN movies USING (movie_id) WHERE {IS_VALID_RATING}"
)


def assign_strata(ratings):
    inner_bin_edges = np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))[1:-1]
    return (np.searchsorted(inner_bin_edges, ratings) + 1).tolist()


def assert_stratified_sample(denominator, ratings, sample_mask):
    strata = assign_strata(ratings)
    expected_counts = {
        stratum: math.ceil(n / denominator) for stratum, n in Counter(strata).items()
    }
    assert Counter(np.compress(sample_mask, strata).tolist()) == expected_counts


def make_warm_start_filter(train_rows):
    user_ids = {row.user_id for row in train_rows}
    movie_ids = {row.movie_id for row in train_rows}
    return lambda row: row.user_id in user_ids and row.movie_id in movie_ids
