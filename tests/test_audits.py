"""Test the audit jobs against hand-computed results on a small synthetic dataset."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfstar.analysis import preparation
from halfstar.plans.features import age_audit, prepare_features, rating_quality_audit
from halfstar.plans.loading import repeated_movie_lines
from tests.datasets import seconds, write_tables

TABLES = {
    "movies": [(1, "Early (2010)", "A|B"), (2, "No Year", None)],
    "ratings": [
        (1, 1, 4.0, seconds(2009)),
        (1, 1, 4.0, seconds(2009)),
        (1, 1, 5.5, seconds(2010)),
        (2, 1, None, seconds(2012)),
        (2, 2, 3.0, seconds(2012)),
        (2, 9, 0.0, None),
    ],
    "test_ratings": [(1, 1, 2.0, seconds(2010) - 1)],
    "movie_lines": list(
        enumerate(["1::T::A", "1::T::A", " 01::T::B", "2::U::A", "x::V", "x::V"])
    ),
    "rating_lines": list(
        enumerate(["7::1::3::0", "8::1::3::0", "8::2::3::0", "8::1::3"])
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("audited"), TABLES)


def test_counts_ages_before_and_after_clamping_to_zero(spark, data_dir):
    assert sorted(age_audit(spark, data_dir).collect()) == [
        ("test", 1, 0, 1, 0, 1),
        ("train", 6, 2, 2, 0, 3),
        ("validation", 0, 0, 0, 0, 0),
    ]


def test_counts_invalid_and_duplicate_ratings(spark, data_dir):
    assert sorted(rating_quality_audit(spark, data_dir).collect()) == [
        ("test", 1, 0, 0, 0, 0, 0, 0),
        ("train", 6, 1, 2, 1, 1, 1, 2),
        ("validation", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_reports_join_fanout_from_duplicate_movie_lines(spark, data_dir):
    assert repeated_movie_lines(spark, data_dir).collect() == [(1, 3, 2, 2, 4)]


def test_split_with_negative_age_is_not_published(spark, data_dir, store, monkeypatch):
    monkeypatch.setattr(preparation, "floor_at_zero", F.col)
    with pytest.raises(PySparkException, match="movie_age < 0"):
        prepare_features(spark, data_dir, store.folder)
    assert not store.has("train") and not store.has("test")
