"""Test text line parsing and derived features. All lines and titles are synthetic."""

from halfstar.analysis.preparation import with_movie_age, with_movie_features
from halfstar.plans.loading import load_ratings_file
from halfstar.plans.loading_sql import REJECTED_RATING_LINES
from halfstar.sources.text import parse_movies, parse_ratings, get_rejected_lines
from tests.checks import assert_same_rows, query_rows
from tests.datasets import seconds


def make_lines_df(spark, lines):
    return spark.createDataFrame([[line] for line in lines], "line string")


def test_malformed_ratings_and_timestamps_become_null(spark):
    cases = {
        "1::2::4.5::946684799": (1, 2, 4.5, 946684799),
        " 01 :: 2 :: -1 :: 0 ": (1, 2, -1.0, 0),
        "1::2::NA::2019-03-07": (1, 2, None, None),
        "1::2::3,5::12345678901": (1, 2, None, None),
        "1::2:::3::": (1, 2, None, None),
    }
    assert_same_rows(
        parse_ratings(make_lines_df(spark, cases)).collect(), cases.values()
    )


def test_rejected_line_reports_first_failed_check(spark):
    cases = {
        "": "field_count",
        "x::y::3": "field_count",
        "1::2::3::4::": "field_count",
        "x::y::3::4": "user_id",
        "1234567890123456789::2::3::4": "user_id",
        '1::"2"::3::4': "movie_id",
        "1:::2::3::4": "movie_id",
    }
    lines_df = make_lines_df(spark, cases)
    assert dict(get_rejected_lines(lines_df).collect()) == cases
    assert parse_ratings(lines_df).isEmpty()


def test_movie_lines_always_parse_to_three_fields(spark):
    cases = {
        '4::"Untitled", The::(unsorted)': (4, '"Untitled", The', "(unsorted)"),
        "5::Ledger:: Reel Two (2021)::Drama": (5, "Ledger", " Reel Two (2021)::Drama"),
        " 6 ": (6, "", ""),
        "x:::A": (None, ":A", ""),
    }
    assert_same_rows(
        parse_movies(make_lines_df(spark, cases)).collect(), cases.values()
    )


def test_every_line_is_loaded_or_quarantined(spark, awkward_data, store):
    loaded_df = load_ratings_file(spark, awkward_data, store.folder)
    quarantine_df = store.read("quarantine")
    assert loaded_df.count() + quarantine_df.count() == len(
        query_rows(awkward_data, "FROM rating_lines")
    )
    rejected_counts = quarantine_df.groupBy("line", "reason").count().collect()
    assert_same_rows(rejected_counts, query_rows(awkward_data, REJECTED_RATING_LINES))


def test_derives_review_year_release_year_and_movie_age(spark):
    cases = {
        ("Quiet Harbour (1995)", seconds(2000) - 1): (1999, 1995, 4),
        ("2001 Nights (1968)", seconds(2000)): (2000, 1968, 32),
        ("Twice Told (1950) (1999)", seconds(2000)): (2000, 1950, 50),
        ("Early Bird (2001)", seconds(2000)): (2000, 2001, 0),
        ("Untitled", seconds(2000)): (2000, None, None),
        ("Undated (1990)", None): (None, 1990, None),
    }
    df = spark.createDataFrame(list(cases), "title string, rated_at bigint")
    enriched_df = with_movie_age(
        with_movie_features(df.selectExpr("*", "'Drama' AS genres"))
    )
    features_df = enriched_df.select("review_year", "release_year", "movie_age")
    assert_same_rows(features_df.collect(), cases.values())
