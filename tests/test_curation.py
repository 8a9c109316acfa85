"""Test the curation jobs on synthetic data against hand-computed or brute-force results."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from halfstar.functions.literals import local_table
from halfstar.operators import peeling
from halfstar.operators.bursts import LOOKAHEADS_PER_CHUNK, compute_session_stats
from halfstar.operators.peeling import compute_bipartite_core
from halfstar.plans.curation import (
    dense_rating_core,
    merge_duplicate_movies,
    rater_behaviour_audit,
    split_leakage_audit,
)
from tests import brute_force
from tests.checks import assert_same_rows
from tests.datasets import LARGE_ID, write_tables

EDGE_SCHEMA = "user_id bigint, movie_id bigint"


def reference_k_core(edges, min_movies, min_users):
    while True:
        user_degrees, movie_degrees = (
            Counter(edge[side] for edge in edges) for side in (0, 1)
        )
        remaining_edges = {
            (u, m)
            for u, m in edges
            if user_degrees[u] >= min_movies and movie_degrees[m] >= min_users
        }
        if remaining_edges == edges:
            return remaining_edges
        edges = remaining_edges


def test_merges_duplicate_movies_idempotently(spark, as_if_large, tmp_path, store):
    unique_movies = [
        (1, "Café", "B|A|"),
        (2, "Café", ""),
        (3, None, "A"),
        (4, None, None),
    ]
    unique_movies += [(5, "Café\t(1925)", "A"), (6, "Café (1926)", "A")]
    duplicate_movies = [
        (10, " CAFÉ  (1925) ", "ｚ|Drama"),
        (11, "Cafe\N{COMBINING ACUTE ACCENT} (1925)", "🎞||drama|Drama"),
        (LARGE_ID, "café (1925)", None),
        (20, "Blank (2000)", "|"),
        (21, "blank (2000)", None),
    ]
    merged_movies = [
        (10, " CAFÉ  (1925) ", "Drama|drama|ｚ|🎞"),
        (20, "Blank (2000)", None),
    ]
    ratings = [(7, 11, None, 5), (7, 11, None, 5), (7, 2, 9.0, None), (8, 99, 3.0, 6)]
    data_dir = write_tables(
        tmp_path / "first",
        {"movies": unique_movies + duplicate_movies, "ratings": ratings},
    )

    expected = [(7, 10, 11, None, 5, *merged_movies[0][1:])] * 2
    expected += [(7, 2, 2, 9.0, None, "Café", ""), (8, 99, 99, 3.0, 6, None, None)]
    assert_same_rows(
        merge_duplicate_movies(spark, data_dir, store.folder).collect(), expected
    )
    assert_same_rows(store.read("movies").collect(), unique_movies + merged_movies)
    assert_same_rows(store.read("ratings").collect(), [row[:5] for row in expected])
    remapped_ids = {11: 10, LARGE_ID: 10, 21: 20}
    canonical_ids = {
        movie_id: remapped_ids.get(movie_id, movie_id)
        for movie_id, *_ in unique_movies + duplicate_movies
    }
    assert dict(store.read("surviving_ids").collect()) == canonical_ids

    rerun_dir = write_tables(
        tmp_path / "again", {"movies": unique_movies + merged_movies}
    )
    merge_duplicate_movies(spark, rerun_dir, store.folder)
    assert_same_rows(store.read("movies", 2).collect(), unique_movies + merged_movies)


def test_k_core_keeps_latest_valid_ratings_with_contiguous_indexes(
    spark, tmp_path, store
):
    latest = [
        (5, 9, 2.0, 7),
        (5, LARGE_ID, 4.0, 3),
        (8, 9, 1.0, 0),
        (8, LARGE_ID, 3.0, None),
    ]
    superseded = [
        (5, 9, 5.0, 6),
        (5, 9, 6.0, 8),
        (5, LARGE_ID, 3.5, 3),
        (8, 9, 5.0, None),
    ]
    # User 1 rated only one distinct movie. Pruning that user cascades to movie 2, then user 3.
    pruned = [(1, 2, 3.0, 1), (1, 2, 3.0, 2), (3, 2, 3.0, 1), (3, 9, 3.0, 1)]
    data_dir = write_tables(tmp_path, {"ratings": superseded + pruned + latest * 2})
    assert sorted(dense_rating_core(spark, data_dir, store.folder, 2, 2).collect()) == [
        (5, 9, 0, 0, 2.0, 7),
        (5, LARGE_ID, 0, 1, 4.0, 3),
        (8, 9, 1, 0, 1.0, 0),
        (8, LARGE_ID, 1, 1, 3.0, None),
    ]
    assert sorted(store.read("users").collect()) == [(0, 5), (1, 8)]
    assert sorted(store.read("movies").collect()) == [(0, 9), (1, LARGE_ID)]


def test_distributed_peeling_matches_reference_k_core(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(peeling, "EDGES_PER_TASK", 200)
    rng = random.Random(0)
    edges = {
        (int(300 * rng.random() ** 2), int(400 * rng.random() ** 3))
        for _ in range(1500)
    }
    edges |= {(0, movie) for movie in range(600)}
    core_df = compute_bipartite_core(
        local_table(spark, edges, EDGE_SCHEMA), {"user_id": 3, "movie_id": 4}
    )
    assert set(core_df.collect()) == reference_k_core(edges, 3, 4) != set()


def test_peeling_long_chain_converges_in_few_passes(spark, caplog):
    core_edges = {(user, movie) for user in (0, 1) for movie in (0, 1)}
    chain_edges = {(n, n - step) for n in range(2, 3000) for step in (0, 1)}
    with caplog.at_level("INFO", peeling.__name__):
        edges_df = local_table(spark, core_edges | chain_edges, EDGE_SCHEMA)
        assert (
            set(
                compute_bipartite_core(
                    edges_df, {"user_id": 2, "movie_id": 2}
                ).collect()
            )
            == core_edges
        )
    assert len(caplog.records) == 2


def test_leaked_rows_are_quarantined_and_scored_separately(
    spark, as_if_large, tmp_path, store
):
    train_ratings = [(1, 1, 4.0, None), (1, 2, 2.0, 5), (2, 1, 5.0, 5), (2, 2, 9.0, 5)]
    held_out = {
        ("test", "copy"): [(1, 1, 4.0, None)] * 2,
        ("test", "pair"): [(1, 1, 4.0, 6), (1, 2, 3.0, 5)],
        ("test", "none"): [(2, 2, 3.0, 5), (3, 1, 1.0, 5)],
        ("validation", "copy"): [(1, 2, 3.0, 5), (2, 1, 5.0, 5)],
        ("validation", "pair"): [(2, 2, 3.0, None)],
        ("validation", "none"): [(4, 1, 1.0, 5)] * 2,
    }
    tables = {"ratings": train_ratings, "movies": [(1, "No Year", "A|B")]}
    tables |= {"test_ratings": [(4, 1, None, 5)], "validation_ratings": []}
    for (split, _), rows in held_out.items():
        tables[f"{split}_ratings"] += rows
    data_dir = write_tables(tmp_path / "all", tables)

    expected = []
    train = brute_force.read_expanded_ratings(data_dir, "ratings")
    for key, rows in held_out.items():
        group_dir = write_tables(
            tmp_path.joinpath(*key), tables | {"test_ratings": rows}
        )
        test = brute_force.read_expanded_ratings(group_dir, "test_ratings")
        expected.append((*key, len(rows), *brute_force.score(train, test, [13.5] * 4)))
    assert_same_rows(
        split_leakage_audit(spark, data_dir, store.folder).collect(), expected
    )
    leaked_rows = [
        (*row, *key)
        for key, rows in held_out.items()
        for row in rows
        if key[1] != "none"
    ]
    assert_same_rows(store.read("leaked").collect(), leaked_rows)
    for split in ("test", "validation"):
        assert_same_rows(store.read(split).collect(), held_out[split, "none"])


def test_rater_behaviour_audit_matches_hand_computed_results(spark, tmp_path):
    first_user_ratings = [(1, 1, 1.0, 0), (1, 1, 3.0, 0), (1, 2, 5.0, 1800)]
    first_user_ratings += [(1, 3, 5.0, 3600), (1, 3, 5.0, 5401)]
    other_ratings = [(2, 1, 4.0, None), (3, 4, 2.0, 9), (3, 1, 7.0, 9), (4, 2, None, 9)]
    result_df = rater_behaviour_audit(
        spark, write_tables(tmp_path, {"ratings": first_user_ratings + other_ratings})
    )
    expected = [
        (1, 5, 2, 2, 3, 2, math.sqrt(5)),
        (2, 1, 0, 0, 0, 1, 2.0),
        (3, 1, 0, 1, 1, 0, None),
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(("gap", "span"), [(3, 6), (6, 2)])
def test_session_and_peak_counts_across_chunk_boundaries(spark, gap, span):
    rng = random.Random(gap)
    boundary = LOOKAHEADS_PER_CHUNK * 6
    times_by_key = {
        key: sorted(
            boundary * rng.randint(-1, 1) + rng.randint(-9, 9) for _ in range(12)
        )
        for key in range(300)
    }
    rows = [(key, time) for key, times in times_by_key.items() for time in times]
    result_df = compute_session_stats(
        local_table(spark, rows, "k int, t bigint"), "k", "t", gap, span
    )
    assert sorted(result_df.collect()) == [
        (
            key,
            1 + sum(later - earlier > gap for earlier, later in pairwise(times)),
            max(sum(start <= time < start + span for time in times) for start in times),
        )
        for key, times in times_by_key.items()
    ]
