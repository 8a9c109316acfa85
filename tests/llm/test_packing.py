"""Packing preserves every token, respects capacity and uses a near-minimal number of sequences."""

import math
import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from halfstar.llm.tables import read_corpus_table
from halfstar.llm.tokens.packing import (
    build_sequences,
    chunk_documents,
    assemble_sequences,
    assign_chunk_positions,
    split_sequences,
)
from halfstar.llm.tokens.patterns import (
    best_fit_decreasing,
    fit_repeats,
    full_patterns,
    plan_patterns,
)
from halfstar.llm.tokens.queries import packed_pieces
from halfstar.llm.tokens.vocabulary import TOKEN_ID_DTYPE
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids, prose

CAPACITY = 128
LENGTH_DISTRIBUTIONS = {
    "uniform": lambda rng: rng.integers(1, CAPACITY + 1, 50_000),
    "thirds": lambda rng: rng.integers(33, 53, 50_000),
    "short": lambda rng: rng.integers(1, 20, 50_000),
    "long tail": lambda rng: rng.lognormal(3.5, 0.8, 50_000).astype(int) % CAPACITY + 1,
    "two peaks": lambda rng: rng.choice([41, 76], 50_000)
    + rng.integers(4, size=50_000),
    "few": lambda rng: rng.integers(1, CAPACITY + 1, 9),
}


def count_sequences(patterns):
    return sum(pattern.repeats for pattern in patterns)


def chunk_token_ids(ids, max_tokens):
    ends = range(len(ids), 0, -max_tokens)[::-1]
    return [
        (n, max(end - max_tokens, 0), ids[:end][-max_tokens:])
        for n, end in enumerate(ends)
    ]


def assert_contiguous(rows, max_tokens):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


def test_enumerates_all_full_patterns_of_up_to_three_chunks():
    triples = combinations_with_replacement(range(20), 3)
    expected = [list(triple[::-1]) for triple in triples if sum(triple) == 20]
    assert sorted(full_patterns(20).tolist()) == sorted(expected)


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_fit_repeats_finds_least_squares_optimum(shape):
    histogram = np.bincount(
        LENGTH_DISTRIBUTIONS[shape](np.random.default_rng(0)), minlength=CAPACITY + 1
    )
    patterns = full_patterns(CAPACITY)
    repeats = fit_repeats(patterns, histogram)
    design = np.eye(CAPACITY + 1)[patterns].sum(axis=1)
    neg_gradient = design @ (np.arange(CAPACITY + 1) * (histogram - repeats @ design))
    tolerance = 1e-5 * CAPACITY * histogram.max()
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= CAPACITY
    assert (
        neg_gradient.max() < tolerance
        and np.abs(neg_gradient[repeats > 0]).max() < tolerance
    )


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
@pytest.mark.parametrize("scale", [1, 10**7])
def test_plan_has_one_slot_per_chunk_and_packs_efficiently(shape, scale):
    lengths = LENGTH_DISTRIBUTIONS[shape](np.random.default_rng(1))
    histogram = np.bincount(lengths, minlength=CAPACITY + 1) * scale
    patterns = plan_patterns(histogram)
    slot_counts = np.zeros_like(histogram)
    for length_counts, repeats in patterns:
        assert repeats > 0 and sum(length_counts.elements()) <= CAPACITY
        np.add.at(slot_counts, list(length_counts.elements()), repeats)
    assert slot_counts.tolist() == histogram.tolist()
    assert count_sequences(patterns) <= 1.002 * count_sequences(
        best_fit_decreasing(histogram)
    )


def test_patterns_beat_best_fit_when_three_chunks_fill_a_sequence():
    lengths = LENGTH_DISTRIBUTIONS["thirds"](np.random.default_rng(2))
    histogram = np.bincount(lengths, minlength=CAPACITY + 1)
    lower_bound = lengths.sum() / CAPACITY
    assert count_sequences(plan_patterns(histogram)) < 1.01 * lower_bound
    assert count_sequences(best_fit_decreasing(histogram)) > 1.1 * lower_bound


def test_sequences_preserve_all_document_tokens(spark, as_if_large, library_ids):
    exact_fit_text = "a" + " a" * 62
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, exact_fit_text, *(prose(n, n) for n in (*range(60), 20_000))]
    )
    positions_df = assign_chunk_positions(
        chunk_documents(documents(spark, texts), 2, max_tokens=64), 64
    )
    rows = positions_df.collect()
    assert_contiguous(rows, 64)
    sequences = {
        row[0]: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(positions_df).collect()
    }
    actual = [
        (*r[:3], sequences[r.sequence_id][r.offset :][: r.length].tolist())
        for r in rows
    ]
    expected = [
        (n, *chunk)
        for n in texts
        for chunk in chunk_token_ids([*library_ids(texts[n]), 2], 64)
    ]
    assert sorted(actual) == expected


def test_build_and_split_sequences_round_trip(spark, as_if_large, library_ids):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, "a" + " a" * 62, *(prose(n, n) for n in (*range(60), 5000))]
    )
    sequences = build_sequences(
        chunk_documents(documents(spark, texts), 2, max_tokens=64), 64
    )
    rows = (
        split_sequences(sequences)
        .selectExpr("*", "length(ids) div 4 AS length")
        .collect()
    )
    actual = [
        (row.doc_id, row.piece, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in rows
    ]
    expected = [
        (n, *chunk)
        for n in texts
        for chunk in chunk_token_ids([*library_ids(texts[n]), 2], 64)
    ]
    assert sorted(actual) == [
        (doc_id, chunk_index, ids) for doc_id, chunk_index, _, ids in expected
    ]
    assert assert_contiguous(rows, 64) <= 1.02 * sum(row.length for row in rows) / 64
    assert sequences.filter("4 * n_tokens != length(ids)").isEmpty()


def test_long_sequences_are_planned_with_exact_lengths(spark):
    chunks_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "0 AS piece", "17 AS length"
    )
    sequence_lengths = (
        assign_chunk_positions(chunks_df, 8192)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert (
        len(sequence_lengths) == 416
        and max(n_tokens for _, n_tokens in sequence_lengths) <= 8192
    )


def test_patterns_beat_best_fit_with_too_many_lengths_for_a_single_fit():
    lengths = np.random.default_rng(3).integers(2100, 3360, 10**6)
    histogram = np.bincount(lengths, minlength=8193)
    lower_bound = lengths.sum() / 8192
    patterns = plan_patterns(histogram)
    assert (
        sum(
            sum(length_counts.elements()) * repeats
            for length_counts, repeats in patterns
        )
        == lengths.sum()
    )
    assert count_sequences(patterns) < 1.02 * lower_bound
    assert count_sequences(best_fit_decreasing(histogram)) > 1.1 * lower_bound


@pytest.mark.parametrize("seed", range(20))
def test_small_plans_are_within_one_sequence_of_optimal(seed):
    def find_min_sequences(lengths, bin_loads):
        if not lengths:
            return len(bin_loads)
        first, *rest = lengths
        candidates = (
            [*bin_loads[:n], load + first, *bin_loads[n + 1 :]]
            for n, load in enumerate(bin_loads)
        )
        feasible = [candidate for candidate in candidates if max(candidate) <= 20]
        return min(
            find_min_sequences(rest, candidate)
            for candidate in [*feasible, [*bin_loads, first]]
        )

    lengths = np.random.default_rng(seed).integers(3, 15, 9).tolist()
    assert (
        count_sequences(plan_patterns(np.bincount(lengths, minlength=21)))
        - find_min_sequences(lengths, [])
        <= 1
    )


@pytest.mark.parametrize("max_tokens", [1, 2, 5000])
def test_packs_with_small_and_large_max_tokens(spark, max_tokens):
    length_expr = f"id * id % {max_tokens} + 1 AS length"
    chunks_df = spark.range(3000).selectExpr(
        "id doc_id", "0 piece", length_expr, "'x' size", "7 AS offset"
    )
    rows = assign_chunk_positions(chunks_df, max_tokens).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (n, "x") for n in range(3000)
    ]
    assert (
        assert_contiguous(rows, max_tokens)
        < 1.03 * sum(row.length for row in rows) / max_tokens
    )


@pytest.mark.parametrize("length", ["0", "11", "int(NULL)"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        assign_chunk_positions(
            spark.range(1).selectExpr("id doc_id", "0 piece", f"{length} AS length"), 10
        )


def test_job_uses_near_minimal_sequence_count(spark, sample_data, library_ids):
    expected = [
        (
            row.doc_id,
            chunk_index,
            start,
            len(ids),
            zlib.crc32(np.array(ids, TOKEN_ID_DTYPE)),
        )
        for row in read_corpus_table(spark, sample_data, "documents").collect()
        for chunk_index, start, ids in chunk_token_ids(
            [*library_ids(row.text), 2], 1024
        )
    ]
    rows = packed_pieces(spark, sample_data).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert assert_contiguous(rows, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 1024
    )
