"""Test lossless round trips and random access for Re-Pair grammars and the token store."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.tables import read_corpus_table
from halfstar.llm.tokens.grammar import MAX_SHARD_TOKENS, Grammar, compress
from halfstar.llm.tokens.grammar_file import GrammarFile
from halfstar.llm.tokens.queries import stored_tokens
from halfstar.llm.tokens.token_store import read_token_store, write_token_store
from halfstar.llm.tokens.vocabulary import TOKEN_ID_DTYPE
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids, prose


def expected_stored_rows(texts, tokenize, end_id):
    tokens_by_doc = {
        doc_id: np.array([*tokenize(texts[doc_id]), end_id], TOKEN_ID_DTYPE)
        for doc_id in sorted(texts)
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    return [
        (doc_id, next(offsets), len(tokens), tokens.tobytes())
        for doc_id, tokens in tokens_by_doc.items()
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=200),
    st.integers(2, 5),
    st.data(),
)
def test_any_grammar_range_expands_to_original_tokens(token_ids, min_count, data):
    grammar = Grammar.from_bytes(
        compress(np.array(token_ids, TOKEN_ID_DTYPE), min_count, 0).to_bytes()
    )
    assert (
        max(Counter(pairwise(grammar.sequence.tolist())).values(), default=0)
        < min_count
    )
    start, stop = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert grammar.expand(start, stop).tolist() == token_ids[start:stop]
    assert grammar.expand(0, len(token_ids)).tolist() == token_ids


def test_replaces_more_frequent_overlapping_pair_first():
    grammar = compress(
        np.array([0, 1, 2, 0, 1, 2, 3, 1, 2], TOKEN_ID_DTYPE), min_count=2, min_gain=0
    )
    assert grammar.rules.tolist() == [[1, 2], [0, 4]]
    assert grammar.expansion_lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [5, 5, 3, 4]


@pytest.mark.parametrize(
    ("period", "most_bytes"), [(1, 300), (1000, 20_000), (200_000, 3_500_000)]
)
def test_compresses_full_shard_of_repeating_tokens(period, most_bytes):
    token_ids = np.resize(
        np.random.default_rng(0).permutation(period), MAX_SHARD_TOKENS
    ).astype(TOKEN_ID_DTYPE)
    compressed = compress(token_ids).to_bytes()
    assert len(compressed) < most_bytes
    assert np.array_equal(
        Grammar.from_bytes(compressed).expand(0, len(token_ids)), token_ids
    )


def test_store_round_trips_across_multiple_files_and_shards(
    spark, as_if_large, library_ids, tmp_path
):
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, prose(0, 30_000), *map(prose, range(40))])
    store_dir = str(tmp_path / "a store")
    write_token_store(
        documents(spark, list(texts.items())[::-1]), store_dir, 7, shard_tokens=1000
    )
    assert len(list(Path(store_dir).glob("*.repair"))) > 1
    # Simulate a partial file left by a task attempt on a lost executor.
    Path(store_dir, "part-00000-lost.repair").write_bytes(b"cut short")

    expected = expected_stored_rows(texts, library_ids, end_id=7)
    assert sorted(read_token_store(spark, store_dir).collect()) == expected
    expected_subset = [expected[i] for i in (0, 13, 30)]
    requested_ids = [*(row[0] for row in expected_subset), 12345]
    assert (
        sorted(read_token_store(spark, store_dir, requested_ids).collect())
        == expected_subset
    )


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="complete"):
        GrammarFile(pa.BufferReader(bytes(100)))


def test_job_reports_offsets_and_checksums(spark, sample_data, library_ids):
    texts = dict(
        read_corpus_table(spark, sample_data, "documents")["doc_id", "text"].collect()
    )
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_stored_rows(texts, library_ids, 0)
    ]
    assert sorted(stored_tokens(spark, sample_data).collect()) == expected
