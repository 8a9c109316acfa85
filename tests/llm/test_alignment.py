"""Test token alignment against a byte-level reference built on the tokenizer libraries."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.tables import read_corpus_table
from halfstar.llm.tasks import BATCH_BYTES, ARROW_BATCH_BYTES_CONF
from halfstar.llm.tokens import alignment, diagonals
from halfstar.llm.tokens.alignment import align_documents, explode_aligned_groups
from halfstar.llm.tokens.diagonals import BOTH_END, align_end_offsets, linked_tokens
from halfstar.llm.tokens.link_counts import count_linked_ids, score_alignments
from halfstar.llm.tokens.pieces import DEFAULT_PIECE_MODEL, piece_encoder
from halfstar.llm.tokens.queries import aligned_tokens
from halfstar.llm.tokens.vocabulary import BYTE_CHARACTERS
from halfstar.sources.scratch import open_parquet, write_scratch_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids, prose

EDGE_CASE_FRAGMENTS = [
    *"aeT1é漢😀.-= \n\r\t\x00▁",
    "  ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<unk>",
    "====",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), min_size=1
)


@pytest.fixture(scope="module")
def pieces(tokenizer_dir):
    return SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, DEFAULT_PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def plain_alignment(tokenizer_definition, pieces):
    """Return a reference aligner that derives groups and links of token ids from byte spans."""
    tokenizer = Tokenizer.from_str(tokenizer_definition)
    tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece):
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def align(text):
        encoded = tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ids = encoded.ids
        b_ids = pieces.encode(text or "")
        a_bytes = [bytes(map(BYTE_CHARACTERS.index, token)) for token in encoded.tokens]
        b_bytes = [piece_to_bytes(pieces.id_to_piece(piece_id)) for piece_id in b_ids]
        if (
            not text
            or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()
        ):
            return [], []
        a_ends, b_ends = (
            list(accumulate(map(len, tokens))) for tokens in (a_bytes, b_bytes)
        )
        shared_ends = sorted(set(a_ends) & set(b_ends))
        groups = [([], []) for _ in shared_ends]
        for side, (ids, ends) in enumerate([(a_ids, a_ends), (b_ids, b_ends)]):
            for token_id, group in zip(
                ids, np.searchsorted(shared_ends, ends), strict=True
            ):
                groups[group][side].append(token_id)
        return groups, [
            (a_ids[i], b_ids[j]) for i, j in find_overlapping_tokens(a_ends, b_ends)
        ]

    return align


def find_overlapping_tokens(a_ends, b_ends):
    byte_to_token = (
        np.repeat(range(len(ends)), np.diff([0, *ends])).tolist()
        for ends in (a_ends, b_ends)
    )
    return sorted(set(zip(*byte_to_token, strict=True)))


def expected_scores(texts, align):
    aligned = {doc_id: align(text) for doc_id, text in texts.items()}
    counts = Counter(pair for _, links in aligned.values() for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    rows = []
    for doc_id, (groups, links) in sorted(aligned.items()):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        digest = hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
        total = sum(map(counts.get, links))
        rows.append(
            (doc_id, *token_counts, len(groups), len(links), n_best, total, digest)
        )
    return rows, counts


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "ab"]), st.integers(1, 70)), max_size=30
    )
)
def test_links_overlapping_tokens_for_arbitrary_end_offsets(runs):
    sides = [side for side, length in runs for _ in range(length)] + ["ab"]
    a_ends, b_ends = (
        np.flatnonzero([name in side for side in sides]) + 1 for name in "ab"
    )
    actual = zip(*linked_tokens(align_end_offsets(a_ends, b_ends)), strict=True)
    assert list(actual) == find_overlapping_tokens(a_ends, b_ends)


def test_does_not_skip_groups_whose_index_shifts_cancel_out():
    a_ends = np.delete(np.arange(1, 60), 40)
    b_ends = np.delete(np.arange(1, 60), 43)
    actual = zip(*linked_tokens(align_end_offsets(a_ends, b_ends)), strict=True)
    assert list(actual) == find_overlapping_tokens(a_ends, b_ends)


def test_probe_window_doubles_over_long_matching_run(monkeypatch):
    probe_sizes = []

    class SpyArray(np.ndarray):
        def take(self, window, mode):
            probe_sizes.append(len(window))
            return np.asarray(self).take(window, mode=mode)

    monkeypatch.setattr(diagonals, "TOKENS_PER_LANE", 10**6)
    ends = np.arange(1, 2**16)
    assert align_end_offsets(ends.view(SpyArray), ends).tolist() == [BOTH_END] * len(
        ends
    )
    assert probe_sizes == [2**n for n in range(16)]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS.map("".join), min_size=1, max_size=5))
def test_per_word_encoding_matches_sentencepiece(pieces, texts):
    encoder = piece_encoder(pieces.serialized_model_proto())
    ids, offsets = encoder.encode(pa.array([f" {text}" for text in texts]))
    assert [
        ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == pieces.encode(texts)


def test_edge_case_scores_match_reference_at_any_broadcast_limit(
    spark, plain_alignment
):
    extra_cases = [
        "mark ▁ inside",
        " ",
        "<s> <0x41> </s>",
        "ab" * 4000,
        "=" * 999,
        prose(0, 30_000),
    ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *extra_cases, *map(prose, range(20))]
    )
    alignments = write_scratch_table(align_documents(documents(spark, texts)))
    counts = write_scratch_table(count_linked_ids(alignments))
    expected, _ = expected_scores(texts, plain_alignment)
    for max_pairs in (0, 100, 10**6):
        assert (
            sorted(score_alignments(alignments, counts, max_pairs).collect())
            == expected
        )
    assert sum(row[1:] == (0, 0, 0, 0, 0, 0, "") for row in expected) == 5


def test_explode_returns_one_row_per_aligned_group(spark, plain_alignment):
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, prose(1)])
    actual = explode_aligned_groups(align_documents(documents(spark, texts))).collect()
    assert sorted(actual) == [
        (doc_id, group_index, *group)
        for doc_id, text in texts.items()
        for group_index, group in enumerate(plain_alignment(text)[0])
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a b"), (1, "a b"), (None, "a")]]
)
def test_job_deduplicates_documents_and_handles_input_without_tokens(
    spark, plain_alignment, tmp_path, rows
):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected, _ = expected_scores(dict(rows[:1]), plain_alignment)
    assert aligned_tokens(spark, str(tmp_path)).collect() == expected


def test_job_matches_reference_alignment(spark, sample_data, plain_alignment, store):
    texts = dict(
        read_corpus_table(spark, sample_data, "documents")["doc_id", "text"].collect()
    )
    expected, counts = expected_scores(texts, plain_alignment)
    assert (
        sorted(aligned_tokens(spark, sample_data, store.folder).collect()) == expected
    )
    assert {
        row[:2]: row.n_documents for row in store.read("linked_ids").collect()
    } == counts


def test_worker_word_caches_are_empty_after_alignment(tokenizer_definition, pieces):
    models = tokenizer_definition, pieces.serialized_model_proto()
    batch = pa.record_batch({"doc_id": [1], "text": [f" {prose(0)}"]})
    (columns,) = alignment._align_batches(*models, iter([batch]))
    assert columns["n_links"][0] > 0
    assert [side.encoder._known for side in alignment._load_tokenizers(*models)] == [
        {},
        {},
    ]


def test_job_limits_arrow_batch_size(spark, store, tmp_path, monkeypatch):
    # Build the texts from MD5 digests, which produce many tokens and compress poorly.
    words_sql = "transform(sequence(1, 30), n -> md5(concat(id, '-', n)))"
    docs_df = spark.range(6000, numPartitions=1)
    docs_df = docs_df.selectExpr(
        "id AS doc_id", f"array_join({words_sql}, ' ') AS text"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    map_in_arrow = type(docs_df).mapInArrow
    original_conf = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    n_batches = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def count_batch(batch):
        n_batches.add(1)
        n_oversized.add(batch.nbytes > 2 * BATCH_BYTES)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(count_batch, batches)), schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    assert len(aligned_tokens(spark, str(tmp_path), store.folder).collect()) == 6000
    assert n_batches.value > 0 and n_oversized.value == 0
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == original_conf
    (uri,) = store.read("alignments").inputFiles()
    with open_parquet(uri) as file:
        assert file.num_row_groups > 1
