"""Test that the BPE encoders match the tokenizers library and that decoding restores the text."""

import hashlib
import json
import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.functions.literals import local_table
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.tokens import encoder
from halfstar.llm.tokens.bpe import decode_documents, encode_documents
from halfstar.llm.tokens.encoder import Encoder, library_encoder
from halfstar.llm.tokens.queries import bpe_round_trip
from halfstar.llm.tokens.trie import TrieBpe
from halfstar.llm.tokens.vocabulary import BYTE_CHARACTERS, TOKEN_ID_DTYPE, Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids, prose

EDGE_CASE_FRAGMENTS = [
    *"'stdSa1é٣!.-=漢😀 \n\t\r\x00\x1c\x85\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}",
    *(
        "re",
        "ve",
        "ll",
        "'s",
        "  ",
        "aa",
        "00",
        "the",
        "ing",
        "<|",
        "|>",
        "<|endoftext|>",
    ),
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def trie_encoder(definition):
    vocabulary = Vocabulary.parse(definition)
    return Encoder(TrieBpe(vocabulary).encode_words, vocabulary.special_ids)


def encode(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module", params=[trie_encoder, library_encoder])
def text_encoder(request, tokenizer_definition):
    return request.param(tokenizer_definition)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, max_size=6))
def test_token_ids_match_library_for_arbitrary_texts(text_encoder, library_ids, texts):
    assert encode(text_encoder, texts) == list(map(library_ids, texts))


def test_encodes_repeated_characters_and_very_long_words(text_encoder, library_ids):
    texts = [character * n for character in "a0-. \n" for n in range(140)] + [
        "ab" * 50_000
    ]
    assert encode(text_encoder, texts) == list(map(library_ids, texts))


def test_full_cache_does_not_change_token_ids(text_encoder, library_ids, monkeypatch):
    monkeypatch.setattr(encoder, "CACHE_BYTES", 2000)
    for text in (*map(prose, range(3)), *EDGE_CASE_TEXTS, prose(0)):
        assert encode(text_encoder, [text]) == [library_ids(text)]


@pytest.mark.parametrize("seed", range(5))
def test_random_merges_with_unreachable_tokens_match_library(
    tokenizer_definition, seed
):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 60:
        left, right = rng.choices(tokens, k=2)
        if len(left + right) <= 6 and left + right not in tokens:
            merges.append([left, right])
            tokens.append(left + right)
    config = json.loads(tokenizer_definition) | {"added_tokens": []}
    vocab = {
        token: token_id
        for token_id, token in enumerate([*BYTE_CHARACTERS, *tokens[3:]])
    }
    config["model"] |= {"vocab": vocab, "merges": merges}
    words = ["".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(2000)]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(json.dumps(config)).encode_batch(words)
    ]
    assert encode(trie_encoder(json.dumps(config)), words) == expected


def test_shared_prefix_is_processed_once(tokenizer_definition, monkeypatch):
    trie = TrieBpe(Vocabulary.parse(tokenizer_definition))
    descend = TrieBpe._descend
    n_states = []

    def count_states(self, node, last_tokens, open_starts):
        n_states.append(node.depth + 1 - len(last_tokens))
        descend(self, node, last_tokens, open_starts)

    monkeypatch.setattr(TrieBpe, "_descend", count_states)
    words = [b"nations", b"nation", b"national", b"native", b"on"]
    assert sorted(word for word, _ in trie.encode_words(words)) == sorted(words)
    assert sum(n_states) == len(
        {word[: i + 1] for word in words for i in range(len(word))}
    )


def test_documents_round_trip(spark, library_ids):
    rows = [
        *assign_doc_ids([*EDGE_CASE_TEXTS, prose(1, 400_000)]).items(),
        (None, "no id"),
        (0, "id twice"),
    ]
    encoded = encode_documents(documents(spark, rows))
    actual = [
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in encoded.collect()
    ]
    assert actual == [(doc_id, library_ids(text)) for doc_id, text in rows]
    assert decode_documents(encoded).collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_decoding_matches_library_for_arbitrary_ids(spark, tokenizer):
    rng = np.random.default_rng(0)
    sequences = [
        rng.integers(0, id_limit, 40).astype(TOKEN_ID_DTYPE)
        for id_limit in (256, 256, 2000, 60_000)
    ]
    rows = [*enumerate(ids.tobytes() for ids in sequences), (9, None)]
    decoded = decode_documents(
        local_table(spark, rows, "doc_id bigint, ids binary")
    ).collect()
    expected = [
        tokenizer.decode(ids.tolist(), skip_special_tokens=False) for ids in sequences
    ]
    assert [row.text for row in decoded] == [*expected, ""]


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, {1: "text"}), path)


def test_job_digests_match_library(spark, sample_data, library_ids):
    expected = []
    for row in read_corpus_table(spark, sample_data, "documents").collect():
        ids = np.array(library_ids(row.text), TOKEN_ID_DTYPE)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(bpe_round_trip(spark, sample_data).collect()) == sorted(expected)
