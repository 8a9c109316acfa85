"""Test that a document's token ids do not depend on adjacent documents in the batch."""

from itertools import combinations_with_replacement

import numpy as np
import pytest

from halfstar.llm.tokens.bpe import encode_documents
from halfstar.llm.tokens.packing import chunk_documents
from halfstar.llm.tokens.token_store import read_token_store, write_token_store
from halfstar.llm.tokens.vocabulary import TOKEN_ID_DTYPE
from tests.llm.corpora import documents, assign_doc_ids

SPECIAL_TOKEN = "<|endoftext|>"


def split_special_token():
    """Yield consecutive texts covering every two-way and three-way split of the special token."""
    for offset in range(len(SPECIAL_TOKEN) + 1):
        yield from (f"x {SPECIAL_TOKEN[:offset]}", f"{SPECIAL_TOKEN[offset:]} y")
    for start, stop in combinations_with_replacement(range(len(SPECIAL_TOKEN) + 1), 2):
        yield from (
            SPECIAL_TOKEN[:start],
            SPECIAL_TOKEN[start:stop],
            f"{SPECIAL_TOKEN[stop:]}{SPECIAL_TOKEN}",
        )


TEXTS = assign_doc_ids(split_special_token())


@pytest.fixture
def table(spark):
    return documents(spark, TEXTS, n_partitions=1)


def get_token_ids_by_doc(rows):
    return {row.doc_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in rows}


def test_trie_encoder_respects_document_boundaries(table, library_ids):
    actual = get_token_ids_by_doc(encode_documents(table).collect())
    assert actual == {doc_id: library_ids(text) for doc_id, text in TEXTS.items()}


def test_chunking_respects_document_boundaries(table, library_ids):
    actual = get_token_ids_by_doc(chunk_documents(table, end_id=2).collect())
    assert actual == {doc_id: [*library_ids(text), 2] for doc_id, text in TEXTS.items()}


def test_token_store_respects_document_boundaries(spark, table, library_ids, output):
    write_token_store(table, output, 0)
    rows = sorted(read_token_store(spark, output).collect())
    expected = {doc_id: [*library_ids(text), 0] for doc_id, text in TEXTS.items()}
    assert get_token_ids_by_doc(rows) == expected
    start_offsets = np.cumsum([0, *map(len, expected.values())])[:-1]
    assert [row.start for row in rows] == start_offsets.tolist()
