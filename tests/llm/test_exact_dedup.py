"""Test that deduplication via the cuckoo filter and digest index has no missed or false matches."""

import hashlib
import random

import pytest

from halfstar.llm.dedup import exact
from halfstar.llm.dedup.cuckoo import CuckooFilter
from halfstar.llm.dedup.exact import DigestIndex, find_exact_duplicates
from tests.llm.brute_force import lower
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids, prose

TEXTS = assign_doc_ids(
    [*EDGE_CASE_TEXTS, *(prose(n % 150, 8) for n in range(200)), *["A hot text"] * 100]
    + [prose(0, 100_000) + suffix for suffix in "aAb"]
)


def expected_groups(texts):
    normalized = {doc_id: lower(text) for doc_id, text in texts.items()}
    rows = []
    for doc_id, content in sorted(normalized.items()):
        matching_ids = [
            other_id for other_id in texts if normalized[other_id] == content
        ]
        digest = hashlib.sha256(content.encode()).hexdigest()
        rows.append(
            (
                doc_id,
                max(matching_ids),
                len(matching_ids),
                doc_id == max(matching_ids),
                digest,
            )
        )
    return rows


def test_cuckoo_filter_resizes_and_removes_keys_with_few_false_positives():
    rng, cuckoo, keys, load_factors = random.Random(0), CuckooFilter(), [], []
    for _ in range(30_000):
        keys.append(rng.getrandbits(64) - 2**63)
        if not cuckoo.add(keys[-1]):
            load_factors.append(len(keys) / (len(cuckoo.to_bytes()) / 2))
            cuckoo = cuckoo.resized(keys)
    assert load_factors[-1] > 0.9 and all(key in cuckoo for key in keys)
    assert sum(rng.getrandbits(63) in cuckoo for _ in range(50_000)) < 25

    for key in keys[::2]:
        cuckoo.remove(key)
    restored = CuckooFilter(cuckoo.to_bytes())
    assert all(key in restored for key in keys[1::2])
    assert sum(key in restored for key in keys[::2]) < 10


@pytest.mark.parametrize("key", [exact.KEY_SQL, "xxhash64(left(text_sha256, 1))"])
def test_groups_are_exact_even_if_keys_collide(spark, as_if_large, monkeypatch, key):
    monkeypatch.setattr(exact, "KEY_SQL", key)
    assert sorted(
        find_exact_duplicates(documents(spark, TEXTS)).collect()
    ) == expected_groups(TEXTS)


def test_saved_index_supports_inserts_and_deletes(spark, store):
    initial_texts = {1: "alpha", 2: "ALPHA", 3: "beta", 4: "gamma", 5: None}
    DigestIndex.empty(spark).insert(documents(spark, initial_texts)).save(store)
    index = DigestIndex.load(store).delete(
        documents(spark, {2: None, 3: None, 99: None})
    )
    assert sum(len(row.keys) for row in index.filters.collect()) == 3

    query_df = documents(
        spark, {10: "Alpha", 11: "beta", 12: "", 13: "delta", 14: "delta"}
    )
    assert dict(index.matches(query_df).collect()) == {10: 1, 12: 5}
    indexed_texts = {1: "alpha", 4: "gamma", 5: None} | dict(query_df.collect())
    assert sorted(index.insert(query_df).groups().collect()) == expected_groups(
        indexed_texts
    )


def test_index_adds_buckets_when_capacity_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(exact, "MAX_KEYS_PER_BUCKET", 5)
    rows = list(TEXTS.items())
    index = DigestIndex.empty(spark).insert(documents(spark, rows[::4]))
    resized_index = index.insert(
        documents(spark, [row for i, row in enumerate(rows) if i % 4])
    )
    assert resized_index.n_buckets > index.n_buckets
    assert sorted(resized_index.groups().collect()) == expected_groups(TEXTS)


def test_distinguishes_texts_even_if_digests_collide(spark, monkeypatch):
    monkeypatch.setattr(exact, "DIGEST_SQL", "string(length(text))")
    groups = find_exact_duplicates(
        documents(spark, {1: "ab", 2: "cd", 3: "AB", 4: "efg", 5: "efg"})
    )
    assert dict(groups["doc_id", "keep_id"].collect()) == {1: 3, 2: 2, 3: 3, 4: 5, 5: 5}
