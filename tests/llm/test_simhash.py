"""Test SimHash fingerprints and byte index edges against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from halfstar.functions.literals import local_table
from halfstar.llm.dedup import byte_index, midpoints
from halfstar.llm.dedup.byte_index import (
    find_near_duplicate_edges,
    shard_positions,
    count_shared_bytes,
)
from halfstar.llm.dedup.components import spanning_edges
from halfstar.llm.dedup.queries import fingerprint_components
from halfstar.llm.dedup.simhash import compute_fingerprints, simhash_components
from halfstar.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_doc_ids,
    prose,
)


def signed(value):
    return value - (value >> 63 << 64)


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def make_fingerprint_cluster(rng, size, n_varying_bits, max_flips):
    """Generate fingerprints around one centre to simulate a large near-duplicate cluster."""
    centre = rng.getrandbits(64)
    varying_bits = rng.sample(range(64), n_varying_bits)
    return [
        flip_bits(centre, rng.sample(varying_bits, rng.randint(0, max_flips)))
        for _ in range(size)
    ]


def assert_components_match_brute_force(spark, fingerprints, max_distance=4):
    by_node = dict(enumerate(set(fingerprints)))
    rows = [(node, signed(value)) for node, value in by_node.items()]
    fingerprints_df = local_table(spark, rows, "node bigint, fingerprint bigint")
    edges = find_near_duplicate_edges(fingerprints_df, max_distance).collect()
    expected = brute_force.components(
        by_node, brute_force.find_hamming_pairs(by_node, max_distance)
    )
    assert all(edge.node > edge.parent for edge in edges)
    assert brute_force.components(by_node, edges) == expected
    assert 1 < len(set(expected.values())) < len(by_node)


def expected_rows(texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.components(
        fingerprints, brute_force.find_hamming_pairs(fingerprints)
    )
    return sorted(
        (doc_id, value, component_ids[doc_id]) for doc_id, value in fingerprints.items()
    )


def test_edge_case_long_and_duplicate_texts_match_brute_force(spark):
    # Five words produce two shingles, so the majority vote is tied for half of the bits.
    tied_text = "one two three four five"
    near_duplicates = [replace_random_words(prose(1, 400), n % 5, n) for n in range(80)]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            tied_text,
            tied_text.upper(),
            prose(2, 70_000),
            *near_duplicates,
        ]
    )
    actual = simhash_components(documents(spark, texts)).collect()
    assert sorted(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == expected_rows(texts)


def test_single_shingle_fingerprint_equals_xxhash64(spark):
    actual = (
        compute_fingerprints(documents(spark, {1: " Two\t\nwörds "}))
        .first()
        .fingerprint
    )
    assert actual == spark.sql("SELECT xxhash64('two wörds')").first()[0]


def test_matches_distance_four_but_not_five_at_any_byte_positions(spark):
    rng, fingerprints = random.Random(0), []
    for positions in (*combinations(range(8), 4), *combinations(range(8), 5)):
        value = rng.getrandbits(64)
        fingerprints += [
            value,
            flip_bits(value, [8 * byte + rng.randrange(8) for byte in positions]),
        ]
    assert_components_match_brute_force(
        spark, [*fingerprints, 0, 0b11111, 2**64 - 1, 2**60 - 1]
    )


@pytest.mark.parametrize(
    ("max_distance", "max_shard_size"), [(4, 8192), (4, 3), (3, 3), (6, 40)]
)
def test_dense_clusters_match_brute_force(
    spark, as_if_large, monkeypatch, max_distance, max_shard_size
):
    monkeypatch.setattr(byte_index, "MAX_SHARD_SIZE", max_shard_size)
    rng = random.Random(max_distance)
    unrelated = [rng.getrandbits(64) for _ in range(100)]
    fingerprints = [
        *make_fingerprint_cluster(rng, 1500, 26, 9),
        *make_fingerprint_cluster(rng, 200, 32, 4),
        *unrelated,
    ]
    assert_components_match_brute_force(spark, fingerprints, max_distance)


def test_longer_shard_keys_preserve_components(spark, monkeypatch):
    assert [len(shard_positions(n, 4)) for n in (0, 10**8, 10**9, 10**12)] == [
        15,
        15,
        35,
        35,
    ]
    monkeypatch.setattr(
        byte_index,
        "shard_positions",
        lambda _, distance: shard_positions(10**10, distance),
    )
    assert_components_match_brute_force(
        spark, make_fingerprint_cluster(random.Random(1), 600, 40, 6)
    )


def test_counts_shared_bytes_from_start_position():
    fingerprints = make_fingerprint_cluster(random.Random(2), 60, 64, 12)
    shards = np.arange(60) // 30
    start_positions = np.arange(60) // 30 + 2
    *pairs, counts, varying_bits = count_shared_bytes(
        shards, np.array(list(map(signed, fingerprints))), start_positions
    )
    expected_counts = {
        (i, j): (fingerprints[i] ^ fingerprints[j])
        .to_bytes(8, "little")[start_positions[i] :]
        .count(0)
        for i, j in combinations(range(60), 2)
        if shards[i] == shards[j]
    }
    actual = dict(zip(zip(*pairs, strict=True), counts, strict=True))
    assert (
        actual == {pair: n for pair, n in expected_counts.items() if n}
        and not varying_bits.any()
    )


def test_oversized_posting_list_generates_no_pairs():
    fingerprints = np.arange(5000) << 16
    left, _, _, varying_bits = count_shared_bytes(
        np.zeros(5000, int), fingerprints, np.full(5000, 2)
    )
    assert len(left) < 5000 * byte_index.MAX_LIST_LENGTH / 2
    assert set(varying_bits) == {(2**13 - 1) << 16}


def test_dense_cluster_emits_fixed_number_of_midpoints_per_fingerprint(
    spark, monkeypatch
):
    original_map_buckets = midpoints.map_buckets
    midpoint_counts = []

    def spy_map_buckets(midpoints_df, *args):
        midpoint_counts.append(midpoints_df.count())
        return original_map_buckets(midpoints_df, *args)

    monkeypatch.setattr(midpoints, "map_buckets", spy_map_buckets)
    fingerprints_df = spark.range(2**14).selectExpr("id AS node", "id AS fingerprint")
    nodes, parents = (
        find_near_duplicate_edges(fingerprints_df, 4).distinct().toPandas().to_numpy().T
    )
    assert spanning_edges(np.arange(2**14), nodes, parents)["parent"].tolist() == [
        0
    ] * (2**14 - 1)
    assert midpoint_counts == [2**14 * (1 + 14 + 14 * 13 // 2)]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        simhash_components(documents(spark, {1: "text"}), max_distance=7)


def test_job_matches_brute_force(spark, sample_data):
    texts = dict(
        read_corpus_table(spark, sample_data, "documents")["doc_id", "text"].collect()
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_rows(texts)
    ]
    assert sorted(fingerprint_components(spark, sample_data).collect()) == expected
