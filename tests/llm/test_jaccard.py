"""The similarity join finds exactly the same pairs as a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.functions.literals import local_table
from halfstar.llm.dedup import inverted_lists
from halfstar.llm.dedup.components import connected_components
from halfstar.llm.dedup.divide_skip import merge_skip
from halfstar.llm.dedup.jaccard import JaccardJoin
from tests.checks import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_doc_ids,
    prose,
)


def make_word_sequence(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def make_overlapping_texts():
    """Build near duplicates around the threshold, a chain, exact duplicates and shared passages."""
    base = prose(1, 90)
    passage = prose(2, 60)
    long_text = prose(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(base, n % 4, n) for n in range(90)),
        *(make_word_sequence(8 * n, 8 * n + 100) for n in range(12)),
        *(f"{passage} {prose(10 + n, n)}" for n in range(30)),
        *[prose(4), prose(4).upper()] * 20,
        long_text,
        replace_random_words(long_text, 1200, 0),
        replace_random_words(long_text, 1700, 1),
    ]
    random.Random(0).shuffle(texts)
    return assign_doc_ids(texts)


def expected_components(texts, links, width=5):
    component_ids = brute_force.components(texts, links)
    return sorted(
        (n, len(brute_force.shingles(texts[n], width)), component_ids[n]) for n in texts
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 30), min_size=1), st.integers(1, 4)),
        max_size=8,
    ),
    st.integers(1, 12),
)
def test_merge_skip_matches_naive_counts(lists, threshold):
    totals = Counter(value for values, weight in lists for value in [*values] * weight)
    actual = merge_skip(
        [sorted(values) for values, _ in lists], [w for _, w in lists], threshold
    )
    assert list(actual) == sorted(
        item for item in totals.items() if item[1] >= threshold
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        1: make_word_sequence(0, 104),
        2: make_word_sequence(0, 84),
        3: make_word_sequence(21, 104),
    }
    assert JaccardJoin(documents(spark, texts)).pairs().collect() == [(1, 2, 0.8)]


@pytest.mark.parametrize(
    ("similarity", "width", "block"), [(0.8, 5, 8), (0.55, 3, 512)]
)
def test_components_pairs_and_counts_match_brute_force(spark, similarity, width, block):
    texts = make_overlapping_texts()
    links = brute_force.find_similar_pairs(texts, Fraction(str(similarity)), width)
    join = JaccardJoin(
        documents(spark, texts), similarity, width, block_documents=block
    )
    assert sorted(join.components().collect()) == expected_components(
        texts, links, width
    )

    canonical_ids = brute_force.components(
        texts, [pair for pair in links if links[pair] == 1]
    )
    assert dict(join.originals().collect()) == canonical_ids
    expected_pairs = [
        (*ids, float(links[ids]))
        for ids in links
        if set(ids) <= set(canonical_ids.values())
    ]
    assert_same_rows(join.pairs().collect(), expected_pairs)
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    assert dict(join.link_counts().collect()) == {
        doc_id: degrees[doc_id] for doc_id in texts
    }


def test_hot_shingles_are_detected_and_count_toward_similarity(
    spark, as_if_large, monkeypatch
):
    find_hot_shingles = inverted_lists._find_hot_shingles
    results = []

    def record_hot_shingles(*args, **kwargs):
        results.append(find_hot_shingles(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(inverted_lists, "_find_hot_shingles", record_hot_shingles)
    # A unique one-word suffix gives a similarity of 16/18. A four-word suffix gives at most 16/21.
    texts = {
        n: make_word_sequence(0, 20) + f" own{n}" * (4 if n % 50 == 7 else 1)
        for n in range(3000)
    }
    components = JaccardJoin(documents(spark, texts)).components()[
        "doc_id", "component_id"
    ]
    assert dict(components.collect()) == {n: n if n % 50 == 7 else 0 for n in texts}
    assert len(results[0].shingles) == 16


@pytest.fixture
def n_searched(monkeypatch):
    """Record the input row count of each `JaccardJoin._search` call."""
    original_search, counts = JaccardJoin._search, []

    def count_rows(self, tiles, *args):
        counts.append(tiles.count())
        return original_search(self, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_search", count_rows)
    return counts


def make_templated_texts(n_texts, suffix_length_fn, fragment_lengths):
    """Build texts with a shared 50-word prefix, plus prefix fragments of the given lengths."""
    suffixes = (
        make_word_sequence(1000 * n, 1000 * n + suffix_length_fn(n))
        for n in range(1, n_texts + 1)
    )
    texts = [f"{make_word_sequence(0, 50)} {suffix}" for suffix in suffixes]
    return assign_doc_ids(
        [*texts, *(make_word_sequence(0, length) for length in fragment_lengths)]
    )


@pytest.mark.parametrize(
    "n_own_words", [lambda n: 8, lambda n: n % 14], ids=["alike", "varied"]
)
@pytest.mark.parametrize(
    "fragments", [(), (10, 25, 38, 42, 46, 49)], ids=["whole", "fragments"]
)
def test_search_is_linear_when_all_documents_share_a_passage(
    spark, n_searched, n_own_words, fragments
):
    texts = make_templated_texts(399, n_own_words, fragments)
    actual = (
        JaccardJoin(documents(spark, texts), block_documents=8).components().collect()
    )
    assert sorted(actual) == expected_components(
        texts, brute_force.find_similar_pairs(texts)
    )
    assert sum(n_searched) < 3 * len(texts)


def test_unmatched_documents_are_pruned_despite_fragments(spark, n_searched):
    texts = make_templated_texts(16_000, lambda n: 8, (10, 25, 37, 47))
    components = JaccardJoin(documents(spark, texts)).components()
    assert dict(components["doc_id", "component_id"].collect()) == {n: n for n in texts}
    assert sum(n_searched) < 10


def test_documents_matching_only_one_fragment_are_not_compared_pairwise(
    spark, n_searched
):
    texts = make_templated_texts(400, lambda n: 8, [50])
    pairs = JaccardJoin(documents(spark, texts), block_documents=8).pairs().collect()
    assert_same_rows(
        pairs, [(n, max(texts), 46 / 54) for n in texts if n != max(texts)]
    )
    assert sum(n_searched) < 1.2 * len(texts)


def test_finds_all_pairs_across_size_classes_and_blocks(spark):
    rng = random.Random(1)
    spans = [
        (start, start + rng.randint(5, 130)) for start in rng.choices(range(25), k=250)
    ]
    texts = assign_doc_ids(
        replace_random_words(make_word_sequence(*span), rng.randint(0, 2), span[1])
        for span in spans
    )
    links = brute_force.find_similar_pairs(texts)
    join = JaccardJoin(documents(spark, texts), block_documents=4)
    assert sorted(join.components().collect()) == expected_components(texts, links)
    duplicate_ids = {
        right for (_, right), similarity in links.items() if similarity == 1
    }
    assert {row[:2] for row in join.pairs().collect()} == set(
        filter(duplicate_ids.isdisjoint, links)
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:], strict=False), *((999, n) for n in range(100, 400))]
    edges_df = local_table(
        spark, [(max(x), min(x)) for x in edges], "node bigint, parent bigint"
    )
    component_ids = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_rejects_invalid_min_similarity(spark):
    with pytest.raises(ValueError, match="similarity"):
        JaccardJoin(documents(spark, {1: "text"}), min_similarity=0)
