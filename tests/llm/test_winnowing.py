"""Test that winnowing removes the same lines as a brute-force search over all runs."""

import random

import pytest

from halfstar.llm.dedup.queries import texts_without_repeated_runs
from halfstar.llm.dedup.winnowing import compute_fingerprints, remove_repeated_runs
from halfstar.llm.tables import read_corpus_table
from halfstar.operators.lookup import MAX_BROADCAST_BYTES_KEY
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids, prose

PASSAGE = prose(0, 50, words_per_line=50)


def test_removes_repeated_runs_and_keeps_first_occurrence(spark):
    texts = {
        1: f"a\nb\nc\nd\n{PASSAGE}",
        2: "x\n b \n\nc\r\nd\ny\na\nb",
        3: f"before\n{PASSAGE}\nafter",
        4: "a\nb\nc",
        5: "p\nq\nr\ns\np\nq\nr",
    }
    actual = remove_repeated_runs(documents(spark, texts)).collect()
    assert sorted(actual) == [
        (1, texts[1], 5, 0, []),
        (2, "x\ny\na\nb", 8, 4, [(1, 4)]),
        (3, "before\nafter", 3, 1, [(1, 1)]),
        (4, "", 3, 3, [(0, 2)]),
        (5, "p\nq\nr\ns", 7, 3, [(4, 6)]),
    ]


@pytest.mark.parametrize(
    ("min_lines", "min_words"), [(1, 50), (3, 50), (5, 30), (4, 10**6)]
)
def test_texts_with_few_distinct_lines_match_brute_force(
    spark, as_if_large, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        *(prose(n, n, words_per_line=n) for n in (1, 2, 3, 12, 20, 28, 49, 50)),
    ]
    random_texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(40))) for _ in range(150)
    ]
    long_text = "\n".join(f"line {n % 9000}" for n in range(20_000))
    texts = assign_doc_ids(
        [*random_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "same\n" * 50, long_text]
    )
    result_df = remove_repeated_runs(documents(spark, texts), min_lines, min_words)
    expected = brute_force.remove_duplicate_runs(texts, min_lines, min_words)
    assert dict(result_df["doc_id", "text"].collect()) == expected


@pytest.mark.parametrize(
    ("max_bytes", "join"),
    [(10**6, "BroadcastHashJoin"), (1000, "ShuffledHashJoin"), (10, "SortMergeJoin")],
)
def test_join_strategy_depends_on_runs_table_size(spark, as_if_large, max_bytes, join):
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, max_bytes)
    texts = assign_doc_ids([f"line {n}\n{PASSAGE}" for n in range(40)])
    result_df = remove_repeated_runs(documents(spark, texts))["doc_id", "text"]
    assert dict(result_df.collect()) == brute_force.remove_duplicate_runs(texts)
    assert join in result_df._jdf.queryExecution().executedPlan().toString()


def test_only_window_minima_become_fingerprints(spark):
    text = "\n".join(f"line {n}" for n in range(6000))
    n_fingerprints = compute_fingerprints(
        documents(spark, {1: text}), min_lines=9, min_words=100
    ).count()
    assert n_fingerprints == pytest.approx(6000 * 2 / (9 + 1), rel=0.1)


def test_job_matches_brute_force(spark, sample_data):
    texts = dict(
        read_corpus_table(spark, sample_data, "documents")["doc_id", "text"].collect()
    )
    actual = dict(
        texts_without_repeated_runs(spark, sample_data)["doc_id", "text"].collect()
    )
    assert actual == brute_force.remove_duplicate_runs(texts) != texts
