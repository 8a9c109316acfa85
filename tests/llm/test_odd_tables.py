"""Every operator handles empty tables, null or duplicate IDs, and conflicting column names."""

from collections import Counter

import pytest

from halfstar.llm.groups import with_group_ranks, with_group_totals
from halfstar.llm.tables import deduplicate_by_id, select_texts
from halfstar.llm.tokens.bpe import encode_documents
from halfstar.llm.web.tag_paths import extract_page_text
from tests.checks import assert_same_rows, get_partition_sizes
from tests.llm.corpora import documents, with_conflicting_columns
from tests.llm.operators import ID_KEYED_OPERATORS, OPERATORS, as_pages

EDGE_CASE_ROWS = [
    (1, "twice"),
    (1, "twice"),
    (2, "a"),
    (2, "b"),
    (2, None),
    (None, "no id"),
    (3, None),
]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, output, name):
    assert OPERATORS[name](documents(spark, []), output).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_null_or_duplicate_ids_and_conflicting_columns(spark, output, name):
    rows = OPERATORS[name](
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), output
    ).collect()
    baseline_rows = (
        [(1, "twice"), (2, "b"), (3, None)]
        if name in ID_KEYED_OPERATORS
        else EDGE_CASE_ROWS
    )
    assert Counter(row[0] for row in rows) == Counter(
        doc_id for doc_id, _ in baseline_rows
    )
    baseline_df = documents(
        spark, [(doc_id, text or "") for doc_id, text in baseline_rows]
    )
    assert_same_rows(rows, OPERATORS[name](baseline_df, f"{output}-plain").collect())


def test_deduplication_keeps_max_text_per_id(spark):
    actual = deduplicate_by_id(documents(spark, EDGE_CASE_ROWS)).collect()
    assert sorted(actual) == [(1, "twice"), (2, "b"), (3, None)]


def test_skips_deduplication_when_ids_are_known_unique(spark):
    texts_df = select_texts(deduplicate_by_id(documents(spark, EDGE_CASE_ROWS)))
    assert deduplicate_by_id(texts_df) is texts_df
    string_ids_df = spark.range(2).selectExpr(
        "repeat('0', id + 1) AS doc_id", "'a' AS text"
    )
    assert deduplicate_by_id(
        select_texts(deduplicate_by_id(string_ids_df))
    ).collect() == [(0, "a")]


def test_skewed_group_is_split_across_partitions(spark, as_if_large):
    skewed_df = spark.range(40_000).selectExpr("id", "if(id < 39990, 0, id) AS key")
    totals_df = with_group_totals(
        skewed_df, ["key"], ["id"], n=("sum", "1"), last=("max", "id")
    )
    assert set(totals_df.filter("key = 0")["n", "last"].collect()) == {(39_990, 39_989)}
    ranked_df = with_group_ranks(skewed_df, "key", ["id"])
    assert sorted(row.rank for row in ranked_df.collect()) == [0] * 10 + list(
        range(39_990)
    )
    assert (
        max(*get_partition_sizes(totals_df), *get_partition_sizes(ranked_df)) < 20_000
    )


def test_replaces_invalid_utf8(spark):
    # Deliberately invalid UTF-8: a lead byte with no continuation byte.
    df = spark.range(1).selectExpr("id AS doc_id", "string(X'61C320') AS text")
    assert encode_documents(df, with_decoded=True).first().decoded == "a\ufffd "
    assert extract_page_text(as_pages(df)).first().text == "a\ufffd"
