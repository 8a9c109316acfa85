"""Test that partitions stay balanced under key skew and results do not depend on broadcasts."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.jobs import JOBS
from halfstar.operators.lookup import (
    MAX_BROADCAST_BYTES_KEY,
    FactTable,
    cluster_by,
    join_lookups,
    build_lookup,
)
from halfstar.operators.ordering import (
    ascending_nulls_last,
    top_k_rows_per_group,
    number_rows,
)
from halfstar.operators.running import with_prior_running_totals
from halfstar.plans.inputs import fit_on_history
from tests.checks import get_partition_sizes
from tests.datasets import make_edge_case_tables, write_tables

N_ROWS = 120_000


def make_skewed_keys(spark, hot_key="7"):
    """Return a DataFrame whose key column is `hot_key` for the first half of the rows."""
    key_expr = f"if(id < {N_ROWS // 2}, {hot_key}, id % 5000) AS key"
    return spark.range(N_ROWS, numPartitions=16).selectExpr(key_expr)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "hot_key", ["7", "NULL", "-1"], ids=["known", "null", "unknown"]
)
def test_join_spreads_hot_key_across_partitions(spark, as_if_large, hot_key):
    lookup_df = spark.range(-1, 4000).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS value"
    )
    joined_df = join_lookups(
        make_skewed_keys(spark, hot_key),
        build_lookup(lookup_df, "key", null_is_key=True),
    )
    partition_sizes = get_partition_sizes(joined_df)
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 3
    expected_expr = (
        "CASE WHEN key IS NULL THEN -2 WHEN key BETWEEN 0 AND 3999 THEN key * 2 END"
    )
    assert joined_df.filter(f"NOT value <=> {expected_expr}").isEmpty()


def test_lookup_is_broadcast_only_within_size_limit(spark, as_if_large, capsys):
    texts_df = spark.range(100).selectExpr(
        "id AS key", "array(repeat('x', 1000)) AS texts"
    )
    lookup = build_lookup(texts_df, "key")
    assert 100_000 < lookup.n_bytes < 120_000
    for limit, is_broadcast in ((lookup.n_bytes, True), (lookup.n_bytes - 1, False)):
        spark.conf.set(MAX_BROADCAST_BYTES_KEY, limit)
        plan = get_query_plan(join_lookups(make_skewed_keys(spark), lookup), capsys)
        assert ("hashpartitioning" not in plan) == is_broadcast


def test_repeated_joins_shuffle_fact_table_once(spark, as_if_large, capsys):
    lookup = build_lookup(
        spark.range(5000).selectExpr("id AS key", "id * 2 AS value"), "key"
    )
    with FactTable(make_skewed_keys(spark)) as facts:
        assert facts.join(lookup).filter("value = key * 2").count() == N_ROWS
        plan_above_cache = get_query_plan(facts.join(lookup), capsys).partition(
            "InMemoryTableScan"
        )[0]
        assert "Join" in plan_above_cache and "Exchange" not in plan_above_cache
        clustered_df = facts.clustered_by("key")
    assert not clustered_df.is_cached


def test_clustering_splits_only_hot_key_across_partitions(spark, as_if_large):
    clustered_df = cluster_by(make_skewed_keys(spark), "key")
    partition_sizes = get_partition_sizes(clustered_df)
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 3
    partition_counts_df = (
        clustered_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert [row.key for row in partition_counts_df.filter("count > 1").collect()] == [7]


def test_row_numbering_splits_ties_across_partitions(spark, as_if_large):
    numbered_df = number_rows(make_skewed_keys(spark), ascending_nulls_last("key"))
    assert max(get_partition_sizes(numbered_df)) < N_ROWS / 4
    positions, keys = zip(*sorted(numbered_df.collect()), strict=True)
    assert list(positions) == list(range(1, N_ROWS + 1))
    assert list(keys) == sorted(keys)


def test_top_k_per_group_applies_limit_before_shuffle(spark, capsys):
    df = make_skewed_keys(spark).withColumn("score", F.monotonically_increasing_id())
    plan = get_query_plan(
        top_k_rows_per_group(df, "key", ascending_nulls_last("score"), 10), capsys
    )
    assert "row_number(), 10, Partial" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data, capsys):
    plan = get_query_plan(JOBS["movie_rating_stats"](spark, sample_data), capsys)
    assert "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "ReadSchema: struct<movie_id:bigint,genres:string>" in plan


def test_large_fit_samples_once_and_does_not_shuffle_genre_names(
    spark, as_if_large, tmp_path, planned
):
    fit_on_history(spark, write_tables(tmp_path, make_edge_case_tables()))
    fit_on_history(spark, str(tmp_path), through="user")
    sampled_keys = [
        re.search(r"keys=\[(\w+)", plan)[1] for plan in planned if "Sample " in plan
    ]
    assert sampled_keys.count("movie_id") == sampled_keys.count("user_id") == 1
    cached_relations = re.findall(r"InMemoryRelation \[.*", "\n".join(planned))
    assert cached_relations and not any(
        "genre_list" in relation for relation in cached_relations
    )


def test_backtest_does_not_explode_ratings_by_year(spark, awkward_data, planned):
    JOBS["yearly_backtest"](spark, awkward_data).collect()
    assert set(re.findall(r"Generate explode\((\w+)", "\n".join(planned))) == {
        "genre_list"
    }


@pytest.mark.parametrize(
    "time", ["id", "if(id % 3 = 0, id, 77)"], ids=["distinct", "hot"]
)
def test_running_totals_spread_single_key_across_partitions(spark, as_if_large, time):
    df = spark.range(N_ROWS, numPartitions=16).selectExpr(f"{time} AS time")
    totals_df = with_prior_running_totals(df, "0", "time", n="1")
    assert max(get_partition_sizes(totals_df)) < N_ROWS / 3
    times, counts = np.transpose(sorted(totals_df.collect()))
    assert np.array_equal(counts, np.searchsorted(times, times))
