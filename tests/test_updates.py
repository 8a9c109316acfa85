"""Test that streams and merges give the same tables regardless of batching, failures and reruns."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.jobs import JOBS
from halfstar.plans.loading_sql import BUILD_RATING_TABLE, REJECTED_RATING_LINES
from halfstar.plans.maintenance import merge_rating_feed, refresh_model
from halfstar.sources import tables
from halfstar.sources.keyed_table import KeyedTable
from halfstar.streaming.feeds import ingest_rating_files
from tests.checks import (
    assert_matches_sql,
    assert_same_rows,
    get_reference_sql,
    query_rows,
)
from tests.datasets import add_parquet_file, make_edge_case_tables, write_tables


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_ingest_ratings", "rating_lines"),
        ("stream_latest_ratings", "rating_feed"),
        ("stream_genre_activity", "rating_feed"),
        ("stream_movie_effects", "ratings"),
        ("stream_user_effects", "rating_feed"),
        ("stream_score_ratings", "rating_feed"),
        ("stream_daily_rmse", "rating_feed"),
    ],
)
def test_stream_resumes_from_checkpoint(
    spark, awkward_data, tmp_path, output, name, source
):
    rows = make_edge_case_tables()[source]
    data_dir = write_tables(
        tmp_path / "data", {**make_edge_case_tables(), source: rows[::2]}
    )
    JOBS[name](spark, data_dir, output)
    add_parquet_file(data_dir, source, rows[1::2])
    if source == "rating_feed":
        # Snapshots from the first run must stay fixed even if the rating history changes.
        add_parquet_file(data_dir, "ratings", [(3, 7, 0.5, 0)] * 50)
    assert_matches_sql(
        JOBS[name](spark, data_dir, output), get_reference_sql(JOBS[name]), awkward_data
    )


@pytest.mark.parametrize(
    "name", ["load_ratings_file", "load_movies_file", "build_rating_table"]
)
def test_reload_into_same_dir_includes_new_lines(
    spark, awkward_data, tmp_path, output, name
):
    lines = {
        table: make_edge_case_tables()[table]
        for table in ("rating_lines", "movie_lines")
    }
    data_dir = write_tables(
        tmp_path / "data", {table: lines[table][::2] for table in lines}
    )
    JOBS[name](spark, data_dir, output)
    for table in lines:
        add_parquet_file(data_dir, table, lines[table][1::2])
    assert_matches_sql(
        JOBS[name](spark, data_dir, output), get_reference_sql(JOBS[name]), awkward_data
    )


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, awkward_data, output, chosen
):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    provider = chosen and f"org.apache.spark.sql.execution.streaming.state.{chosen}"
    if provider:
        session.conf.set(conf_key, provider)
    JOBS["stream_latest_ratings"](session, awkward_data, output)
    offset_log = Path(output, "checkpoints/latest_ratings/offsets/0").read_text()
    assert (chosen or "RocksDBStateStoreProvider") in offset_log
    assert session.conf.get(conf_key, None) == provider


def test_retried_batch_is_not_double_counted(spark, awkward_data, output, monkeypatch):
    job = JOBS["stream_genre_activity"]
    original_upsert = KeyedTable.upsert
    written_batches = []

    def fail_after_second_upsert(table, batch_df):
        original_upsert(table, batch_df)
        written_batches.append(batch_df)
        if len(written_batches) == 2:
            raise OSError("made-up outage")

    monkeypatch.setattr(tables, "MAX_BYTES_PER_BATCH", 1)
    monkeypatch.setattr(KeyedTable, "upsert", fail_after_second_upsert)
    with pytest.raises(StreamingQueryException, match="outage"):
        job(spark, awkward_data, output)
    assert_matches_sql(
        job(spark, awkward_data, output), get_reference_sql(job), awkward_data
    )
    assert len(written_batches) == 3


def test_new_text_files_are_ingested_exactly_once(
    spark, awkward_data, tmp_path, output
):
    def write_lines(path, numbered_lines):
        path.write_text(
            "".join(f"{line}\n" for _, line in numbered_lines), encoding="utf-8-sig"
        )

    input_dir = tmp_path / "inbox"
    movies_path = tmp_path / "movies.dat"
    input_dir.mkdir()
    write_lines(movies_path, make_edge_case_tables()["movie_lines"])
    assert ingest_rating_files(
        spark, str(input_dir), str(movies_path), output
    ).isEmpty()
    for part in range(2):
        write_lines(
            input_dir / f"{part}.dat", make_edge_case_tables()["rating_lines"][part::2]
        )
        ingest_rating_files(spark, str(input_dir), str(movies_path), output)

    ratings_df = ingest_rating_files(spark, str(input_dir), str(movies_path), output)
    assert_matches_sql(ratings_df, BUILD_RATING_TABLE, awkward_data)
    quarantine_df = (
        spark.read.parquet(f"{output}/ingest_quarantine")
        .groupBy("line", "reason")
        .count()
    )
    assert_same_rows(
        quarantine_df.collect(), query_rows(awkward_data, REJECTED_RATING_LINES)
    )


def test_feed_merge_is_idempotent(spark, awkward_data, output):
    first_run, second_run = (
        merge_rating_feed(spark, awkward_data, output).collect() for _ in range(2)
    )
    assert {row.outcome for row in first_run} == {"inserted", "updated", "kept"}
    assert_same_rows(second_run, first_run)


def test_refresh_replaces_stored_model(spark, awkward_data, store):
    effect_changes_df = refresh_model(spark, awkward_data, store.folder)
    stored_df = store.read("model").select("term", "level", "effect")
    assert_same_rows(
        stored_df.collect(), effect_changes_df.drop("old_effect").collect()
    )
    assert_matches_sql(
        refresh_model(spark, awkward_data, store.folder),
        get_reference_sql(refresh_model),
        awkward_data,
    )
