"""Test versioned tables, upserts and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from halfstar.functions.literals import local_table
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.scratch import (
    CHECKPOINT_SETTING,
    drop_scratch_table,
    write_scratch_table,
    get_shared_dir,
)


def test_overwrite_does_not_affect_existing_readers(spark, store):
    original_df = store.write("numbers", spark.range(3))
    store.write("numbers", spark.range(5))
    assert (original_df.count(), store.read("numbers").count()) == (3, 5)


def test_uncommitted_write_is_ignored_and_not_deleted(spark, store):
    store.write("numbers", spark.range(3))
    orphan_file = Path(store.next_path("numbers"), "part-0.parquet")
    orphan_file.parent.mkdir()
    orphan_file.touch()
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(5))
    assert store.versions("numbers") == [1, 3]
    assert orphan_file.exists()


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.read("numbers")


def test_ensure_builds_table_only_once(spark, store):
    build = Mock(return_value=spark.range(3))
    assert [store.ensure("numbers", build).count() for _ in range(2)] == [3, 3]
    build.assert_called_once()


def test_upserts_keep_latest_row_per_key_across_snapshots(spark, store):
    table = KeyedTable(store, "totals", ("key",), max_change_sets=3)
    expected = {}
    for batch in (
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {"a": 0, None: 3},
        {"c": 4},
        {"b": 5},
        {},
    ):
        table.upsert(local_table(spark, batch.items(), "key string, total int"))
        expected |= batch
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    assert store.versions("totals") == [1, 2]


def test_empty_upserts_do_not_trigger_new_snapshot(spark, store):
    table = KeyedTable(store, "numbers", ("id",), max_change_sets=2)
    for n_rows in (3, 0, 0, 4, 0):
        table.upsert(spark.range(n_rows))
    assert store.versions("numbers") == [1] and table.read().count() == 4


def test_only_scratch_tables_can_be_dropped(spark, store):
    scratch_df = write_scratch_table(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in scratch_df.inputFiles()]
    assert all(file.exists() for file in files)
    drop_scratch_table(scratch_df)
    assert not any(file.exists() for file in files)
    with pytest.raises(KeyError):
        drop_scratch_table(store.write("numbers", spark.range(3)))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = write_scratch_table(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077"])
def test_shared_dir_must_be_configured_on_cluster(master):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(session)
