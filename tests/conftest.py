"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from halfstar.operators.lookup import MAX_BROADCAST_BYTES_KEY, MAX_SIDE_TABLE_BYTES_KEY
from halfstar.session import build_session
from halfstar.sources.store import Store
from tests.datasets import (
    make_edge_case_tables,
    make_many_genres_tables,
    make_single_rating_tables,
    write_tables,
)

pytest.register_assert_rewrite("tests.checks", "tests.draws")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A large UTC offset exposes date logic that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Simulate large-data query plans by disabling broadcast joins and partition coalescing."""
    settings = {
        MAX_BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def as_if_middle_sized(spark, as_if_large):
    """Simulate tables too large to broadcast that tasks can still read from shared storage."""
    spark.conf.set(MAX_SIDE_TABLE_BYTES_KEY, 2**30)
    yield
    spark.conf.unset(MAX_SIDE_TABLE_BYTES_KEY)


@pytest.fixture(scope="session")
def data_folders():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_data(data_folders):
    return os.path.join(data_folders, "sf0.01")


@pytest.fixture(scope="session")
def many_genres_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("genres"), make_many_genres_tables())


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(), n_files=2
    )


@pytest.fixture(scope="session")
def single_rating_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("single"), make_single_rating_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def planned(spark, monkeypatch):
    """Capture the physical plan of every Parquet write, checkpoint and collect during a test."""
    plans = []
    df_cls = type(spark.range(0))
    writer_cls = type(spark.range(0).write)

    def with_plan_capture(action):
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, writer_cls) else self
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    for cls, method_name in (
        (df_cls, "checkpoint"),
        (df_cls, "collect"),
        (writer_cls, "parquet"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_plan_capture(getattr(cls, method_name))
        )
    return plans


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def store(spark, output):
    return Store(spark, output)
