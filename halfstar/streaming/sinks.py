"""Streaming sinks that process all available data with exactly-once results across restarts."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.functions.literals import local_table
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.store import Store

# The streams accept arbitrarily late data, so state is unbounded and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


def append_files(df: DataFrame, store: Store, name: str, file_format: str) -> str:
    """Append a stream to a file sink and return the output directory.

    Spark's file sink logs the files of each committed batch, and readers ignore all others.
    """
    path = f"{store.folder}/{name}"
    _run_until_caught_up(
        df.writeStream.format(file_format).option("path", path), store, name
    )
    return path


def append_stream(df: DataFrame, store: Store, name: str) -> DataFrame:
    """Append a stream to a Parquet table and return the table."""
    return store.spark.read.schema(df.schema).parquet(
        append_files(df, store, name, "parquet")
    )


def upsert_stream(agg_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert a streaming aggregation grouped by the table's keys and return the table.

    Each micro-batch writes only the keys that changed. It writes totals rather than deltas,
    so replaying a batch after a failure is idempotent.
    """
    writer = agg_df.writeStream.outputMode("update")
    _run_until_caught_up(
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
        table.store,
        table.name,
    )
    return (
        table.read()
        if table.exists()
        else local_table(table.store.spark, [], agg_df.schema)
    )


def _run_until_caught_up(writer: DataStreamWriter, store: Store, name: str) -> None:
    writer = writer.option("checkpointLocation", f"{store.folder}/checkpoints/{name}")
    query = _start_query(store.spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, using `STATE_SETTINGS` as defaults for unset config keys.

    The query copies the session config at startup, so the defaults can be unset afterwards.
    """
    with _start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
