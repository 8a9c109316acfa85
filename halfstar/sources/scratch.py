"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scratch_table_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that
    lasts until the process ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Create a directory that is deleted on application exit and return an unused path in it."""
    scratch_dir = new_shared_path(spark, prefix)
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return f"{scratch_dir}/data"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in the shared directory and truncate the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the named SQL aggregates over them in the same pass."""
    observed_df, observation = _observe_metrics(rows, aggregates)
    return checkpoint(observed_df), observation.get


def write_scratch_table(
    rows: DataFrame, *partition_by: str, **options: str
) -> DataFrame:
    """Materialise `rows` as a Parquet table, kept until `drop_scratch_table` or application exit.

    This is slower to write than `checkpoint` but faster to read. It also has accurate size
    statistics, whereas a checkpoint keeps Spark's size estimate, which iterative joins multiply
    until arithmetic on the huge value stalls query planning.
    """
    spark = rows.sparkSession
    table_dir = new_scratch_path(spark, "table")
    rows.write.options(**options).partitionBy(*partition_by).parquet(table_dir)
    table = spark.read.schema(rows.schema).parquet(table_dir)
    _scratch_table_dirs[table] = table_dir
    return table


def drop_scratch_table(table: DataFrame) -> None:
    """Delete the files of a table returned by `write_scratch_table`. It must not be read again."""
    file_system, path = resolve_hadoop_path(
        table.sparkSession, _scratch_table_dirs.pop(table)
    )
    file_system.delete(path, True)


def write_scratch_with_metrics(
    rows: DataFrame, options: dict[str, str] | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a scratch table and compute the named SQL aggregates over it in the same pass."""
    observed_df, observation = _observe_metrics(rows, aggregates)
    return write_scratch_table(observed_df, **(options or {})), observation.get


def is_arrow_accessible(spark: SparkSession) -> bool:
    """Return whether Arrow can access the shared directory, so tasks can use `open_parquet`."""
    try:
        file_system, path = FileSystem.from_uri(get_shared_dir(spark))
        return file_system.get_file_info(path).type == FileType.Directory
    except (ArrowException, OSError):
        return False


def open_parquet(uri: str) -> ParquetFile:
    """Open one of the `inputFiles` of a scratch table."""
    file_system, path = FileSystem.from_uri(uri)
    return ParquetFile(path, filesystem=file_system)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location on any storage Spark can access."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _observe_metrics(
    rows: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return rows.observe(observation, *metric_columns), observation


def _create_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="halfstar-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
