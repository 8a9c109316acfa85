"""Read and write binary files directly from Spark tasks, on any file system Arrow supports."""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.scratch import resolve_hadoop_path


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a full URI using Spark's default file system and working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def task_attempt_uri(directory: str, suffix: str) -> str:
    """Return a new file URI that is unique to the current task attempt.

    Tasks return their file names, and Spark commits the output of one attempt to a manifest.
    Orphaned files from a lost executor are not listed in any manifest and are never read.
    """
    return f"{directory}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent directories as needed."""
    file_system, path = fs.FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition to one partition per file, since a manifest is too small to split by size."""
    return manifest.repartition(max(1, manifest.count()))
