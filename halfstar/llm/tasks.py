"""Run this package's Python code inside Spark tasks, on batches of bounded size."""

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from importlib import resources
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.arrays import run_offsets
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import resolve_hadoop_path, new_scratch_path

Columns = Mapping[str, Any]

# Text processing allocates temporary arrays tens of times the size of its input.
BATCH_BYTES = 2 * 2**20

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `work` to each partition's Arrow batches. It must yield columns matching `schema`."""
    ship_package(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield from pa.table(dict(columns), output_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `work` to batches that hold about `BATCH_BYTES` in the `sized_by` column."""
    return map_partitions(
        rows, lambda batches: map(work, slice_batches(batches, sized_by)), schema
    )


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `work` to each group. The caller is responsible for bounding the group size."""
    ship_package(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(dict(work(group)), output_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_buckets(
    rows: DataFrame,
    key: str,
    min_buckets: float,
    work: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `work` to hash buckets of `key`, for groups too small to process individually."""
    n_buckets = max(math.ceil(min_buckets), get_shuffle_partitions(rows.sparkSession))
    bucketed_df = rows.selectExpr("*", f"pmod(xxhash64({key}), {n_buckets}) AS bucket")
    return map_groups(bucketed_df, ["bucket"], work, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices with about `BATCH_BYTES` in `sized_by`."""
    for batch in batches:
        if batch.num_rows:
            sizes = (
                pc.binary_length(batch[sized_by])
                .fill_null(0)
                .to_numpy()
                .astype(np.int64)
                + 1
            )
            n_slices = -(-sizes.sum() // BATCH_BYTES)
            bounds = run_offsets((np.cumsum(sizes) - sizes) * n_slices // sizes.sum())
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                yield batch.slice(start, stop - start)


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES` for jobs run within the block.

    A task holds several off-heap copies of the batch being transferred.
    """
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, previous_limit)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    application_id = spark.sparkContext.applicationId
    with _shipping_lock:
        if application_id not in _shipped_app_ids:
            archive_uri = (
                f"{new_scratch_path(spark, 'code')}/halfstar-{application_id}.zip"
            )
            file_system, path = resolve_hadoop_path(spark, archive_uri)
            with closing(file_system.create(path)) as stream:
                stream.write(_zip_sources())
            spark.sparkContext.addPyFile(archive_uri)
            _shipped_app_ids.add(application_id)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        directories = [("halfstar", resources.files("halfstar"))]
        for prefix, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()
