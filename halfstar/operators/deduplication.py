"""Deduplication for streams with heavily repeated rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, regardless of how far apart they arrive.

    In a streaming query, Spark shuffles all duplicates of a row to the one task that holds its
    state. To limit skew, each Arrow batch is deduplicated locally before that shuffle.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
