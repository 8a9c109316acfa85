"""Map-side joins against a table that is too large to broadcast.

The side table is kept in shared storage. Each task buffers a bounded amount of input, then reads
the values for only the buffered keys, one row group at a time. This avoids shuffling the input and
keeps memory use independent of either side's size, at the cost of one side table scan per buffer.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.matrices import concat_ranges
from halfstar.sources.scratch import open_parquet, write_scratch_table

BYTES_PER_RUN = 192 * 2**20
BYTES_PER_ROW_GROUP = 8 * 2**20
BATCHES_PER_READ = 32
PARQUET_WRITE_OPTIONS = {"parquet.block.size": str(BYTES_PER_ROW_GROUP)}


class SideTable(NamedTuple):
    """A Parquet-backed table: its files, bigint join key, value schema and bytes per row."""

    files: list[str]
    key: str
    values: StructType
    row_bytes: float

    @classmethod
    def of(cls, df: DataFrame, key: str, n_bytes: int) -> "SideTable":
        """Write `df` as a side table. `n_bytes` is an upper bound on its in-memory size."""
        scratch_df = write_scratch_table(
            df.where(f"{key} IS NOT NULL"), **PARQUET_WRITE_OPTIONS
        )
        return cls.in_place(scratch_df, key, n_bytes / max(scratch_df.count(), 1))

    @classmethod
    def in_place(cls, scratch_df: DataFrame, key: str, row_bytes: float) -> "SideTable":
        """Reuse the files of a scratch table that was written with `PARQUET_WRITE_OPTIONS`."""
        return cls(
            sorted(scratch_df.inputFiles()), key, scratch_df.drop(key).schema, row_bytes
        )

    def drop(self, *columns: str) -> "SideTable":
        """Return a side table over the same files that does not read `columns`."""
        return self._replace(
            values=StructType([x for x in self.values if x.name not in columns])
        )

    def fetch(self, keys: np.ndarray) -> tuple[np.ndarray, pa.Table]:
        """Return each matching row's index into `keys` and its values. `keys` must be distinct."""
        key_index = pd.Index(keys)
        schema = to_arrow_schema(self.values)
        index_chunks = [np.zeros(0, np.int64)]
        value_chunks = [schema.empty_table()]
        for uri in self.files:
            with open_parquet(uri) as file:
                for row_group in range(file.num_row_groups):
                    stored_keys = file.read_row_group(row_group, [self.key])[0]
                    indices = key_index.get_indexer(stored_keys.fill_null(0).to_numpy())
                    if (
                        is_match := (indices >= 0) & stored_keys.is_valid().to_numpy()
                    ).any():
                        values = file.read_row_group(
                            row_group, schema.names, use_threads=False
                        )
                        value_chunks.append(values.filter(is_match).cast(schema))
                        index_chunks.append(indices[is_match])
        return (
            np.concatenate(index_chunks),
            pa.concat_tables(value_chunks).combine_chunks(),
        )

    def gather(self, keys: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
        """Factorise `keys` in order of first appearance and look up their values.

        Returns the codes and one row of values per distinct code, with nulls for unmatched keys.
        """
        codes, unique_keys = pd.factorize(keys)
        key_indices, values = self.fetch(unique_keys)
        row_indices = np.full(len(unique_keys), -1)
        row_indices[key_indices] = np.arange(len(key_indices))
        return (
            codes,
            values.take(pa.array(row_indices, mask=row_indices < 0))
            .combine_chunks()
            .to_batches()[0],
        )


def join_side_tables(df: DataFrame, tables: Sequence[SideTable]) -> DataFrame:
    """Left-join `tables` to `df`, which must contain every join key. Null keys never match."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch_group in batched(batches, BATCHES_PER_READ):
            chunk = pa.Table.from_batches(batch_group)
            buffer += batch_group
            n_bytes += chunk.nbytes
            n_bytes += sum(
                len(chunk[table.key].unique()) * table.row_bytes for table in tables
            )
            if n_bytes >= BYTES_PER_RUN:
                yield from _join_batches(buffer, tables)
                buffer, n_bytes = [], 0
        if buffer:
            yield from _join_batches(buffer, tables)
        pa.default_memory_pool().release_unused()

    value_fields = (field for table in tables for field in table.values)
    return df.mapInArrow(join_partition, StructType([*df.schema, *value_fields]))


class _JoinMatches:
    """Side table `values` matching the buffered rows. Row i has `counts[codes[i]]` matches."""

    def __init__(self, run: list[pa.RecordBatch], table: SideTable):
        keys = pc.dictionary_encode(
            pa.concat_arrays([batch[table.key] for batch in run])
        )
        self.codes = keys.indices.fill_null(len(keys.dictionary)).to_numpy()
        key_indices, self.values = table.fetch(keys.dictionary.to_numpy())
        self.counts = np.bincount(key_indices, minlength=len(keys.dictionary) + 1)
        self.starts = np.cumsum(self.counts) - self.counts
        self.order = np.append(np.argsort(key_indices), 0)


def _join_batches(
    run: list[pa.RecordBatch], tables: Sequence[SideTable]
) -> Iterator[pa.RecordBatch]:
    matches = [_JoinMatches(run, table) for table in tables]
    offset = 0
    for batch in run:
        joined = pa.table(batch)
        row_ids = np.arange(offset, offset + len(batch))
        offset += len(batch)
        for match in matches:
            codes = match.codes[row_ids]
            counts = match.counts[codes]
            match_indices = match.starts[codes]
            if counts.max(initial=0) > 1:
                match_indices = concat_ranges(match_indices, np.maximum(counts, 1))
                left_indices = np.arange(len(joined)).repeat(np.maximum(counts, 1))
                joined = joined.take(left_indices)
                row_ids = row_ids[left_indices]
                counts = counts[left_indices]
            values = match.values.take(
                pa.array(match.order[match_indices], mask=counts == 0)
            )
            names = joined.column_names + values.column_names
            joined = pa.table(joined.columns + values.columns, names)
        yield from joined.to_batches()
