"""Read and write a directory of corpus token IDs, sorted by `doc_id` and compressed with Re-Pair.

Each task writes one `grammar_file` for a range of document IDs. The `manifest` Parquet table lists
each file with its ID range and starting token offset. The manifest is written last, so a store
without one is incomplete.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm.arrays import run_offsets
from halfstar.llm.files import (
    task_attempt_uri,
    create_file,
    qualify_uri,
    repartition_by_file,
    open_file,
)
from halfstar.llm.tables import deduplicate_by_id, select_texts
from halfstar.llm.tasks import Columns, map_partitions, slice_batches
from halfstar.llm.tokens.encoder import library_encoder
from halfstar.llm.tokens.grammar import MAX_SHARD_TOKENS
from halfstar.llm.tokens.grammar_file import GrammarFile, write_grammar_file
from halfstar.llm.tokens.vocabulary import broadcast_tokenizer
from halfstar.sources.scratch import write_scratch_table

_FILE_SCHEMA = "name string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"


def write_token_store(
    documents: DataFrame,
    path: str,
    end_id: int | None = None,
    tokenizer_path: str | None = None,
    shard_tokens: int = MAX_SHARD_TOKENS,
) -> None:
    """Tokenize documents, append `end_id` to each, and write them to a new directory at `path`.

    Null or empty text is stored as just `end_id`, and a long document can span multiple shards.
    Rows with a null ID are dropped, and duplicate IDs keep the lexicographically greatest text.
    Long texts are not truncated, other columns are ignored, and empty input writes an empty store.
    """
    spark = documents.sparkSession
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_path)
    store_uri = qualify_uri(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = library_encoder(tokenizer_json.value)
        encoded = (
            (batch["doc_id"].to_numpy(), encoder.encode(batch["text"], end_id))
            for batch in slice_batches(batches, "text")
        )
        if first := next(encoded, None):
            uri = task_attempt_uri(store_uri, ".repair")
            with create_file(uri) as sink:
                doc_ids, n_tokens = write_grammar_file(
                    sink, chain([first], encoded), shard_tokens
                )
            yield {
                "name": [uri.rpartition("/")[2]],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_tokens": [n_tokens],
            }

    sorted_docs = deduplicate_by_id(select_texts(documents)).orderBy("doc_id")
    files = write_scratch_table(
        map_partitions(sorted_docs, write_partition, _FILE_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per writing task.
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    files.withColumn("start", running_total - F.col("n_tokens")).write.parquet(
        f"{path}/manifest"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a token store as `doc_id`, `start` (global token offset), `n_tokens` and binary `ids`.

    If `doc_ids` is given, only those documents are decompressed. IDs not in the store are ignored.
    """
    store_uri = qualify_uri(spark, path)
    requested_ids = None if doc_ids is None else np.array(doc_ids, np.int64)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            first = entry["first_doc_id"]
            last = entry["last_doc_id"]
            if requested_ids is None or np.any(
                (first <= requested_ids) & (requested_ids <= last)
            ):
                with open_file(f"{store_uri}/{entry['name']}") as source:
                    yield from _read_documents(
                        GrammarFile(source), entry["start"], requested_ids
                    )

    manifest = repartition_by_file(spark.read.parquet(f"{path}/manifest"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(manifest, read_partition, schema)


def _read_documents(
    file: GrammarFile, start: int, doc_ids: np.ndarray | None
) -> Iterator[Columns]:
    if doc_ids is None:
        bounds = run_offsets(file.token_offsets[:-1] // file.shard_tokens)
        batch_starts = bounds[:-1]
        batch_stops = bounds[1:]
    else:
        batch_starts = np.flatnonzero(np.isin(file.doc_ids, doc_ids))
        batch_stops = batch_starts + 1
    for batch_start, batch_stop in zip(batch_starts, batch_stops, strict=True):
        ids = file.documents(batch_start, batch_stop)
        yield {
            "doc_id": file.doc_ids[batch_start:batch_stop],
            "start": start + file.token_offsets[batch_start:batch_stop],
            "n_tokens": ids.lengths,
            "ids": ids.to_arrow(),
        }
