"""Cluster near-duplicate documents by SimHash fingerprint (Charikar, 2002).

Each of the 64 bits is a majority vote over the hashes of a text's word shingles, so texts that
share most shingles have a small Hamming distance. `byte_index` finds all such fingerprints. Texts
are read once and never shuffled, and each distinct fingerprint is indexed only once.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from halfstar.llm.dedup.byte_index import find_near_duplicate_edges
from halfstar.llm.dedup.components import connected_components
from halfstar.llm.groups import with_group_totals
from halfstar.llm.tables import deduplicate_by_id, select_texts
from halfstar.llm.tasks import Columns, map_batches
from halfstar.sources.scratch import write_scratch_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15


def simhash_components(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`.

    `component_id` is the minimum id in the connected component. Two documents are connected if the
    Hamming distance between their fingerprints is at most `max_distance`. Null texts and texts
    with no words get fingerprint zero, which is matched like any other.

    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = write_scratch_table(
        compute_fingerprints(deduplicate_by_id(select_texts(documents)), shingle_words)
    )
    with_original_id = write_scratch_table(
        with_group_totals(
            fingerprints, ["fingerprint"], ["doc_id"], original_id=("min", "doc_id")
        )
    )
    representatives = with_original_id.filter("doc_id = original_id").selectExpr(
        "doc_id AS node", "fingerprint"
    )
    exact_match_edges = with_original_id.filter("doc_id > original_id").select(
        "doc_id", "original_id"
    )
    components = connected_components(
        find_near_duplicate_edges(representatives, max_distance).union(
            exact_match_edges
        )
    )
    return fingerprints.join(components, F.expr("doc_id = node"), "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(parent, doc_id) AS component_id"
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and its `fingerprint` as a signed 64-bit integer."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = [_simhash(text, shingle_words) for text in texts]
        return {"doc_id": batch["doc_id"], "fingerprint": fingerprints}

    return map_batches(
        select_texts(documents), fingerprint_batch, "doc_id bigint, fingerprint bigint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits that are set in more than half of the shingle hashes.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    # On bytes, lower() affects only A-Z and split() splits only on ASCII whitespace.
    words = text.lower().split()
    shingle_words = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_words + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_BATCH):
        stop = min(start + SHINGLES_PER_BATCH, n_shingles)
        shingles = zip(
            *(words[start + n : stop + n] for n in range(shingle_words)), strict=True
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        bits = np.unpackbits(
            np.fromiter(hashes, np.uint64, stop - start).view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()
