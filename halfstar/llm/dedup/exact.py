"""Find exact duplicates with a cuckoo filter index that supports inserts and deletes.

Texts are duplicates if they match after ASCII lowercasing; null and empty texts all match.
A text's key is a 64-bit hash of its SHA-256 digest. Keys are partitioned into buckets, and each
bucket stores a filter along with the keys needed to rebuild it on overflow. A key that misses the
filter is guaranteed to be new. Only texts whose key hits are grouped by content and compared, so
neither a false positive nor a key collision can cause a document to be dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import local_table
from halfstar.llm.dedup.cuckoo import CuckooFilter
from halfstar.llm.groups import with_group_totals
from halfstar.llm.tables import deduplicate_by_id, select_texts
from halfstar.llm.tasks import Columns, map_groups, map_partitions
from halfstar.llm.text import lower_case_sql
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import write_scratch_table
from halfstar.sources.store import Store

# One task holds a bucket's keys in memory as Python integers.
MAX_KEYS_PER_BUCKET = 500_000

# Number of key batches combined before the shuffle: roughly one partition of digests.
BATCHES_PER_OFFER = 256

DIGEST_SQL = f"sha2({lower_case_sql('text')}, 256)"
KEY_SQL = "xxhash64(text_sha256)"

_FILTER_SCHEMA = "bucket int, slots binary, keys array<bigint>, hits array<bigint>"
_TABLES = ("texts", "digests", "filters")


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of documents. Inserts and deletes return a new index.

    `filters` has one row per bucket: the filter's `slots`, the current `keys`, and `hits`, the
    subset of keys that the filter reported as already present when they were inserted.
    """

    texts: DataFrame
    digests: DataFrame
    filters: DataFrame
    n_buckets: int

    @classmethod
    def empty(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index."""
        return cls(
            local_table(spark, [], "doc_id bigint, text string"),
            local_table(spark, [], "doc_id bigint, text_sha256 string, key bigint"),
            local_table(spark, [], _FILTER_SCHEMA),
            4 * get_shuffle_partitions(spark),
        )

    @classmethod
    def load(cls, store: Store) -> "DigestIndex":
        """Load the latest fully saved index from `store`."""
        manifest = store.read("index").first()
        return cls(
            *(store.read(name, manifest[name]) for name in _TABLES),
            manifest["n_buckets"],
        )

    def save(self, store: Store) -> None:
        """Save the index with its texts, so that it no longer depends on their source."""
        store.write_all({name: getattr(self, name) for name in _TABLES})
        manifest = [*(store.versions(name)[-1] for name in _TABLES), self.n_buckets]
        schema = ", ".join(f"{name} int" for name in (*_TABLES, "n_buckets"))
        store.write("index", local_table(store.spark, [manifest], schema))

    def insert(self, documents: DataFrame) -> "DigestIndex":
        """Insert documents, deduplicated by id. To replace an indexed one, `delete` it first."""
        texts = deduplicate_by_id(select_texts(documents))
        to_insert = _compute_digests(texts)
        digests = self.digests.unionByName(to_insert)
        filters, n_buckets = self.filters, self.n_buckets
        min_buckets = -(-digests.count() // MAX_KEYS_PER_BUCKET)
        if min_buckets > n_buckets:
            to_insert = digests
            filters = filters.limit(0)
            n_buckets = 2 * min_buckets
        rows = _union_filters_and_keys(filters, to_insert, n_buckets)
        filters = write_scratch_table(
            map_groups(rows, ["bucket"], _insert_keys, _FILTER_SCHEMA)
        )
        return DigestIndex(self.texts.unionByName(texts), digests, filters, n_buckets)

    def delete(self, documents: DataFrame) -> "DigestIndex":
        """Delete documents by `doc_id`, and remove keys that no remaining document references."""
        doc_ids = documents.select("doc_id").distinct()
        digests = write_scratch_table(self.digests.join(doc_ids, "doc_id", "left_anti"))
        affected_keys = (
            self.digests.join(doc_ids, "doc_id", "left_semi").select("key").distinct()
        )
        orphaned_keys = affected_keys.join(
            digests.select("key").distinct(), "key", "left_anti"
        )
        rows = _union_filters_and_keys(self.filters, orphaned_keys, self.n_buckets)
        filters = write_scratch_table(
            map_groups(rows, ["bucket"], _delete_keys, _FILTER_SCHEMA)
        )
        texts = self.texts.join(doc_ids, "doc_id", "left_anti")
        return DigestIndex(texts, digests, filters, self.n_buckets)

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

        The document with the largest id in each duplicate group is kept.
        """
        hits = self.filters.selectExpr("explode(hits) AS key")
        verified = _aggregate_by_content(
            _get_candidate_contents(self.texts, self.digests, hits),
            largest=("max", "doc_id"),
            n=("sum", "1"),
        )
        return self.digests.join(verified, "doc_id", "left").selectExpr(
            "doc_id",
            "coalesce(largest, doc_id) AS keep_id",
            "coalesce(n, 1L) AS group_size",
            "coalesce(largest, doc_id) = doc_id AS kept",
            "text_sha256",
        )

    def matches(self, documents: DataFrame) -> DataFrame:
        """Return the `doc_id` of each document that duplicates indexed ones, and their `keep_id`.

        The input is deduplicated by id first.
        """
        texts = deduplicate_by_id(select_texts(documents))
        digests = _compute_digests(texts)
        rows = _union_filters_and_keys(
            self.filters.select("bucket", "slots"), digests, self.n_buckets
        )
        hits = write_scratch_table(
            map_groups(rows, ["bucket"], _probe_keys, "key bigint")
        )
        incoming = _get_candidate_contents(texts, digests, hits).withColumn(
            "is_live", F.lit(False)
        )
        indexed = _get_candidate_contents(self.texts, self.digests, hits).withColumn(
            "is_live", F.lit(True)
        )
        verified = _aggregate_by_content(
            incoming.unionByName(indexed), keep_id=("max", "if(is_live, doc_id, NULL)")
        )
        return verified.filter("NOT is_live AND keep_id IS NOT NULL").select(
            "doc_id", "keep_id"
        )


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Index the documents and return their duplicate `groups`. Null and empty texts form one group.

    Rows with a null id are dropped, and duplicate ids are reduced to their maximum text.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return DigestIndex.empty(documents.sparkSession).insert(documents).groups()


def _compute_digests(texts: DataFrame) -> DataFrame:
    hashed = texts.selectExpr("doc_id", f"{DIGEST_SQL} AS text_sha256")
    return write_scratch_table(hashed.selectExpr("*", f"{KEY_SQL} AS key"))


def _get_candidate_contents(
    texts: DataFrame, digests: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return `doc_id`, `text_sha256` and lowercased `content` of documents with a key in `hits`."""
    combined = digests.select("doc_id", "key").unionByName(
        hits, allowMissingColumns=True
    )
    flagged = with_group_totals(
        combined, ["key"], ["doc_id"], is_hit=("max", "doc_id IS NULL")
    )
    candidate_ids = write_scratch_table(
        flagged.filter("is_hit AND doc_id IS NOT NULL").select("doc_id")
    )
    candidates = texts.join(candidate_ids, "doc_id", "left_semi")
    content_sql = f"{lower_case_sql('text')} AS content"
    return write_scratch_table(
        candidates.selectExpr("doc_id", f"{DIGEST_SQL} AS text_sha256", content_sql)
    )


def _aggregate_by_content(
    contents: DataFrame, **aggregations: tuple[str, str]
) -> DataFrame:
    """Add aggregates over rows with equal content, grouping by digest if no digests collide.

    Deduplication runs in two stages, so that no task receives a copy from every partition.
    """
    n_salts = math.isqrt(get_shuffle_partitions(contents.sparkSession))
    salted = contents.select(
        "text_sha256", "content", F.spark_partition_id() % n_salts
    ).distinct()
    content_counts = salted.groupBy("text_sha256", "content").agg(
        F.count("*").alias("n")
    )
    collision_flags = content_counts.groupBy("text_sha256").agg(
        F.expr("sum(n) > max(n) AS is_shared")
    )
    group_key = (
        "content" if collision_flags.filter("is_shared").count() else "text_sha256"
    )
    return with_group_totals(contents, [group_key], ["doc_id"], **aggregations).drop(
        "content", "text_sha256"
    )


def _union_filters_and_keys(
    filters: DataFrame, keys: DataFrame, n_buckets: int
) -> DataFrame:
    """Assign each `key` to its `bucket` and union the result with `filters`."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in batched(batches, BATCHES_PER_OFFER):
            # A key's second occurrence always hits the filter, so shuffle at most two copies.
            unique_keys, counts = np.unique(
                pa.Table.from_batches(chunk)["key"], return_counts=True
            )
            capped_keys = np.repeat(unique_keys, np.minimum(counts, 2))
            yield {"bucket": (capped_keys >> 40) % n_buckets, "key": capped_keys}

    bucketed_keys = map_partitions(
        keys.select("key"), assign_buckets, "bucket int, key bigint"
    )
    return bucketed_keys.unionByName(filters, allowMissingColumns=True)


def _insert_keys(bucket: pa.Table) -> Columns:
    cuckoo = _load_filter(bucket)
    keys = _get_stored_keys(bucket, "keys")
    hits = _get_stored_keys(bucket, "hits")
    for key in _get_incoming_keys(bucket):
        if key in cuckoo:
            hits.add(key)
            if key in keys:
                continue
        keys.add(key)
        if not cuckoo.add(key):
            cuckoo = cuckoo.resized(keys)
    return _build_filter_row(bucket, cuckoo, keys, hits)


def _delete_keys(bucket: pa.Table) -> Columns:
    cuckoo = _load_filter(bucket)
    orphaned_keys = set(_get_incoming_keys(bucket))
    for key in orphaned_keys:
        cuckoo.remove(key)
    keys = _get_stored_keys(bucket, "keys") - orphaned_keys
    hits = _get_stored_keys(bucket, "hits") - orphaned_keys
    return _build_filter_row(bucket, cuckoo, keys, hits)


def _probe_keys(bucket: pa.Table) -> Columns:
    cuckoo = _load_filter(bucket)
    return {"key": [key for key in set(_get_incoming_keys(bucket)) if key in cuckoo]}


def _load_filter(bucket: pa.Table) -> CuckooFilter:
    return CuckooFilter(*bucket["slots"].drop_null().to_pylist())


def _get_stored_keys(bucket: pa.Table, column: str) -> set[int]:
    return set(pc.list_flatten(bucket[column]).to_pylist())


def _get_incoming_keys(bucket: pa.Table) -> list[int]:
    return sorted(bucket["key"].drop_null().to_pylist())


def _build_filter_row(
    bucket: pa.Table, cuckoo: CuckooFilter, keys: set, hits: set
) -> Columns:
    return {
        "bucket": bucket["bucket"][:1],
        "slots": [cuckoo.to_bytes()],
        "keys": [sorted(keys)],
        "hits": [sorted(hits)],
    }
