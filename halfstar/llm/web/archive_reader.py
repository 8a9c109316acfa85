"""Read WARC records directly from ZIP packages (WACZ), without extracting them.

`read_index` turns the packages' ZIP directories and indexes into a table of byte ranges. Filter it
as needed; `read_records` then fetches only those ranges, splitting large packages across tasks.
A corrupt package or record raises ValueError, so no data is silently dropped.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.files import qualify_uri, repartition_by_file, open_file
from halfstar.llm.groups import with_group_totals
from halfstar.llm.tasks import Columns, map_partitions
from halfstar.llm.web.cdx import IndexEntry, parse_index
from halfstar.llm.web.warc import decode_record, scan_records
from halfstar.llm.web.zip_directory import (
    STORED,
    ZipMember,
    read_data_offset,
    read_directory,
    stream_member,
)
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import resolve_hadoop_path, write_scratch_table

# Records that start within the same span of a package go to the same partition.
SPAN_BYTES = 4 * 2**20

# Nearby records are coalesced into one range request, subject to these size and gap limits.
REQUEST_BYTES = 2**20
MAX_GAP_BYTES = 2**16

ENTRIES_PER_BATCH = 10_000

_ARCHIVE_NAME = re.compile(r".*\.warc(\.gz)?")
_INDEX_NAME = re.compile(r".*\.cdxj?(\.gz)?")
_INDEX_SCHEMA = (
    "package string, url string, timestamp string, offset bigint, length bigint"
)
_RECORD_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "original_id": "warc-refers-to",
}


def list_packages(spark: SparkSession, directory: str) -> DataFrame:
    """List `package` URIs from a directory's manifest, falling back to its .wacz and .zip files."""
    file_system, manifest_path = resolve_hadoop_path(spark, f"{directory}/manifest")
    if file_system.exists(manifest_path):
        uri = F.concat(F.lit(f"{qualify_uri(spark, directory)}/"), "name")
        return spark.read.parquet(f"{directory}/manifest").select(uri.alias("package"))
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(directory)
    )
    return files.selectExpr("_metadata.file_path AS package")


def read_index(packages: DataFrame) -> DataFrame:
    """Return each indexed record's `package`, `url`, `timestamp`, and byte `offset` and `length`.

    An archive that no index references is scanned once to list all its records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for uri in chain.from_iterable(
            batch["package"].to_pylist() for batch in batches
        ):
            with open_file(uri) as source:
                for entries in batched(_index_entries(source, uri), ENTRIES_PER_BATCH):
                    yield {
                        name: [entry[name] for entry in entries] for name in entries[0]
                    }

    return map_partitions(
        repartition_by_file(packages.select("package")), read_partition, _INDEX_SCHEMA
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the WARC record for each index row, with its HTTP body as `payload`.

    The other columns are `record_id`, `record_type`, `url`, `date`, `page_id` (null unless it is
    numeric) and `original_id`, the record that a revisit refers to.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for uri, package_entries in groupby(entries, itemgetter("package")):
            with open_file(uri) as source:
                for ranges in _coalesce_ranges(package_entries):
                    yield _fetch_records(source, ranges)

    partitioned = index.select("package", "offset", "length").repartition(
        get_shuffle_partitions(index.sparkSession),
        "package",
        F.expr(f"offset div {SPAN_BYTES}"),
    )
    schema = ", ".join(f"{name} string" for name in _RECORD_FIELDS) + ", payload binary"
    records = map_partitions(
        partitioned.sortWithinPartitions("package", "offset"), read_partition, schema
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its original record, whose `page_id` becomes `refers_to`.

    Pass `payload` for the content itself, or columns derived from it to shuffle less data. They are
    set to null if the original is not in `records`. All other records keep their own values.
    """
    is_revisit = "record_type <=> 'revisit'"
    source_id = F.expr(f"coalesce(if({is_revisit}, original_id, record_id), '')")
    keyed = write_scratch_table(records.withColumn("_source", source_id))
    values_sql = (
        f"if({is_revisit} OR _source = '', NULL, struct(page_id, {', '.join(columns)}))"
    )
    with_originals = with_group_totals(
        keyed, ["_source"], ["record_id", "page_id"], _values=("max", values_sql)
    )
    resolved = {
        name: F.expr(f"if({is_revisit}, _values.{name}, {name})") for name in columns
    }
    refers_to = F.expr(f"if({is_revisit}, _values.page_id, NULL)")
    return with_originals.withColumns(resolved | {"refers_to": refers_to}).drop(
        "_source", "_values"
    )


def _index_entries(source: pa.NativeFile, uri: str) -> Iterator[dict]:
    members = read_directory(source)
    archives = _locate_archives(source, members, uri)
    unindexed = dict(archives)

    def resolve_entry(entry: IndexEntry) -> dict:
        start, size = archives.get(_base_name(entry.filename), (0, 0))
        if not 0 <= entry.offset < entry.offset + entry.length <= size:
            raise ValueError(f"{uri} has no stored archive member that holds {entry}")
        byte_range = {"offset": start + entry.offset, "length": entry.length}
        return {
            "package": uri,
            "url": entry.url,
            "timestamp": entry.timestamp,
            **byte_range,
        }

    for member in members:
        if _INDEX_NAME.fullmatch(member.name):
            for entry in parse_index(
                stream_member(source, member), member.name.endswith(".gz")
            ):
                unindexed.pop(_base_name(entry.filename), None)
                yield resolve_entry(entry)
    for name, (start, size) in unindexed.items():
        yield from map(
            resolve_entry, _scan_archive(source.get_stream(start, size), name)
        )


def _locate_archives(
    source: pa.NativeFile, members: list[ZipMember], uri: str
) -> dict[str, tuple[int, int]]:
    """Map each archive's base name, as referenced by indexes, to its data offset and size."""
    archives = {}
    for member in members:
        if _ARCHIVE_NAME.fullmatch(name := _base_name(member.name)):
            if member.method != STORED:
                raise ValueError(
                    f"{uri} compresses {name}, so it cannot be read by ranges"
                )
            if name in archives:
                raise ValueError(f"{uri} has two archives called {name}")
            archives[name] = read_data_offset(source, member), member.size
    return archives


def _scan_archive(archive: pa.NativeFile, name: str) -> Iterator[IndexEntry]:
    stream = io.BufferedReader(pa.BufferedInputStream(archive, REQUEST_BYTES))
    for fields, offset, length in scan_records(stream):
        timestamp = re.sub(r"\..*|\D", "", fields.get("warc-date", "")) or None
        yield IndexEntry(name, fields.get("warc-target-uri"), timestamp, offset, length)


def _base_name(path: str) -> str:
    return path.rpartition("/")[2]


def _coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[tuple[int, int]]]:
    """Group nearby byte ranges into one list per request. Entries must be sorted by offset."""
    ranges = []
    for entry in entries:
        start = entry["offset"]
        stop = entry["offset"] + entry["length"]
        if ranges and (
            stop - ranges[0][0] > REQUEST_BYTES or start - ranges[-1][1] > MAX_GAP_BYTES
        ):
            yield ranges
            ranges = []
        ranges.append((start, stop))
    yield ranges


def _fetch_records(source: pa.NativeFile, ranges: list[tuple[int, int]]) -> Columns:
    base_offset = ranges[0][0]
    data = source.read_at(max(stop for _, stop in ranges) - base_offset, base_offset)
    try:
        records = [
            decode_record(data[start - base_offset : stop - base_offset])
            for start, stop in ranges
        ]
    except (zlib.error, KeyError) as error:
        raise ValueError(
            f"Damaged WARC record at or after byte {base_offset}"
        ) from error
    columns = {
        column: [fields.get(name) for fields, _ in records]
        for column, name in _RECORD_FIELDS.items()
    }
    return columns | {"payload": [payload for _, payload in records]}
