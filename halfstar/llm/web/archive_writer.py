"""Write web pages as WARC records in ZIP packages, using the WACZ layout.

A package contains one uncompressed member of gzipped records, a CDXJ index of their offsets, a page
list and `datapackage.json`. Each task writes its own packages. The Parquet table `manifest` lists
the packages written by successful task attempts.
"""

import base64
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.files import task_attempt_uri, create_file, qualify_uri
from halfstar.llm.groups import with_group_totals
from halfstar.llm.tables import deduplicate_by_id, select_pages
from halfstar.llm.tasks import Columns, map_partitions, slice_batches
from halfstar.llm.web.warc import REVISIT_PROFILE, encode_record
from halfstar.sources.scratch import write_scratch_table

# For a smaller payload, a revisit record would save too little space to justify a second read.
MIN_REVISIT_BYTES = 1000

# Roll over to a new package at either limit. Each package's index is sorted in memory.
MAX_PACKAGE_BYTES = 2**30
MAX_PACKAGE_RECORDS = 100_000

ARCHIVE_NAME = "data.warc.gz"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"(?:\w+://(?:www\.)?([^/?#]*))?([^#]*)")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_package_bytes: int = MAX_PACKAGE_BYTES,
) -> None:
    """Write one WARC record per page to a new `output_dir`, dated `captured_at` (default: now).

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the largest `page_id` gets a response record and the rest
    get revisit records. Whitespace and control characters in URLs are percent-encoded, and a
    missing URL becomes `urn:page:<page_id>`.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest html.
    Long pages are not truncated, other columns are ignored, and empty input produces no packages.
    """
    output_uri = qualify_uri(pages.sparkSession, output_dir)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    unique_pages = deduplicate_by_id(
        select_pages(pages), "page_id", prefer=("html", "url")
    )
    captures = unique_pages.selectExpr("page_id", "url", "binary(html) AS payload")
    with_originals = captures.join(
        _find_revisits(captures, min_revisit_bytes), "page_id", "left"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        for first_row in rows:
            uri = task_attempt_uri(output_uri, ".wacz")
            with create_file(uri) as sink, zipfile.ZipFile(sink, "w") as zip_file:
                _PackageWriter(zip_file, output_uri, capture_time).fill(
                    chain([first_row], rows), max_package_bytes
                )
            yield {"name": [uri.rpartition("/")[2]]}

    map_partitions(with_originals, write_partition, "name string").write.parquet(
        f"{output_dir}/manifest"
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's `page_id` and `original`, shuffling digests rather than payloads."""
    candidates = captures.filter(f"length(payload) >= {min_bytes}")
    digests = write_scratch_table(
        candidates.selectExpr("page_id", "url", "unhex(sha2(payload, 256)) digest")
    )
    max_page_agg = ("max", "struct(page_id, url)")
    grouped = with_group_totals(digests, ["digest"], ["page_id"], original=max_page_agg)
    return write_scratch_table(
        grouped.filter("page_id != original.page_id").select("page_id", "original")
    )


class _PackageWriter:
    """Writer for a single WACZ package."""

    def __init__(
        self, zip_file: zipfile.ZipFile, collection_uri: str, capture_time: datetime
    ):
        self._container = zip_file
        self._namespace = uuid.uuid5(uuid.NAMESPACE_URL, collection_uri)
        self._date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
        self._timestamp = f"{capture_time:%Y%m%d%H%M%S}"
        self._index, self._resources = [], []
        self._pages = [
            {"format": "json-pages-1.0", "id": "pages", "title": "All pages"}
        ]

    def fill(self, captures: Iterator[dict], max_bytes: int) -> None:
        """Write captures until the package is full or the input is exhausted, then add metadata."""
        self._add(
            f"archive/{ARCHIVE_NAME}",
            self._records(captures, max_bytes),
            zipfile.ZIP_STORED,
        )
        self._add("indexes/index.cdxj", sorted(self._index))
        self._add(
            "pages/pages.jsonl",
            (f"{json.dumps(page)}\n".encode() for page in self._pages),
        )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": self._resources,
        }
        self._add("datapackage.json", [json.dumps(descriptor, indent=2).encode()])

    def _add(
        self,
        path: str,
        chunks: Iterable[bytes],
        compression: int = zipfile.ZIP_DEFLATED,
    ) -> None:
        entry = zipfile.ZipInfo(path)
        digest = hashlib.sha256()
        entry.compress_type = compression
        with self._container.open(entry, "w", force_zip64=True) as member:
            for chunk in chunks:
                member.write(chunk)
                digest.update(chunk)
        metadata = {"hash": f"sha256:{digest.hexdigest()}", "bytes": entry.file_size}
        self._resources.append(
            {"name": path.rpartition("/")[2], "path": path, **metadata}
        )

    def _records(self, captures: Iterator[dict], max_bytes: int) -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            fields, block = self._describe(**capture)
            record = encode_record(fields, block)
            url = fields["WARC-Target-URI"]
            entry = {
                "url": url,
                "mime": "warc/revisit" if capture["original"] else "text/html",
                "status": "200",
                "digest": fields["WARC-Payload-Digest"],
                "filename": ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            self._index.append(
                f"{_surt_key(url)} {self._timestamp} {json.dumps(entry)}\n".encode()
            )
            self._pages.append(
                {"id": fields["WARC-Page-ID"], "url": url, "ts": self._date}
            )
            yield record
            offset += len(record)
            if offset >= max_bytes or len(self._index) >= MAX_PACKAGE_RECORDS:
                return

    def _describe(
        self, page_id: int, url: str | None, payload: bytes, original: dict | None
    ) -> tuple[dict[str, str], bytes]:
        """Build a capture's WARC fields and content block (HTTP headers only for a revisit)."""
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": self._record_id(page_id),
            "WARC-Date": self._date,
            "WARC-Target-URI": _target_uri(page_id, url),
            "WARC-Page-ID": str(page_id),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n"
        ).encode()
        if not original:
            return fields, http_headers + payload
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = self._record_id(original["page_id"])
        fields["WARC-Refers-To-Target-URI"] = _target_uri(**original)
        fields["WARC-Refers-To-Date"] = self._date
        return fields, http_headers

    def _record_id(self, page_id: int) -> str:
        return f"<{uuid.uuid5(self._namespace, str(page_id)).urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), url or f"urn:page:{page_id}"
    )


def _surt_key(url: str) -> str:
    """Convert a URL to SURT form (host labels reversed), the sort key of CDXJ indexes."""
    host, path = _HOST_AND_PATH.match(url.lower()).groups()
    return (
        f"{','.join(reversed(host.split('.')))}){path or '/'}" if host else url.lower()
    )
