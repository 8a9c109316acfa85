"""Test that WARC records round-trip through ZIP packages. All pages and URLs are synthetic."""

import gzip
import hashlib
import io
import json
import random
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from halfstar.llm.web.archive_reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from halfstar.llm.web.archive_writer import write_archives
from halfstar.llm.web.queries import archived_pages
from halfstar.llm.web.warc import decode_record, encode_record
from halfstar.llm.web.zip_directory import (
    read_data_offset,
    read_directory,
    stream_member,
)
from tests.llm.corpora import pages, prose

LARGE, SMALL = "é" * 500, "é" * 499 + "e"
PAGES = [
    (1, "https://www.a.example/one", LARGE),
    (2**40, "https://b.example/two?x=1#top", LARGE),
    (-3, None, LARGE),
    (4, "https://a.example/small", SMALL),
    (5, "https://a.example/small", SMALL),
    (6, "https://a.example/é x\r\nWARC-Type: revisit", None),
    (7, "", ""),
    (
        8,
        "https://a.example/tricky",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    (9, "https://a.example/long", prose(0, 400_000)),
    *((n, f"https://c.example/{n}", prose(n % 20, 200)) for n in range(100, 160)),
]
MEMBERS = {
    "archive/é.warc": b"stored " * 300,
    "indexes/a.cdxj": b"deflated " * 300,
    "none": b"",
}

# Intentionally malformed packages, keyed by a substring of the expected error message.
RECORD = encode_record({}, b"body")
STORE = zipfile.ZIP_STORED
FAULTY_PACKAGES = {
    "compresses a.warc.gz": ({"a.warc.gz": RECORD}, zipfile.ZIP_DEFLATED),
    "two archives": ({"x/a.warc.gz": RECORD, "y/a.warc.gz": RECORD}, STORE),
    "gzipped together": (
        {"a.warc.gz": gzip.compress(2 * gzip.decompress(RECORD))},
        STORE,
    ),
    "Damaged WARC record": ({"a.warc.gz": RECORD + RECORD[:-5]}, STORE),
    "locates no record": ({"a.warc.gz": RECORD, "a.cdxj": b"x 2020 {}"}, STORE),
}


def expected_records():
    """Map each page id to its expected payload, record type and referenced response id."""
    payloads = {row[0]: (row[2] or "").encode() for row in PAGES}
    records = {}
    for page_id, payload in payloads.items():
        latest_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        is_revisit = len(payload) >= 1000 and page_id != latest_id
        records[page_id] = payload, *(
            ("revisit", latest_id) if is_revisit else ("response", None)
        )
    return records


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, data in members.items():
            compression = (
                zipfile.ZIP_DEFLATED if name.endswith(".cdxj") else zipfile.ZIP_STORED
            )
            zip_file.writestr(name, data, compression)
    return buffer.getvalue()


def read_matching_records(spark, folder, condition="true"):
    return read_records(read_index(list_packages(spark, str(folder))).filter(condition))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "a crawl"
    write_archives(pages(spark, PAGES), str(path), max_package_bytes=10_000)
    return path


@pytest.mark.parametrize("is_zip64", [False, True])
def test_reads_members_from_zip_and_zip64_directories(monkeypatch, is_zip64):
    if is_zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    content = build_zip(
        MEMBERS, comment=b"PK\x05\x06" + b"a comment that looks like the end" * 3
    )
    assert (b"PK\x06\x06" in content) == is_zip64
    source = pa.BufferReader(content)
    members = read_directory(source)
    assert {
        member.name: b"".join(stream_member(source, member)) for member in members
    } == MEMBERS
    assert content[read_data_offset(source, members[0]) :].startswith(
        MEMBERS["archive/é.warc"]
    )


def test_reads_member_at_offset_beyond_4_gib():
    gap, tail = 5 * 2**30, io.BytesIO()
    sink = SimpleNamespace(
        write=tail.write, flush=tail.flush, tell=lambda: gap + tail.tell()
    )
    with zipfile.ZipFile(sink, "w") as zip_file:
        zip_file.writestr("far", b"away" * 20_000)
    source = SimpleNamespace(
        size=sink.tell, read_at=lambda n, offset: tail.getvalue()[offset - gap :][:n]
    )
    (member,) = read_directory(source)
    assert (member.header_offset, *stream_member(source, member)) == (
        gap,
        b"away" * 20_000,
    )


@pytest.mark.parametrize(
    "content", [b"", b"no archive at all", build_zip(MEMBERS)[:-5]], ids=len
)
def test_rejects_file_without_central_directory(content):
    with pytest.raises(ValueError, match="ZIP"):
        read_directory(pa.BufferReader(content))


def test_corrupted_member_fails_checksum():
    source = pa.BufferReader(build_zip(MEMBERS).replace(b"stored", b"stolen", 1))
    with pytest.raises(ValueError, match="checksum"):
        list(stream_member(source, read_directory(source)[0]))


def test_decodes_chunked_bodies_and_folded_headers():
    headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = headers + b"2\r\nab\r\n3;x\r\n\r\nc\r\n0\r\n\r\n"
    record = encode_record(
        {"Content-Type": "application/http", "Note": "one\r\n two"}, block
    )
    for data in (record, gzip.decompress(record)):
        fields, payload = decode_record(data)
        assert (fields["note"], payload) == ("one two", b"ab\r\nc")


def test_pages_round_trip(spark, as_if_large, folder):
    # Simulate a partial file left by a task attempt on a lost executor.
    (folder / "part-00000-lost.wacz").write_bytes(b"cut short")
    rows = resolve_revisits(read_matching_records(spark, folder), "payload").collect()
    actual = {
        row.page_id: (row.payload, row.record_type, row.refers_to) for row in rows
    }
    assert actual == expected_records() and len(rows) == len(PAGES)
    urls = {row.page_id: row.url for row in rows}
    assert (urls[-3], urls[2**40]) == ("urn:page:-3", PAGES[1][1])
    assert urls[6] == "https://a.example/é%20x%0D%0AWARC-Type:%20revisit"


def test_packages_are_readable_by_standard_tools(spark, folder):
    names = [row.name for row in spark.read.parquet(str(folder / "manifest")).collect()]
    assert len(names) > 3
    for name in names:
        with zipfile.ZipFile(folder / name) as zip_file:
            for resource in json.loads(zip_file.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(zip_file.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
            assert gzip.decompress(zip_file.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1"
            )


def test_filtered_index_reads_only_matching_records(spark, folder):
    rows = resolve_revisits(
        read_matching_records(spark, folder, "url LIKE '%/one'"), "payload"
    ).collect()
    assert [(row.page_id, row.record_type, row.payload) for row in rows] == [
        (1, "revisit", None)
    ]


def test_reads_third_party_package_with_multiple_archives(spark, tmp_path):
    records = [
        encode_record({"WARC-Type": "resource"}, body) for body in (b"first", b"second")
    ]
    archives = {"a.warc.gz": records[0], "b.warc": gzip.decompress(records[1])}
    entries = (
        {"filename": name, "offset": "3", "length": len(archives[name])}
        for name in archives
    )
    lines = [
        "!meta 0 {}\n",
        *(f"example)/ 2020 {json.dumps(entry)}\n" for entry in entries),
    ]
    members = {f"archive/{name}": b"gap" + data for name, data in archives.items()}
    index = b"".join(gzip.compress(line.encode()) for line in lines)
    Path(tmp_path, "a crawl.wacz").write_bytes(
        build_zip(members | {"indexes/all.cdx.gz": index})
    )
    assert {
        row.payload for row in read_matching_records(spark, tmp_path).collect()
    } == {b"first", b"second"}


def test_scans_unindexed_archives(spark, tmp_path):
    bodies = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        random.Random(0).randbytes(3 * 2**20),
        b"last",
    ]
    fields = {"WARC-Target-URI": "urn:x", "WARC-Date": "2020-01-02T03:04:05.678Z"}
    gzipped = b"".join(encode_record(fields, body) for body in bodies)
    indexed = encode_record({}, b"listed")
    cdx_index = f" CDX N b a S V g\nx 20200102030405 urn:x {len(indexed)} 0 b.warc.gz\n".encode()
    partly_indexed = {
        "a.warc": gzip.decompress(gzipped),
        "b.warc.gz": indexed,
        "b.cdx": cdx_index,
    }
    Path(tmp_path, "partly.zip").write_bytes(build_zip(partly_indexed))
    Path(tmp_path, "unindexed.zip").write_bytes(
        build_zip({"a.warc.gz": gzipped, "none.warc": b""})
    )
    rows = read_matching_records(
        spark, tmp_path, "url = 'urn:x' AND timestamp = '20200102030405'"
    ).collect()
    assert sorted(row.payload for row in rows) == sorted([*bodies, *bodies, b"listed"])


@pytest.mark.parametrize("fault", FAULTY_PACKAGES)
def test_unreadable_records_raise_instead_of_being_skipped(spark, tmp_path, fault):
    members, compression = FAULTY_PACKAGES[fault]
    with zipfile.ZipFile(tmp_path / "faulty.zip", "w", compression) as zip_file:
        for name, data in members.items():
            zip_file.writestr(name, data)
    with pytest.raises(PythonException, match=fault):
        read_matching_records(spark, tmp_path).collect()


def test_only_revisits_resolve_to_referenced_payload(spark, tmp_path):
    fields_by_body = {
        b"page": {"WARC-Type": "response", "WARC-Record-ID": "<a>"},
        b"text": {
            "WARC-Type": "conversion",
            "WARC-Record-ID": "<b>",
            "WARC-Refers-To": "<a>",
        },
        b"same": {
            "WARC-Type": "revisit",
            "WARC-Record-ID": "<c>",
            "WARC-Refers-To": "<a>",
        },
        b"lost": {"WARC-Type": "revisit"},
        b"bare": {},
    }
    archive = b"".join(
        encode_record(fields | {"WARC-Page-ID": str(page_id)}, body)
        for page_id, (body, fields) in enumerate(fields_by_body.items())
    )
    Path(tmp_path, "mixed.zip").write_bytes(build_zip({"a.warc.gz": archive}))
    rows = (
        resolve_revisits(read_matching_records(spark, tmp_path), "payload")
        .orderBy("page_id")
        .collect()
    )
    assert [row.payload for row in rows] == [b"page", b"text", b"page", None, b"bare"]
    assert [row.refers_to for row in rows] == [None, None, 0, None, None]


def test_job_reports_full_payload_for_revisits(spark, tmp_path):
    pages(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *rest)
        for page_id, (payload, *rest) in sorted(expected_records().items())
    ]
    assert sorted(archived_pages(spark, str(tmp_path)).collect()) == expected
