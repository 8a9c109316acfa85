"""Encode, decode and scan WARC (ISO 28500) response and revisit records."""

import re
import zlib
from collections.abc import Iterator, Mapping
from io import BufferedReader

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so that it can be read independently."""
    lines = [
        "WARC/1.1",
        *map(": ".join, fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = _RECORD_END.join(["\r\n".join(lines).encode(), block, b""])
    return zlib.compress(record, level=3, wbits=GZIP_WBITS)


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Decode a plain or gzipped record into header fields (keyed by lowercase name) and payload."""
    record = zlib.decompress(data, GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
    fields, rest = _split_message(record)
    if not record.startswith(b"WARC/") or len(rest) < int(fields["content-length"]):
        raise ValueError("Not a complete WARC record")
    block = rest[: int(fields["content-length"])]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, block
    headers, body = _split_message(block)
    is_chunked = "chunked" in headers.get("transfer-encoding", "").lower()
    return fields, _decode_chunked_body(body) if is_chunked else body


def scan_records(stream: BufferedReader) -> Iterator[tuple[dict[str, str], int, int]]:
    """Yield the header fields, offset and stored length of each plain or gzipped record."""
    offset = 0
    while first_byte := stream.peek()[:1]:
        skip_record = (
            _skip_gzipped if GZIP_MAGIC.startswith(first_byte) else _skip_plain
        )
        try:
            fields, length = skip_record(stream)
        except (zlib.error, KeyError, EOFError) as error:
            raise ValueError(
                f"Damaged WARC record at byte {offset} of an archive"
            ) from error
        yield fields, offset, length
        offset += length


def _skip_gzipped(stream: BufferedReader) -> tuple[dict[str, str], int]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    head = b""
    compressed_size = 0
    raw_size = 0
    while not decompressor.eof:
        if not (chunk := stream.peek()):
            raise EOFError
        decompressed = decompressor.decompress(chunk)
        compressed_size += len(stream.read(len(chunk) - len(decompressor.unused_data)))
        raw_size += len(decompressed)
        if _RECORD_END not in head:
            head += decompressed
    fields, rest = _split_message(head)
    if raw_size > len(head) - len(rest) + int(fields["content-length"]) + len(
        _RECORD_END
    ):
        raise ValueError("Records that were gzipped together cannot be read by ranges")
    return fields, compressed_size


def _skip_plain(stream: BufferedReader) -> tuple[dict[str, str], int]:
    head = b""
    while (line := stream.readline()).strip():
        head += line
    fields, _ = _split_message(head)
    length = len(head) + len(line) + len(stream.read(int(fields["content-length"])))
    while stream.peek()[:1] in (b"\r", b"\n"):
        length += len(stream.readline())
    return fields, length


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message at the first blank line into header fields and body. Skip the start line."""
    separator = _BLANK_LINE.search(message)
    head = re.sub(
        r"\r?\n[ \t]+", " ", message[: separator.start()].decode(errors="replace")
    )
    pairs = (line.partition(":") for line in head.split("\n")[1:])
    return {name.lower(): value.strip(" \t\r") for name, _, value in pairs}, message[
        separator.end() :
    ]


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding, or return the body unchanged if it does not parse.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        pos = size_match.end() + int(size_match[1], 16)
        if pos == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : pos])
        pos = min(pos, len(body))
    return body
