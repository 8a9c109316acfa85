"""List and read the members of a ZIP or ZIP64 archive using byte-range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 2**20

# (signature, struct layout) for each ZIP record type. Unused fields are skipped as padding.
_END_RECORD = b"PK\x05\x06", struct.Struct("<4s6xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_END_RECORD = b"PK\x06\x06", struct.Struct("<4s28xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4s4xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_UTF_8_FLAG = 0x800


class ZipMember(NamedTuple):
    """Central directory metadata for one archive member."""

    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_offset: int


def read_directory(source: pa.NativeFile) -> list[ZipMember]:
    """Return all archive members. Raises ValueError for a truncated or invalid ZIP file."""
    n_members, directory_size, directory_offset = _locate_directory(source)
    directory = source.read_at(directory_size, directory_offset)
    pos = 0
    members = []
    for _ in range(n_members):
        fields = _unpack(_CENTRAL_HEADER, directory, pos)
        (
            flags,
            method,
            crc32,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = fields
        name_start = pos + _CENTRAL_HEADER[1].size
        extra_start = name_start + name_len
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF_8_FLAG else "cp437"
        )
        extra = directory[extra_start : extra_start + extra_len]
        members.append(
            ZipMember(
                name,
                method,
                crc32,
                *_resolve_zip64_fields((size, stored_size, header_offset), extra),
            )
        )
        pos = extra_start + extra_len + comment_len
    return members


def read_data_offset(source: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Its local and central headers may differ in length."""
    header_size = _LOCAL_HEADER[1].size
    name_len, extra_len = _unpack(
        _LOCAL_HEADER, source.read_at(header_size, member.header_offset)
    )
    return member.header_offset + header_size + name_len + extra_len


def stream_member(source: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield uncompressed chunks of a stored or deflated member, then verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    start = read_data_offset(source, member)
    stop, checksum = start + member.stored_size, 0
    decompress = (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress
        if member.method == DEFLATED
        else bytes
    )
    for offset in range(start, stop, CHUNK_BYTES):
        chunk = decompress(source.read_at(min(CHUNK_BYTES, stop - offset), offset))
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.crc32:
        raise ValueError(f"{member.name} does not match its checksum")


def _locate_directory(source: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    (signature, end_layout), (locator_signature, locator_layout) = (
        _END_RECORD,
        _ZIP64_LOCATOR,
    )
    tail_size = min(
        source.size(), locator_layout.size + end_layout.size + _MAX_COMMENT_BYTES
    )
    tail = source.read_at(tail_size, source.size() - tail_size)

    # The archive comment may contain the signature, so require the record's comment to end at EOF.
    pos = max(0, len(tail) - end_layout.size + len(signature))
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        *directory_info, comment_len = _unpack(_END_RECORD, tail, pos)
        if pos + end_layout.size + comment_len == len(tail):
            locator_pos = pos - locator_layout.size
            if locator_pos < 0 or not tail.startswith(locator_signature, locator_pos):
                return tuple(directory_info)
            (offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_pos)
            return _unpack(
                _ZIP64_END_RECORD, source.read_at(_ZIP64_END_RECORD[1].size, offset)
            )
    raise ValueError("No end of a central directory: not a complete ZIP file")


def _resolve_zip64_fields(fields: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace fields that overflow 32 bits with their values from the ZIP64 extra field."""
    pos, zip64_values = 0, iter(())
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, pos + 4))
        pos += 4 + size
    return [
        next(zip64_values, field) if field == _ZIP64_SENTINEL else field
        for field in fields
    ]


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise ValueError(f"Damaged ZIP file: expected the record {signature!r}")
    return layout.unpack_from(data, offset)[1:]
