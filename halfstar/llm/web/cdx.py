"""Parse web archive indexes: CDXJ, with a JSON object per line, and the older tabular CDX."""

import json
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from halfstar.llm.web.warc import GZIP_WBITS

# Maps each `IndexEntry` field to its letter code in the CDX header line.
_FIELD_LETTERS = {
    "filename": "g",
    "url": "a",
    "timestamp": "b",
    "offset": "V",
    "length": "S",
}


class IndexEntry(NamedTuple):
    """A capture and the byte range of its record in the archive `filename`."""

    filename: str
    url: str | None
    timestamp: str | None
    offset: int
    length: int


def parse_index(chunks: Iterable[bytes], is_gzipped: bool) -> Iterator[IndexEntry]:
    """The entries of an index of either kind. One that locates no record raises ValueError."""
    header = None
    for line in _iter_lines(_gunzip(chunks) if is_gzipped else chunks):
        if line.startswith("CDX "):
            header = line.split()[1:]
        elif line and not line.startswith("!"):
            try:
                yield _parse_line(line, header)
            except (KeyError, ValueError) as error:
                raise ValueError(
                    f"This line of an index locates no record: {line}"
                ) from error


def _parse_line(line: str, header: list[str] | None) -> IndexEntry:
    if header:
        values_by_letter = dict(zip(header, line.split(" "), strict=True))
        fields = {
            name: values_by_letter[letter] for name, letter in _FIELD_LETTERS.items()
        }
    else:
        _, timestamp, json_block = line.split(" ", 2)
        fields = json.loads(json_block) | {"timestamp": timestamp}
    byte_range = int(fields["offset"]), int(fields["length"])
    return IndexEntry(
        fields["filename"], fields.get("url"), fields["timestamp"], *byte_range
    )


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[str]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (line.strip().decode() for line in lines)
    yield partial_line.strip().decode()
