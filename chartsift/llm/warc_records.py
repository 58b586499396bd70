"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 16 * 1024


class Record(NamedTuple):
    # Byte range of the record's gzip member within the file.
    offset: int
    length: int
    # Header names are lowercased.
    headers: dict[str, str]
    block: bytes


def compress(data: bytes) -> bytes:
    return zlib.compress(data, level=3, wbits=_GZIP)


def encode_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return compress(
        encode_message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )


def parse_headers(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Return the headers and body offset of the message at ``start``."""
    end = data.index(_BLANK_LINE, start)
    fields = (
        line.partition(":")
        for line in data[start:end].decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, end + len(
        _BLANK_LINE
    )


def decode_records(archive: memoryview) -> Iterator[Record]:
    """Yield the records of a gzipped WARC file. Raises ``ValueError`` or ``zlib.error`` if it is corrupt."""
    offset = 0
    while offset < len(archive):
        data, length = _inflate_member(archive, offset)
        start = 0
        while start < len(data):
            if not data.startswith(b"WARC/", start):
                raise ValueError(f"no WARC record at offset {offset}")
            headers, body_start = parse_headers(data, start)
            body_end = body_start + int(headers.get("content-length", ""))
            if body_end < body_start or not data.startswith(_BLANK_LINE, body_end):
                raise ValueError(f"the record at offset {offset} has the wrong length")
            yield Record(offset, length, headers, data[body_start:body_end])
            start = body_end + len(_BLANK_LINE)
        offset += length


def _inflate_member(archive: memoryview, offset: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    end = offset
    while not decompressor.eof:
        if end == len(archive):
            raise ValueError(f"the file ends inside the record at offset {offset}")
        chunk = archive[end : end + _READ_CHUNK_BYTES]
        parts.append(decompressor.decompress(chunk))
        end += len(chunk)
    return b"".join(parts), end - len(decompressor.unused_data) - offset
