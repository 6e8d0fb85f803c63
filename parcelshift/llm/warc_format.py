"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Mapping
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_LINES = re.compile(rb"WARC/1\.\d\r\n(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*+")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_READ_BYTES = 4096
_INFLATE_BYTES = 1 << 20

ReadAt = Callable[[int, int], bytes]


def base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding control characters in field values."""
    lines = [
        f"{name}: "
        + re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), str(value))
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return b"".join(
        ("\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE)
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's fields, keyed by lowercase name, and its payload (the block without any HTTP header)."""
    header, _, block = record[: -len(BLANK_LINE)].partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(BLANK_LINE)[2] if is_http else block


def plain_record_end(read: ReadAt, offset: int) -> int | None:
    """Return the end offset of the candidate record at ``offset``, or None if no complete record starts there."""
    read_size = _READ_BYTES
    while header := _HEADER_LINES.match(buffer := read(offset, read_size)):
        if buffer.startswith(b"\r\n", header.end()) and (
            length_match := _CONTENT_LENGTH.search(header[0])
        ):
            block_end = offset + header.end() + 2 + int(length_match[1])
            return (
                block_end + len(BLANK_LINE)
                if read(block_end, len(BLANK_LINE)) == BLANK_LINE
                else None
            )
        if len(buffer) < read_size or b"\n" in buffer[header.end() :]:
            break
        read_size *= 4
    return None


def gzip_record_end(read: ReadAt, offset: int) -> int | None:
    """Return the end offset of the candidate gzip member at ``offset``, or None if it is invalid or not WARC data."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    prefix = b""
    while not decompressor.eof:
        if not (data := decompressor.unconsumed_tail):
            data = read(offset, _READ_BYTES)
            offset += len(data)
        try:
            inflated = decompressor.decompress(data, _INFLATE_BYTES)
        except zlib.error:
            return None
        prefix += inflated[: len(PLAIN_MAGIC) - len(prefix)]
        if not data or not PLAIN_MAGIC.startswith(prefix):
            return None
    return offset - len(decompressor.unused_data) if prefix == PLAIN_MAGIC else None
