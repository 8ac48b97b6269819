"""Serialize and parse WARC records (ISO 28500), one gzip member each, and locate them from any file offset."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

# The gzip magic number followed by the compression method byte for deflate.
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
# Maximum data size of a single stored (uncompressed) deflate block.
MAX_STORED_BLOCK_BYTES = 2**16 - 1

READ_BYTES = 2**20
INFLATE_BYTES = 2**13
BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a complete, valid record is not found at the expected offset."""


@dataclass(frozen=True)
class Record:
    """A WARC record with its byte range in the file and its header fields, keyed by lowercase name."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def pack_record(fields: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Serialize and compress a record, omitting null fields and percent-encoding control characters in the rest."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    )
    header = "\r\n".join(
        ["WARC/1.1", *escaped, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header, BLANK_LINE, block, BLANK_LINE]), level, GZIP_WBITS
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields and body, skipping the start line."""
    header, _, body = message.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def read_records_in_range(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records that start in a byte range, even if they extend past its end.

    Adjacent ranges neither duplicate nor skip records.
    """
    boundaries = (
        offset
        for offset in _find_magic_offsets(file, start, end)
        if _is_record_boundary(file, offset)
    )
    first_offset = next(boundaries, None) if start else 0
    if first_offset is None:
        return
    for record in _read_records_from(file, first_offset):
        yield record
        if record.end >= end:
            # The next range's reader cannot tell corruption near its start from a false match, so report it here.
            _validate_record_chain(file, record.end)
            return


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
        )


def _is_record_boundary(file: BinaryIO, offset: int) -> bool:
    try:
        _validate_record_chain(file, offset)
    except CorruptArchiveError:
        return False
    return True


def _validate_record_chain(file: BinaryIO, offset: int) -> None:
    """Raise unless consecutive valid records from `offset` span more than a stored deflate block or reach EOF.

    A single valid record may be a false positive, because a crawled archive can be embedded verbatim in another
    record. A sequence of embedded records, however, breaks at the end of the stored block.
    """
    for record in _read_records_from(file, offset):
        if record.end - offset > MAX_STORED_BLOCK_BYTES:
            return


def _read_records_from(file: BinaryIO, offset: int) -> Iterator[Record]:
    file.seek(offset)
    buffer, position = memoryview(b""), offset
    while buffer := buffer or memoryview(file.read(READ_BYTES)):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            if not (buffer := buffer or memoryview(file.read(READ_BYTES))):
                raise CorruptArchiveError(f"the record at byte {offset} is cut off")
            try:
                content += decompressor.decompress(chunk := buffer[:INFLATE_BYTES])
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"no gzip member at byte {offset}: {error}"
                ) from error
            if not b"WARC/".startswith(content[:5]):
                raise CorruptArchiveError(f"no WARC header at byte {offset}")
            consumed_bytes = len(chunk) - len(decompressor.unused_data)
            buffer = buffer[consumed_bytes:]
            position = position + consumed_bytes
        yield _parse_record(bytes(content), offset, position)
        offset = position


def _parse_record(content: bytes, offset: int, end: int) -> Record:
    fields, body = split_message(content)
    length = fields.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or "warc-type" not in fields
        or body[int(length) :] != BLANK_LINE
    ):
        raise CorruptArchiveError(
            f"the gzip member at byte {offset} is not one whole WARC record"
        )
    return Record(offset, end, fields, body[: int(length)])
