"""Serialization and parsing of WARC 1.1 records, with recovery from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE)
_HEADER = re.compile(
    _VERSION_LINE + rb"((?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n"
)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_INFLATE_CHUNK_BYTES = 16 * 1024
# Limit the decompressed size of a gzip member to guard against decompression bombs.
_MAX_MEMBER_BYTES = 1024**3


class Record(NamedTuple):
    """A validated WARC record. ``fields`` holds its header fields, keyed by lowercase name."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record. ``reason`` is the first validation error in the range."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block length and digest. Fields set to None are omitted."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (fields | block_fields).items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def scan_records(archive: bytes, inflated: bool = False) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzip archive, and the gaps between them, in order.

    After a validation error, the search for a gzip member or version line resumes at the next
    byte, so an incorrect length cannot cause later records to be skipped. Entries inside a gzip
    member are reported with the member's offset and length.
    """
    position, gap = 0, None
    while position < len(archive):
        is_gzip_member = not inflated and archive.startswith(_GZIP_MAGIC, position)
        try:
            entries, end = (_read_member if is_gzip_member else _read_record)(
                archive, position
            )
        except _CorruptRecordError as error:
            gap = gap or Gap(position, 0, str(error))
            start = _RECORD_START_PATTERN.search(archive, position + 1)
            position = start.start() if start else len(archive)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from entries
        position, gap = end, None
    if gap:
        yield gap._replace(length=position - gap.offset)


def _read_member(archive: bytes, start: int) -> tuple[Iterator[Record | Gap], int]:
    decompressor, content, end = (
        zlib.decompressobj(16 + zlib.MAX_WBITS),
        bytearray(),
        start,
    )
    while not decompressor.eof:
        chunk = archive[end : end + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("gzip member is cut off")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptRecordError("gzip member is corrupt") from None
        if len(content) > _MAX_MEMBER_BYTES:
            raise _CorruptRecordError("gzip member is too large")
        end += len(chunk) - len(decompressor.unused_data)
    entries = scan_records(bytes(content), inflated=True)
    return (entry._replace(offset=start, length=end - start) for entry in entries), end


def _read_record(archive: bytes, start: int) -> tuple[list[Record], int]:
    header = _HEADER.match(archive, start)
    if not header:
        raise _CorruptRecordError("no valid header")
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip() for name, value in (x.split(":", 1) for x in lines)
    }
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("a required field is missing")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("length is no number")
    end = header.end() + int(fields["content-length"])
    if not archive.startswith(BLANK_LINE, end):
        raise _CorruptRecordError("block does not end at its length")
    block = archive[header.end() : end]
    algorithm, _, digest = fields.get("warc-block-digest", "").upper().partition(":")
    if algorithm == "SHA1" and len(digest) == 32 and digest != sha1_base32(block):
        raise _CorruptRecordError("block digest differs")
    end += len(BLANK_LINE)
    return [Record(start, end - start, fields, block)], end
