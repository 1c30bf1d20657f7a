"""Serialize, parse and validate WARC records (ISO 28500), and resynchronize after corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

from scoreloom.llm.files import FileReader

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
MAX_HEADER_BYTES = 1 << 22
MAX_RECORD_BYTES = 1 << 29

_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START_PATTERN = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_STEP_BYTES, _OVERLAP_BYTES = 1 << 14, 16


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record. The message names the check that failed."""


class Record(NamedTuple):
    """A WARC record, with header ``fields`` keyed by lowercase name and a content ``block``."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block without any leading HTTP headers."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class FileSegment(NamedTuple):
    """A file's byte range ``[start, end)``: a valid ``record``, or a corrupt gap with the ``fault`` at its start."""

    start: int
    end: int
    record: Record | None
    fault: str | None


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length to the given header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": str(len(block)),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def salvage_records(
    file: FileReader, start: int, end: int, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[FileSegment]:
    """Yield the records that start in ``[start, end)``, along with any corrupt gaps that follow them.

    The file may be uncompressed, gzipped or mixed. After a validation failure, each subsequent gzip header and version
    line is tried until one passes all checks. A split that starts mid-file finds its first record the same way; the
    preceding bytes belong to the previous split.
    """
    end = min(end, file.size)
    offset = _find_next_valid_offset(file, start, end, max_record_bytes) if start else 0
    is_in_split = offset < end
    while is_in_split and offset < file.size:
        try:
            records, next_offset = _read_at(file, offset, max_record_bytes)
        except CorruptRecordError as error:
            next_offset = _find_next_valid_offset(
                file, offset + 1, file.size, max_record_bytes
            )
            yield FileSegment(offset, next_offset, None, str(error))
        else:
            if is_in_split := offset < end:
                yield from (
                    FileSegment(offset, next_offset, record, None) for record in records
                )
        offset = next_offset


def _find_next_valid_offset(
    file: FileReader, start: int, end: int, max_bytes: int
) -> int:
    for chunk_start in range(start, end, _STEP_BYTES):
        for match in _RECORD_START_PATTERN.finditer(
            file.read(chunk_start, _STEP_BYTES + _OVERLAP_BYTES)
        ):
            if match.start() < min(_STEP_BYTES, end - chunk_start):
                with suppress(CorruptRecordError):
                    _read_at(file, chunk_start + match.start(), max_bytes)
                    return chunk_start + match.start()
    return end


def _read_at(file: FileReader, offset: int, max_bytes: int) -> tuple[list[Record], int]:
    """Read the uncompressed record or gzip member at ``offset`` and return the records and end offset."""
    if file.read(offset, len(GZIP_MAGIC)) != GZIP_MAGIC:
        record, end_offset = _parse_record(file.read, offset, max_bytes)
        return [record], end_offset
    content, end_offset = _inflate(file, offset, max_bytes)
    records, position = [], 0
    while position < len(content) or not records:
        record, position = _parse_record(
            lambda start, length: content[start : start + length], position, max_bytes
        )
        records.append(record)
    return records, end_offset


def _inflate(file: FileReader, offset: int, max_bytes: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    chunks = []
    size = 0
    while not decompressor.eof:
        if not (compressed := file.read(offset, _STEP_BYTES)):
            raise CorruptRecordError("truncated")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error:
            raise CorruptRecordError("bad_gzip") from None
        offset = offset + len(compressed)
        size = size + len(chunks[-1])
        if size > max_bytes:
            raise CorruptRecordError("too_large")
    return b"".join(chunks), offset - len(decompressor.unused_data)


def _parse_record(
    read: Callable[[int, int], bytes], offset: int, max_bytes: int
) -> tuple[Record, int]:
    fields, block_start = _parse_header(read, offset)
    length = int(fields["content-length"])
    if (terminator := read(block_start + length, len(BLANK_LINE))) != BLANK_LINE:
        raise CorruptRecordError(
            "truncated" if len(terminator) < len(BLANK_LINE) else "bad_length"
        )
    if length > max_bytes:
        raise CorruptRecordError("too_large")
    record = Record(fields, read(block_start, length))
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], record.block)
    elif (
        fields["warc-type"] in ("response", "resource")
        and "warc-truncated" not in fields
    ):
        _check_digest(fields.get("warc-payload-digest", ""), record.payload())
    return record, block_start + length + len(BLANK_LINE)


def _parse_header(
    read: Callable[[int, int], bytes], offset: int
) -> tuple[dict[str, str], int]:
    buffer = read(offset, _STEP_BYTES)
    if not (version_match := _VERSION_LINE.match(buffer)):
        raise CorruptRecordError("no_record_start")
    if BLANK_LINE not in buffer:
        buffer = read(offset, MAX_HEADER_BYTES)
    if (header_size := buffer.find(BLANK_LINE)) < 0:
        raise CorruptRecordError("bad_header")
    fields = {}
    for line in re.sub(
        r"\r\n[ \t]+",
        " ",
        buffer[version_match.end() : header_size].decode(errors="replace"),
    ).split("\r\n"):
        name, colon, value = line.partition(":")
        # A duplicate required field indicates a truncated header that runs into the next record's header.
        if not colon or (name.lower() in fields and name.lower() in _REQUIRED_FIELDS):
            raise CorruptRecordError("bad_header")
        fields[name.lower()] = value.strip()
    if not _REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    return fields, offset + header_size + len(BLANK_LINE)


def _check_digest(digest_header: str, content: bytes) -> None:
    algorithm, _, expected_digest = digest_header.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError("bad_digest")
