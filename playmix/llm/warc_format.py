"""Serialize WARC records (ISO 28500) and recover valid records from corrupt files.

A record is never rejected for its size alone, and declared lengths are never trusted. A record larger than the read
buffer is validated in a streaming pass, then re-read into memory only if it is valid.
"""

import base64
import hashlib
import io
import itertools
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FRAMING = 16 + zlib.MAX_WBITS
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
RECORD_START = re.compile(b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES))))
BLANK_LINE = b"\r\n\r\n"

MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
CHECKED_FIELDS = MANDATORY_FIELDS | {
    "content-type",
    "warc-block-digest",
    "warc-payload-digest",
}
DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
READ_BYTES = 16 << 10


class WarcRecord(NamedTuple):
    """A validated record. ``offset`` is the file offset of the record or its gzip member."""

    offset: int
    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int
    payload_digest: str


class Gap(NamedTuple):
    """A byte range that failed validation, with the ``reason`` for the first failure.

    If ``inner_offset`` is set, the range refers to the decompressed bytes of the gzip member at ``offset``.
    """

    offset: int
    length: int
    reason: str
    inner_offset: int | None = None


class CorruptRecordError(Exception):
    """Raised when a record fails validation."""


class CorruptGzipMemberError(Exception):
    """Raised when the rest of a gzip member cannot be decompressed."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives."""
    return _base32(hashlib.sha1(data).digest())


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to the given header fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in all_fields.items())
    return b"".join([VERSION_LINES[-1], header.encode(), BLANK_LINE, block, BLANK_LINE])


class _GzipMemberReader:
    """Decompressing reader for the gzip member at a file's current position. ``seek`` discards all earlier data.

    Buffers about ``buffer_bytes`` read since the last seek. Beyond that, it saves a checkpoint to decompress from again.
    """

    def __init__(self, file: io.BufferedReader, buffer_bytes: int):
        self.file = file
        self.inflater = zlib.decompressobj(GZIP_FRAMING)
        self.buffer_bytes = buffer_bytes
        self.held = bytearray()
        self.start = 0
        self.cursor = 0
        self.bookmark, self.corrupt = None, False

    def tell(self) -> int:
        return self.start + self.cursor

    def seek(self, position: int) -> None:
        if position < self.start:
            file_position, self.inflater, self.held, self.start, self.corrupt = (
                self.bookmark
            )
            self.file.seek(file_position)
        del self.held[: position - self.start]
        self.start, self.cursor, self.bookmark = position, 0, None

    def peek(self, size: int) -> bytes:
        while len(self.held) < self.cursor + size and not self.inflater.eof:
            self._inflate()
        return bytes(self.held[self.cursor : self.cursor + size])

    def read(self, size: int) -> bytes:
        data = self.peek(size)
        self.cursor += len(data)
        return data

    def readline(self, limit: int) -> bytes:
        while (newline := self.held.find(b"\n", self.cursor, self.cursor + limit)) < 0:
            if self.inflater.eof or len(self.held) >= self.cursor + limit:
                return self.read(limit)
            self._inflate()
        return self.read(newline + 1 - self.cursor)

    def _inflate(self) -> None:
        if self.cursor > self.buffer_bytes:
            if not self.bookmark:
                self.bookmark = (
                    self.file.tell(),
                    self.inflater.copy(),
                    self.held,
                    self.start,
                    self.corrupt,
                )
            self.held, self.start, self.cursor = (
                self.held[self.cursor :],
                self.tell(),
                0,
            )
        compressed = self.inflater.unconsumed_tail or self.file.read(READ_BYTES)
        try:
            self.held += self.inflater.decompress(compressed, READ_BYTES)
        except zlib.error:
            self.corrupt = True
        if self.corrupt or not compressed:
            raise CorruptGzipMemberError(
                "gzip member is corrupt" if self.corrupt else "gzip member is cut off"
            )
        if self.inflater.eof:
            self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)


Stream = io.BufferedReader | _GzipMemberReader


def salvage_records(
    stream: Stream,
    buffer_bytes: int,
    start: int = 0,
    stop: float = math.inf,
    largest_kept: float = math.inf,
) -> Iterator[WarcRecord | Gap]:
    """Yield the valid records of a plain or gzipped file and the gaps between them, in file order.

    After a validation failure, scanning resumes at the next byte rather than at the corrupt record's declared end. A
    false-positive gzip or version marker only extends the gap. Gzip members with multiple records are scanned the same
    way. A member that cannot be fully decompressed is reported whole as a gap, in addition to any records it yielded.

    Reading stops after the first valid record or member that reaches ``stop``, leaving the stream positioned at its
    end. Resuming from that position gives the same result as an uninterrupted read.

    Payloads larger than ``largest_kept`` bytes are omitted, but their length and digest are still returned.
    """
    offset, gap = start, None
    while (marker := _peek(stream, offset, len(GZIP_MAGIC))) and (offset < stop or gap):
        read_entries = (
            _read_member
            if marker == GZIP_MAGIC and not isinstance(stream, _GzipMemberReader)
            else _read_record
        )
        try:
            for entry in read_entries(stream, buffer_bytes, largest_kept):
                if gap:
                    yield gap._replace(length=offset - gap.offset)
                    gap = None
                yield entry
            offset = stream.tell()
        except CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_marker(stream, offset + 1)
    if gap:
        yield gap._replace(length=offset - gap.offset)


def _peek(stream: Stream, offset: int, size: int) -> bytes:
    stream.seek(offset)
    data = stream.read(size)
    stream.seek(offset)
    return data


def _find_next_marker(stream: Stream, offset: int) -> int:
    """Return the offset of the next candidate gzip member or record, or the end of the stream if there is none."""
    for start in itertools.count(offset, READ_BYTES):
        data = _peek(stream, start, READ_BYTES + len(VERSION_LINES[0]))
        if marker := RECORD_START.search(data):
            return start + marker.start()
        if len(data) <= READ_BYTES:
            return start + len(data)


def _read_member(
    file: io.BufferedReader, buffer_bytes: int, largest_kept: float
) -> Iterator[WarcRecord | Gap]:
    offset = file.tell()
    gaps = []
    has_valid_record = False
    try:
        for entry in salvage_records(
            _GzipMemberReader(file, buffer_bytes),
            buffer_bytes,
            largest_kept=largest_kept,
        ):
            if isinstance(entry, Gap):
                gaps.append(entry._replace(offset=offset, inner_offset=entry.offset))
            else:
                yield from [*gaps, entry._replace(offset=offset)]
                gaps, has_valid_record = [], True
    except CorruptGzipMemberError as error:
        raise CorruptRecordError(str(error)) from error
    if not has_valid_record:
        raise CorruptRecordError(gaps[0].reason if gaps else "gzip member is empty")
    yield from gaps


def _read_record(
    stream: Stream, buffer_bytes: float, largest_kept: float
) -> list[WarcRecord]:
    offset = stream.tell()
    try:
        fields = _read_fields(stream, buffer_bytes)
        header_fits_buffer = stream.tell() - offset <= buffer_bytes
        payload, length, digest = _read_block(
            stream, fields, min(buffer_bytes, largest_kept)
        )
        # Peek ahead so that a gzip member's checksum is verified before its last record is returned.
        stream.peek(1)
    except CorruptGzipMemberError as error:
        # An incorrect length may have moved the reader far beyond this record, skipping valid ones.
        raise CorruptRecordError(str(error)) from error
    if header_fits_buffer and (payload is not None or length > largest_kept):
        return [WarcRecord(offset, fields, payload, length, digest)]
    stream.seek(offset)
    return _read_record(stream, math.inf, length if length <= largest_kept else -1)


def _read_fields(stream: Stream, byte_budget: float) -> dict[str, str]:
    """Parse the header fields. Once ``byte_budget`` is exhausted, keep only what validation needs."""
    if stream.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        raise CorruptRecordError("no version line")
    lines, name = {}, None
    while (line := _read_line(stream, byte_budget)) != b"\r\n":
        byte_budget -= len(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            if byte_budget >= 0 or (
                name in CHECKED_FIELDS and sum(map(len, lines[name])) < READ_BYTES
            ):
                lines[name].append(text)
            continue
        field = re.match(r"([\w.-]+)(:|\Z)", text)
        # A mandatory field is duplicated when a truncated header runs into the next record's header.
        if not field or (
            (name := field[1].lower()) in lines and name in MANDATORY_FIELDS
        ):
            raise CorruptRecordError("header is malformed")
        if byte_budget >= 0 or name in CHECKED_FIELDS:
            lines[name] = [text[field.end() :]]
    fields = {
        name: " ".join(part.strip(" \t\r\n") for part in parts)
        for name, parts in lines.items()
    }
    if not MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("mandatory field is missing")
    return fields


def _read_line(stream: Stream, byte_budget: float) -> bytes:
    """Consume a full line and return its first chunk plus as many more as ``byte_budget`` allows."""
    chunks = [chunk := stream.readline(READ_BYTES)]
    line_ending = chunk[-2:]
    while chunk and not line_ending.endswith(b"\n"):
        chunk = stream.readline(READ_BYTES)
        line_ending = (line_ending + chunk)[-2:]
        if len(chunks) * READ_BYTES <= byte_budget:
            chunks.append(chunk)
    if line_ending != b"\r\n":
        raise CorruptRecordError("header is cut off")
    return b"".join(chunks)


def _read_block(
    stream: Stream, fields: Mapping[str, str], byte_budget: float
) -> tuple[bytes | None, int, str]:
    """Validate a block in chunks. Return the payload (None if over ``byte_budget``), its length and its digest."""
    declared_digest = fields.get("warc-block-digest")
    has_block_digest = "warc-block-digest" in fields
    if not has_block_digest and fields["warc-type"] != "revisit":
        declared_digest = fields.get("warc-payload-digest")
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    checksum = hashlib.new(algorithm) if algorithm in DIGEST_ALGORITHMS else None
    in_http_header = (
        fields.get("content-type", "").lower().startswith("application/http")
    )
    carryover = b""

    chunks = []
    length = 0
    payload_hash = hashlib.sha1()
    for chunk in _iter_block_chunks(stream, int(fields["content-length"])):
        body = chunk
        if in_http_header:
            header, separator, body = (carryover + chunk).partition(BLANK_LINE)
            in_http_header = not separator
            carryover = header[1 - len(BLANK_LINE) :]
        if checksum:
            checksum.update(chunk if has_block_digest else body)
        payload_hash.update(body)
        length += len(body)
        if body and length <= byte_budget:
            chunks.append(body)
    if checksum and expected.rstrip("=") not in (
        checksum.hexdigest(),
        _base32(checksum.digest()).lower().rstrip("="),
    ):
        raise CorruptRecordError("digest does not match")
    return (
        b"".join(chunks) if length <= byte_budget else None,
        length,
        _base32(payload_hash.digest()),
    )


def _iter_block_chunks(stream: Stream, length: int) -> Iterator[bytes]:
    start = stream.tell()
    # In an uncompressed file, seeking detects an incorrect length without reading the whole block.
    if length > READ_BYTES and not isinstance(stream, _GzipMemberReader):
        if (
            _peek(
                stream,
                min(start + length, stream.seek(0, io.SEEK_END)),
                len(BLANK_LINE),
            )
            != BLANK_LINE
        ):
            raise CorruptRecordError("block does not have its stated length")
        stream.seek(start)
    while chunk := stream.read(min(length, READ_BYTES)):
        length -= len(chunk)
        yield chunk
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("block does not have its stated length")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
