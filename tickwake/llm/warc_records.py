"""Serialise WARC (ISO 28500) records, and recover them from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

# Larger records are quarantined by default, so that no file can exhaust a task's memory.
MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
# Matches a header line: either a new field or a continuation of the previous one.
_FIELD_LINE = re.compile(rb"(?:([\w!#$%&'*+.^`|~-]+):|[ \t])([^\r\n]*)\r\n")
_REQUIRED_FIELDS = frozenset(
    ["warc-type", "warc-record-id", "warc-date", "content-length"]
)
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_CHUNK_BYTES = 1 << 12


class Record(NamedTuple):
    """A validated record and its byte range in the file. Field names are lower-case."""

    offset: int
    length: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


class _StreamBuffer:
    """A lazily filled buffer over a byte stream, starting at ``offset``.

    Readers reject any input that would require buffering more than ``capacity`` bytes at once.
    """

    def __init__(self, chunks: Iterable[bytes], capacity: int):
        self._chunks = iter(chunks)
        self.capacity = capacity
        self.data, self.offset = bytearray(), 0

    def fill(self, size: int) -> bool:
        """Buffer at least ``size`` bytes. Return ``False`` if the stream ends first."""
        while len(self.data) < size and (chunk := next(self._chunks, None)) is not None:
            self.data += chunk
        return len(self.data) >= size

    def read(self, start: int, size: int) -> bytes:
        """Return up to ``size`` bytes from ``start`` without consuming them."""
        self.fill(start + size)
        return bytes(memoryview(self.data)[start : start + size])

    def line(self, start: int) -> bytes:
        """Return the bytes from ``start`` through the next line feed, or empty if none is found."""
        search_start = start
        while (end := self.data.find(b"\n", search_start)) < 0:
            search_start = len(self.data)
            if search_start > self.capacity or not self.fill(search_start + 1):
                return b""
        return bytes(self.data[start : end + 1])

    def skip(self, size: int) -> None:
        """Discard the first ``size`` bytes."""
        del self.data[:size]
        self.offset += size

    def skip_to(self, pattern: re.Pattern) -> None:
        """Discard all bytes before the next match of ``pattern``."""
        while not (match := pattern.search(self.data)):
            self.skip(max(len(self.data) - _MAX_START_MARKER_BYTES, 0))
            if not self.fill(len(self.data) + 1):
                break
        self.skip(match.start() if match else len(self.data))


class _GzipMember:
    """An iterable of decompressed chunks from the gzip member at the start of a buffer.

    ``end`` is the file offset read so far. If decompression stops early or the CRC check fails,
    ``damage`` holds the error.
    """

    def __init__(self, window: _StreamBuffer):
        self._window = window
        self.end, self.damage = window.offset, None

    def __iter__(self) -> Iterator[bytes]:
        inflater = zlib.decompressobj(wbits=31)
        window = self._window
        is_first = True
        try:
            while not inflater.eof:
                if self.end - window.offset > window.capacity:
                    raise _CorruptRecordError("gzip member is too large")
                if not (
                    compressed := window.read(
                        self.end - window.offset, _INFLATE_CHUNK_BYTES
                    )
                ):
                    raise _CorruptRecordError("gzip member is cut short")
                chunk = inflater.decompress(compressed)
                # A spurious header can have an unterminated file name that each retry would rescan.
                if (
                    is_first
                    and not chunk
                    and not inflater.eof
                    and len(compressed) == _INFLATE_CHUNK_BYTES
                ):
                    raise _CorruptRecordError("gzip header has no end")
                is_first = False
                self.end += len(compressed) - len(inflater.unused_data)
                yield chunk
        except zlib.error:
            self.damage = _CorruptRecordError("gzip member is corrupt")
        except _CorruptRecordError as error:
            self.damage = error


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record from the non-null ``fields`` and ``block``, with its length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def recover_records(
    content: bytes | Iterable[bytes],
    largest_record: int = MAX_RECORD_BYTES,
    start_pattern: re.Pattern = _MEMBER_OR_VERSION_LINE,
) -> Iterator[Record | Gap]:
    """Yield the records of a plain or gzipped file and the gaps between them, covering every byte.

    The input may be chunked; only the current record's chunks are buffered. After a validation
    failure, the parser resynchronises by trying each later gzip header and version line until one
    is valid. A block or gzip member over ``largest_record`` bytes also fails validation.

    All entries in a gzip member report that member's offset. The last entry is yielded only after
    the member's CRC is verified, and reports the member's length. Earlier entries have length 0
    and rely on their own validation, so a file compressed as a single member still yields the
    records before the corruption.
    """
    chunks = [content] if isinstance(content, bytes) else content
    window = _StreamBuffer(chunks, largest_record)
    gap = None
    while window.fill(1):
        offset = window.offset
        try:
            for entry in _read_next(window, start_pattern):
                if gap:
                    yield gap._replace(length=offset - gap.offset)
                gap = None
                yield entry
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            window.skip(1)
            window.skip_to(start_pattern)
    if gap:
        yield gap._replace(length=window.offset - gap.offset)


def _read_next(
    window: _StreamBuffer, start_pattern: re.Pattern
) -> Iterable[Record | Gap]:
    if not (match := start_pattern.match(window.read(0, _MAX_START_MARKER_BYTES))):
        raise _CorruptRecordError("no record starts here")
    return (
        _read_member(window)
        if match[0] == _GZIP_MAGIC
        else [_read_record(window, match.end())]
    )


def _read_member(window: _StreamBuffer) -> Iterator[Record | Gap]:
    offset = window.offset
    member = _GzipMember(window)
    pending_entry = None
    for entry in recover_records(member, window.capacity, _VERSION_LINE):
        if pending_entry:
            yield pending_entry._replace(offset=offset, length=0)
        pending_entry = entry
        if isinstance(entry, Record) and not member.damage:
            # Keep the last chunk for rescanning: after a truncation it may overlap the next member.
            window.skip(max(member.end - _INFLATE_CHUNK_BYTES - window.offset, 0))
    if member.damage:
        raise member.damage
    window.skip(member.end - window.offset)
    if pending_entry:
        yield pending_entry._replace(offset=offset, length=member.end - offset)


def _read_header(window: _StreamBuffer, pos: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``pos`` and return its fields and the start position of the block."""
    field_tokens, name = {}, None
    while (match := _FIELD_LINE.match(line := window.line(pos))) and (match[1] or name):
        if match[1]:
            name = match[1].decode().lower()
            if name in field_tokens and name in _REQUIRED_FIELDS:
                raise _CorruptRecordError("header runs into another")
            field_tokens[name] = []
        field_tokens[name] += match[2].split()
        pos += len(line)
    if line != b"\r\n" or not _REQUIRED_FIELDS <= field_tokens.keys():
        raise _CorruptRecordError("header is malformed")
    fields = {
        name: b" ".join(value).decode(errors="replace")
        for name, value in field_tokens.items()
    }
    return fields, pos + len(line)


def _read_record(window: _StreamBuffer, pos: int) -> Record:
    fields, pos = _read_header(window, pos)
    length_match = re.fullmatch(r"[0-9]{1,18}", fields["content-length"])
    if length_match and (length := int(length_match[0])) > window.capacity:
        raise _CorruptRecordError("block is too large")
    if not length_match or window.read(pos + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block has the wrong length")
    block = window.read(pos, length)
    _verify_digest(block, fields.get("warc-block-digest"), "block")

    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    # A truncated or transfer-encoded payload differs from the bytes its digest was computed over.
    is_verifiable = (
        "warc-truncated" not in fields
        and b"transfer-encoding:" not in http_head.lower()
    )
    if fields["warc-type"] == "response" and is_verifiable:
        _verify_digest(payload, fields.get("warc-payload-digest"), "payload")
    record = Record(
        window.offset, pos + length + len(_BLANK_LINE), fields, http_head, payload
    )
    window.skip(record.length)
    return record


def _verify_digest(data: bytes, expected_digest: str | None, part_name: str) -> None:
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        base32_digest = base64.b32encode(digest).decode().lower()
        if value.rstrip("=") not in (base32_digest.rstrip("="), digest.hex()):
            raise _CorruptRecordError(f"{part_name} has the wrong digest")
