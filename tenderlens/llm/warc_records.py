"""Serialize WARC records (ISO 28500) and recover valid records from corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_MEMBER_OR_RECORD_START = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 1 << 24
_CHUNK = 1 << 14
_PAGE = 1 << 23

# read(position, length) returns `length` bytes starting at `position`, or fewer at EOF.
_Read = Callable[[int, int], bytes]


class Record(NamedTuple):
    """A validated WARC record. Field names are lowercase."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Segment(NamedTuple):
    """A file's byte range from ``start`` to ``end``, with its ``record`` or the error (``damage``) at its start.

    Segments from one gzip member share its byte range, and ``inflated`` holds their decompressed offsets.
    """

    start: int
    end: int
    record: Record | None = None
    damage: str | None = None
    inflated: tuple[int, int] | None = None


class _CorruptDataError(Exception):
    """Raised when validation fails. The argument names the failed check."""


class _GzipMember:
    """Random access to the decompressible content of a gzip member, with one page in memory at a time.

    An initial pass finds its ``length``, its ``end`` offset in the file and any ``damage``. It also checkpoints
    the decompressor state (about 40 kB) at the start of each page, so any page can be decompressed again.
    """

    def __init__(self, read_file: _Read, start: int):
        self._read_file, self._restarts = read_file, []
        self.length = 0
        self.end = start
        self.damage = None
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not (decompressor.eof or self.damage):
            self._restarts.append((decompressor.copy(), self.end))
            self._page, self.end, self.damage = self._inflate(
                decompressor, self.end, _PAGE
            )
            self.length += len(self._page)
        self._page_number = len(self._restarts) - 1

    def read(self, position: int, length: int) -> bytes:
        """Read up to ``length`` decompressed bytes starting at ``position``."""
        chunks = []
        end = min(position + length, self.length)
        while position < end:
            page_number, offset = divmod(position, _PAGE)
            if page_number != self._page_number:
                self._page_number, self._page = (
                    page_number,
                    self._inflate_again(page_number, _PAGE)[0],
                )
            chunks.append(self._page[offset : offset + end - position])
            position += _PAGE - offset
        return b"".join(chunks)

    def file_position(self, length: int) -> int:
        """Return the file offset reached after producing the first ``length`` decompressed bytes."""
        page_number, offset = divmod(length - 1, _PAGE)
        return self._inflate_again(page_number, offset + 1)[1]

    def _inflate_again(
        self, page_number: int, length: int
    ) -> tuple[bytearray, int, str | None]:
        decompressor, position = self._restarts[page_number]
        return self._inflate(decompressor.copy(), position, length)

    def _inflate(
        self, decompressor, position: int, length: int
    ) -> tuple[bytearray, int, str | None]:
        """Return up to ``length`` more decompressed bytes, the next file offset, and any error that ended the read."""
        content = bytearray()
        while len(content) < length and not decompressor.eof:
            chunk = self._read_file(position, _CHUNK)
            try:
                decompressed = decompressor.decompress(chunk, length - len(content))
            except zlib.error:
                return content, position, "corrupt_member"
            if not (chunk or decompressed):
                return content, position, "truncated_member"
            content += decompressed
            position += len(chunk) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        return content, position, None


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest in the WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, adding the block's length and digest. A compressed record is its own gzip member."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, level=4, wbits=_GZIP_WBITS) if compress else record


def salvage(file: BinaryIO) -> Iterator[Segment]:
    """Yield segments covering the whole file in order: valid records and the corrupt gaps between them.

    After a failed check, scanning for the next gzip member or version line resumes one byte later, so an
    incorrect length cannot cause later records to be skipped. Multi-record members, as in an archive compressed
    as a whole, are scanned the same way. Only one record is held in memory at a time.
    """

    def read(position: int, length: int) -> bytes:
        file.seek(position)
        return file.read(length)

    return _iter_segments(read, file.seek(0, io.SEEK_END), _read_member_or_record)


def _iter_segments(
    read: _Read, size: int, parse_at: Callable[[_Read, int, int], Iterator[Segment]]
) -> Iterator[Segment]:
    position, gap = 0, None
    while (start := position) < size:
        try:
            for segment in parse_at(read, start, size):
                if gap:
                    yield gap._replace(end=start)
                yield segment
                position, gap = segment.end, None
        except _CorruptDataError as error:
            gap = gap or Segment(position, size, damage=str(error))
            position = _find_next_start(read, max(position, start + 1), size)
    if gap:
        yield gap


def _find_next_start(read: _Read, position: int, size: int) -> int:
    for start in range(position, size, _CHUNK):
        if match := _MEMBER_OR_RECORD_START.search(
            read(start, _CHUNK + len(b"WARC/0.18\r\n"))
        ):
            return start + match.start()
    return size


def _read_member_or_record(read: _Read, start: int, size: int) -> Iterator[Segment]:
    is_gzip_member = read(start, len(_GZIP_MAGIC)) == _GZIP_MAGIC
    return (
        _read_member(read, start) if is_gzip_member else _read_record(read, start, size)
    )


def _read_member(read: _Read, start: int) -> Iterator[Segment]:
    """Yield a gzip member's records and gaps.

    A corrupt member is read through its last digest-verified record, provided it has at least two of them.
    """
    member = _GzipMember(read, start)
    length, end = member.length, member.end
    read_record = partial(_read_record, needs_digest=bool(member.damage))
    if member.damage:
        end_offsets = deque(
            (
                segment.end
                for segment in _iter_segments(member.read, length, read_record)
                if segment.record
            ),
            maxlen=2,
        )
        if len(end_offsets) < 2:
            raise _CorruptDataError(member.damage)
        length, end = end_offsets[-1], member.file_position(end_offsets[-1])
    for segment in (
        _iter_segments(member.read, length, read_record) if length else [Segment(0, 0)]
    ):
        yield segment._replace(
            start=start, end=end, inflated=(segment.start, segment.end)
        )
    if member.damage:
        raise _CorruptDataError(member.damage)


def _read_record(
    read: _Read, start: int, size: int, needs_digest: bool = False
) -> Iterator[Segment]:
    buffer = read(start, 1024)
    if not _VERSION_LINE.match(buffer):
        raise _CorruptDataError("no_version_line")
    while _BLANK_LINE not in buffer:
        if start + len(buffer) >= size or len(buffer) >= _MAX_HEADER_BYTES:
            raise _CorruptDataError("unended_header")
        buffer = read(start, 4 * len(buffer))
    header = buffer[: buffer.index(_BLANK_LINE)]
    fields = _parse_fields(header)
    if needs_digest and "warc-block-digest" not in fields:
        raise _CorruptDataError("no_block_digest")
    block_start = start + len(header) + len(_BLANK_LINE)
    length = int(fields["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > size or read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptDataError("wrong_length")
    block = read(block_start, length)
    if not _digest_matches(fields.get("warc-block-digest"), block):
        raise _CorruptDataError("wrong_block_digest")

    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    # Skip the payload digest check if the payload is omitted, incomplete or transfer-encoded.
    is_partial = (
        fields["warc-type"] == "revisit"
        or {"warc-truncated", "warc-segment-number"} & fields.keys()
    )
    if not is_partial and b"transfer-encoding:" not in http_head.lower():
        if not _digest_matches(fields.get("warc-payload-digest"), payload):
            raise _CorruptDataError("wrong_payload_digest")
    yield Segment(start, end, Record(fields, http_head, payload))


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        name = name.lower()
        # A required field is duplicated when a truncated header runs into the next record's header.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptDataError("bad_header")
        fields[name] = value.strip()
    if not _REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptDataError("bad_header")
    return fields


def _digest_matches(label: str | None, content: bytes) -> bool:
    """Verify content against a base32 or hex digest. Missing digests and unknown algorithms always pass."""
    algorithm, _, expected = (label or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.upper().rstrip("=") in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
