"""Encode and decode WARC records (ISO 28500), with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13

# A deflate stored block holds at most 65,535 verbatim bytes before the next block header. An archive nested in a
# payload may therefore look like valid members, but never like a contiguous run of members longer than this.
_MAX_STORED_BLOCK_BYTES = 2**16


class CorruptArchiveError(ValueError):
    """Raised when bytes cannot be decoded as a compressed WARC record."""


class WarcMember(NamedTuple):
    """A WARC record and its byte range in the file. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_member(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting null headers and percent-encoding control characters in values."""
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": str(len(block))}.items():
        if value is not None:
            lines.append(
                f"{name}: "
                + re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), value)
            )
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its parsed headers and body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}, body


class ArchiveReader:
    """Reads records from an open WARC archive, starting at any byte offset."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer = memoryview(b"")
        self._buffer_start = 0

    def members(
        self, start: int, end: int, skip_damaged: bool = False
    ) -> Iterator[WarcMember]:
        """Yield the complete records that start in the byte range ``[start, end)``.

        Unless ``skip_damaged`` is set, records just past the range are also validated, but not yielded. The next
        range skips its leading records if corrupt data follows them, so that corruption would otherwise go undetected.
        """
        position = (
            self._first_member(start, end, confirm=not skip_damaged) if start else 0
        )
        if position is None:
            return
        while position < min(end, self._size):
            try:
                member = self._member_at(position)
            except CorruptArchiveError:
                if not skip_damaged:
                    raise
                position = self._first_member(position + 1, end, confirm=False) or end
            else:
                yield member
                position = member.end
        if not skip_damaged:
            self._confirm(position)

    def _first_member(self, start: int, end: int, confirm: bool) -> int | None:
        for candidate in self._magic_positions(start, end):
            try:
                self._confirm(candidate) if confirm else self._member_at(candidate)
            except CorruptArchiveError:
                continue
            return candidate
        return None

    def _magic_positions(self, start: int, end: int) -> Iterator[int]:
        for window_start in range(start, end, _INFLATE_BYTES):
            window = self._read(
                window_start,
                min(_INFLATE_BYTES, end - window_start) + len(_GZIP_MAGIC) - 1,
            )
            yield from (
                window_start + match.start()
                for match in re.finditer(_GZIP_MAGIC, window)
            )

    def _confirm(self, start: int) -> None:
        position = start
        while position < min(start + _MAX_STORED_BLOCK_BYTES, self._size):
            position = self._member_at(position).end

    def _member_at(self, start: int) -> WarcMember:
        record, end = self._inflate(start)
        headers, body = split_message(record)
        length = headers.get("content-length", "")
        if not (
            _VERSION_LINE.match(record)
            and "warc-type" in headers
            and length.isdecimal()
        ):
            raise self._damage(start, "no WARC header")
        if len(body) < int(length) or body[int(length) :].strip(b"\r\n"):
            raise self._damage(start, "not exactly one record in the gzip member")
        return WarcMember(start, end, headers, body[: int(length)])

    def _inflate(self, start: int) -> tuple[bytes, int]:
        """Decompress a member and return its CRC-checked content and end offset. Fail fast on a bad version line."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            if not (chunk := self._read(position, _INFLATE_BYTES)):
                raise self._damage(start, "the file ends inside a record")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise self._damage(start, str(error)) from error
            if len(content) >= _VERSION_BYTES and not _VERSION_LINE.match(content):
                raise self._damage(start, "no WARC header")
            position += len(chunk)
        return bytes(content), position - len(decompressor.unused_data)

    def _read(self, start: int, length: int) -> memoryview:
        end = min(start + length, self._size)
        if start < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer = memoryview(
                self._file.read_at(min(_READ_BYTES, self._size - start), start)
            )
            self._buffer_start = start
        return self._buffer[start - self._buffer_start : end - self._buffer_start]

    def _damage(self, position: int, reason: str) -> CorruptArchiveError:
        return CorruptArchiveError(f"{self._name} at byte {position}: {reason}")
