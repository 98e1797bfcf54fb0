"""Looking for a WARC record at any offset of one file, for use inside a task."""

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass, replace

from roadledger.sources.files import get_task_file_system

DOUBLE_CRLF = b"\r\n\r\n"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
# Named fields, and the indented lines that continue them.
_FIELD_LINES = re.compile(rb"(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*")
_READ_AHEAD_BYTES = 1 << 20
_INITIAL_HEADER_BYTES = 2048


@dataclass(frozen=True)
class WarcRecord:
    """A well-formed record. ``end`` is where its successor starts; the block is only read on request."""

    headers: dict[str, str]
    end: int
    read_block: Callable[[], bytes]


class ArchiveFile:
    """An archive on any file system that PyArrow knows. It is compressed if it begins like a gzip member."""

    def __init__(self, path: str) -> None:
        self.path = path
        file_system, name = get_task_file_system(path)
        self._file = file_system.open_input_file(name)
        self._size = self._file.size()
        self._buffer, self._buffer_start = b"", 0
        self._compressed = self._file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def __enter__(self) -> "ArchiveFile":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def magic(self, start: int, stop: int) -> list[int]:
        """The offsets from ``start`` up to ``stop`` at which the bytes begin like a record."""
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        data = self._read(start, stop - start + len(magic) - 1)
        return [start + found.start() for found in re.finditer(re.escape(magic), data)]

    def record_at(self, offset: int) -> WarcRecord | None:
        """The record that the bytes at an offset form, if they form one."""
        return (
            self._inflate(offset)
            if self._compressed
            else _parse_record(self._read, offset)
        )

    def _inflate(self, offset: int) -> WarcRecord | None:
        inflater = zlib.decompressobj(wbits=31)
        pieces = []
        step = _INITIAL_HEADER_BYTES
        while not inflater.eof and (data := self._read(offset, step)):
            try:
                pieces.append(inflater.decompress(data))
            except zlib.error:
                return None
            offset = offset + len(data)
            step = min(4 * step, _READ_AHEAD_BYTES)
        member = b"".join(pieces)
        record = _parse_record(lambda start, length: member[start : start + length], 0)
        if not inflater.eof or record is None or record.end != len(member):
            return None
        return replace(record, end=offset - len(inflater.unused_data))

    def _read(self, start: int, length: int) -> bytes:
        length = min(length, self._size - start)
        if length <= 0:
            return b""
        if start < self._buffer_start or start + length > self._buffer_start + len(
            self._buffer
        ):
            # A look at the supposed end of a false record must not displace the bytes around its neighbours.
            if length <= len(DOUBLE_CRLF):
                return self._file.read_at(length, start)
            self._buffer = self._file.read_at(
                min(max(length, _READ_AHEAD_BYTES), self._size - start), start
            )
            self._buffer_start = start
        first = start - self._buffer_start
        return self._buffer[first : first + length]


def _parse_record(read: Callable[[int, int], bytes], offset: int) -> WarcRecord | None:
    """A record needs a version line, fields, a length, and two line breaks where that length says that it ends."""
    head = _read_header(read, offset)
    if head is None:
        return None
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[
        1:-2
    ]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return None
    start = offset + len(head)
    length = int(headers["content-length"])
    if read(start + length, len(DOUBLE_CRLF)) != DOUBLE_CRLF:
        return None
    return WarcRecord(
        headers, start + length + len(DOUBLE_CRLF), lambda: read(start, length)
    )


def _read_header(read: Callable[[int, int], bytes], offset: int) -> bytes | None:
    """The bytes up to and including the empty line. More are read only while they still look like fields."""
    length = _INITIAL_HEADER_BYTES
    while version := _VERSION_LINE.match(data := read(offset, length)):
        end = _FIELD_LINES.match(data, version.end()).end()
        if data.startswith(b"\r\n", end):
            return data[: end + 2]
        if len(data) < length or b"\n" in data[end:]:
            break
        length *= 4
    return None
