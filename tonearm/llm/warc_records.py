"""Byte-level parsing of WARC records (ISO 28500), uncompressed or one gzip member per record."""

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_VERSION_BYTES = len(b"WARC/0.18\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_STEP_BYTES = 4_096


class _HeaderIndex(NamedTuple):
    """A header's byte range, including its blank line, and each Content-Length offset and value."""

    offsets: range
    lengths: list[tuple[int, int]]


class ArchiveRange:
    """A buffered byte range of an archive. Reads past the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._data = file.read_at(end - start + len(PLAIN_MAGIC), start)
        self._magic = (
            GZIP_MAGIC
            if file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
            else PLAIN_MAGIC
        )
        self._lines = _HeaderIndex(range(0), [])

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each seemingly complete record starting in range."""
        for match in re.finditer(re.escape(self._magic), self._data):
            offset = self._start + match.start()
            if offset < self._end and (next_offset := self._successor(offset)):
                yield offset, next_offset

    def records(self) -> Iterator[tuple[int, dict[str, str], bytes]]:
        """Yield each record's offset, headers and content block.

        The range must start on a record boundary.
        """
        offset = self._start
        while offset < self._end:
            if self._magic == GZIP_MAGIC:
                chunks: list[bytes] = []
                next_offset = self._member_end(offset, chunks)
                content = b"".join(chunks)
            else:
                next_offset = self._plain_end(offset)
                content = self._read(offset, next_offset - offset)
            for headers, block in _parse_records(content):
                yield offset, headers, block
            offset = next_offset

    def _successor(self, offset: int) -> int | None:
        return (
            self._member_end(offset)
            if self._magic == GZIP_MAGIC
            else self._plain_end(offset)
        )

    def _read(self, offset: int, size: int) -> bytes:
        buffer_pos = offset - self._start
        if buffer_pos + size <= len(self._data):
            return self._data[buffer_pos : buffer_pos + size]
        return self._file.read_at(size, offset) if offset < self._size else b""

    def _plain_end(self, offset: int) -> int | None:
        """Return the end offset of the uncompressed record at ``offset``, or None if invalid.

        Candidates before the same blank line share a cached header index, so the scan stays
        linear even when the magic bytes occur many times.
        """
        if not _VERSION_PATTERN.match(self._read(offset, _VERSION_BYTES)):
            return None
        if offset not in self._lines.offsets:
            self._lines = self._lines_from(offset)
        offsets, lengths = self._lines
        if (length_index := bisect_left(lengths, (offset, 0))) == len(lengths):
            return None
        block_end = offsets.stop + lengths[length_index][1]
        is_terminated = self._read(block_end, len(BLANK_LINE)) == BLANK_LINE
        return block_end + len(BLANK_LINE) if is_terminated else None

    def _lines_from(self, offset: int) -> _HeaderIndex:
        data = self._read(offset, _STEP_BYTES)
        while BLANK_LINE not in data and offset + len(data) < self._size:
            data = self._read(offset, 2 * len(data))
        size = len(data.partition(BLANK_LINE)[0]) + len(BLANK_LINE)
        matches = _CONTENT_LENGTH_PATTERN.finditer(data, 0, size)
        lengths = [(offset + match.start(), int(match[1])) for match in matches]
        return _HeaderIndex(range(offset, offset + size), lengths)

    def _member_end(self, offset: int, chunks: list[bytes] | None = None) -> int | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        prefix = b""
        while not decompressor.eof:
            compressed = self._read(offset, _STEP_BYTES)
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                return None
            prefix += chunk[: len(PLAIN_MAGIC) - len(prefix)]
            if not compressed or not PLAIN_MAGIC.startswith(prefix):
                return None
            offset += len(compressed)
            if chunks is not None:
                chunks.append(chunk)
        return offset - len(decompressor.unused_data)


def _parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Parse complete records into headers, keyed by lowercase name, and content blocks."""
    pos = 0
    while pos < len(content):
        block_start = content.find(BLANK_LINE, pos) + len(BLANK_LINE)
        if not (
            length_match := _CONTENT_LENGTH_PATTERN.search(content, pos, block_start)
        ):
            raise ValueError("A gzip member holds a WARC record without a length.")
        unfolded = re.sub(
            r"\r\n[ \t]+", " ", content[pos:block_start].decode(errors="replace")
        )
        lines = (line.partition(":") for line in unfolded.split("\r\n")[1:-2])
        block_end = block_start + int(length_match[1])
        headers = {name.lower(): value.strip() for name, _, value in lines}
        yield headers, content[block_start:block_end]
        pos = block_end + len(BLANK_LINE)
