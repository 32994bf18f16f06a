"""Parse and format WARC records (ISO 28500), uncompressed or one gzip member per record."""

import base64
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_HEADER = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*+)*+)"
)
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_INITIAL_READ_BYTES = 2048


class Record(NamedTuple):
    """A record's header `fields` keyed by lowercase name, block start offset and end offset."""

    fields: dict[str, str]
    block_start: int
    end: int


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record without its required trailing `BLANK_LINE`. Null fields are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + BLANK_LINE + block


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


class Archive:
    """A WARC reader that buffers bytes `start` to `end` in memory. All offsets are absolute."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.size = file.size()
        self._file = file
        self._start = start
        self._end = end
        self._window = file.read_at(min(end + len(_MAGIC), self.size) - start, start)
        self._zipped = self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield `(offset, next_offset)` for each candidate record starting in the byte range."""
        for match in re.finditer(
            re.escape(_GZIP_MAGIC if self._zipped else _MAGIC), self._window
        ):
            offset = self._start + match.start()
            if offset < self._end and (next_offset := self.successor(offset)):
                yield offset, next_offset

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no well-formed record starts at `offset`."""
        if not self._zipped:
            return (record := self._plain_record(offset)) and record.end
        member, end = self._member(offset)
        return end if member._plain_record(0) else None

    def record(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Return the fields, block and end offset of the well-formed record at `offset`."""
        if self._zipped:
            member, end = self._member(offset)
            fields, block, size = member.record(0)
            if size < member.size:
                raise ValueError("records must be compressed one by one, or not at all")
            return fields, block, end
        fields, start, end = self._plain_record(offset)
        return fields, self._read(start, end - len(BLANK_LINE)), end

    def _plain_record(self, offset: int) -> Record | None:
        read_size = _INITIAL_READ_BYTES
        while header := _HEADER.match(buffer := self._read(offset, offset + read_size)):
            if buffer.find(b"\n", header.end()) >= 0 or len(buffer) < read_size:
                break
            read_size *= 4
        if not header or not buffer.startswith(b"\r\n", header.end()):
            return None
        lines = _LINE_CONTINUATION.sub(" ", header[1].decode(errors="replace")).split(
            "\r\n"
        )[:-1]
        pairs = (line.split(":", 1) for line in lines)
        fields = {name.lower(): value.strip() for name, value in pairs}
        if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
            return None
        start = offset + header.end() + 2
        end = start + int(fields["content-length"]) + len(BLANK_LINE)
        is_terminated = self._read(end - len(BLANK_LINE), end) == BLANK_LINE
        return Record(fields, start, end) if is_terminated else None

    def _member(self, offset: int) -> tuple["Archive", int]:
        """Return the decompressed gzip member at `offset` (empty if invalid) and its end offset."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        read_size = _INITIAL_READ_BYTES
        try:
            while not decompressor.eof and (
                compressed := self._read(offset, offset + read_size)
            ):
                chunks.append(decompressor.decompress(compressed))
                offset, read_size = (
                    offset + len(compressed) - len(decompressor.unused_data),
                    2 * read_size,
                )
        except zlib.error:
            chunks = []
        content = b"".join(chunks) if decompressor.eof else b""
        return Archive(pa.BufferReader(content), 0, len(content)), offset

    def _read(self, start: int, end: int) -> bytes:
        if self._start <= start and end <= self._start + len(self._window):
            return self._window[start - self._start : end - self._start]
        return (
            self._file.read_at(min(end, self.size) - start, start)
            if start < self.size
            else b""
        )
