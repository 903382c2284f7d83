"""Serialize individual WARC records (ISO 28500), plain or as gzip members, and parse them at known file offsets."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple, Self
from urllib.parse import quote

from pyarrow import fs

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 13
_HEADER_LINES = re.compile(rb"WARC/1\.[01](?:\r\n(?:[\w-]++:|[ \t])[^\r\n]*+)++")


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lower-case name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the header stripped if it is an HTTP message. Transfer encodings are not decoded."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def resolve_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )


def serialize(fields: Mapping[str, object], block: bytes, compressed: bool) -> bytes:
    """Serialize a complete record, adding its ``Content-Length`` field."""
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 1, _GZIP_WBITS) if compressed else record


def _parse_fields(header: bytes) -> dict[str, str] | None:
    """Parse a header into fields, or return None if it is malformed or has no valid ``Content-Length``."""
    if not _HEADER_LINES.fullmatch(header):
        return None
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


class FileSplit:
    """A byte range of a file, buffered in memory. Records that extend past it are read from the file on demand."""

    def __init__(self, location: str, start: int, end: int):
        file_system, path = resolve_arrow_filesystem(location)
        self._file = file_system.open_input_file(path)
        self._start, self._end = start, end
        self.file_size = self._file.size()
        self._data = self._file.read_at(end - start + _READ_CHUNK_BYTES, start)
        self._magic = (
            _GZIP_MAGIC
            if self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            else _PLAIN_MAGIC
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of every parseable record that starts in the split, even inside a payload."""
        buffer_pos = self._data.find(self._magic)
        while 0 <= buffer_pos < self._end - self._start:
            if parsed := self.record_at(self._start + buffer_pos):
                yield self._start + buffer_pos, parsed[1]
            buffer_pos = self._data.find(self._magic, buffer_pos + 1)

    def record_at(self, offset: int) -> tuple[WarcRecord, int] | None:
        """Return the record at ``offset`` and the offset just past it, or None if no valid record starts there."""
        return (
            self._inflate(offset)
            if self._magic == _GZIP_MAGIC
            else self._read_plain(offset)
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        n_bytes = min(n_bytes, self.file_size - offset)
        buffer_pos = offset - self._start
        if n_bytes <= 0:
            return b""
        is_buffered = 0 <= buffer_pos <= len(self._data) - n_bytes
        return (
            self._data[buffer_pos : buffer_pos + n_bytes]
            if is_buffered
            else self._file.read_at(n_bytes, offset)
        )

    def _read_plain(self, offset: int) -> tuple[WarcRecord, int] | None:
        prefix = self._read(offset, _READ_CHUNK_BYTES)
        if not _HEADER_LINES.match(prefix):
            return None
        while _BLANK_LINE not in prefix and offset + len(prefix) < self.file_size:
            prefix = self._read(offset, 2 * len(prefix))
        header = prefix.partition(_BLANK_LINE)[0]
        if not (fields := _parse_fields(header)):
            return None
        block_start = offset + len(header) + len(_BLANK_LINE)
        block_length = int(fields["content-length"])
        if self._read(block_start + block_length, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        return WarcRecord(
            fields, self._read(block_start, block_length)
        ), block_start + block_length + len(_BLANK_LINE)

    def _inflate(self, offset: int) -> tuple[WarcRecord, int] | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        try:
            while not decompressor.eof and (
                chunk := self._read(offset, _READ_CHUNK_BYTES << min(len(parts), 8))
            ):
                parts.append(decompressor.decompress(chunk))
                offset += len(chunk)
        except zlib.error:
            return None
        header, _, body = b"".join(parts).partition(_BLANK_LINE)
        fields = _parse_fields(header)
        if (
            not decompressor.eof
            or not fields
            or body[int(fields["content-length"]) :] != _BLANK_LINE
        ):
            return None
        return WarcRecord(fields, body.removesuffix(_BLANK_LINE)), offset - len(
            decompressor.unused_data
        )
