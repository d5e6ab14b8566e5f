"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 2**12


@dataclass(frozen=True)
class WarcRecord:
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting fields that are None and escaping line breaks in values."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
        if value is not None
    ]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=GZIP_FORMAT)
    return compressor.compress(record) + compressor.flush()


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines that follow the first line of a WARC or HTTP header."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


class ArchiveSplit:
    """A byte range of an archive. Records that start in it are read in full, even past its end."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self.file = file
        self.start = start
        self.stop = stop
        self.file_size = file.size()
        self.compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        self._buffer = file.read_at(stop - start + READ_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of candidate records, including any inside a payload."""
        magic = GZIP_MAGIC if self.compressed else WARC_MAGIC
        find_end = self._member_end if self.compressed else self._plain_end
        position = self._buffer.find(magic)
        while 0 <= position < self.stop - self.start:
            if successor := find_end(self.start + position):
                yield self.start + position, successor
            position = self._buffer.find(magic, position + 1)

    def record(self, offset: int, successor: int) -> WarcRecord:
        """Parse the candidate record between ``offset`` and ``successor``."""
        data = self._read(offset, successor - offset)
        if self.compressed:
            data = zlib.decompress(data, GZIP_FORMAT)
        header, _, body = data.partition(BLANK_LINE)
        record = WarcRecord(parse_fields(header), body.removesuffix(BLANK_LINE))
        if parse_length(record.fields.get("content-length")) != len(record.block):
            raise ValueError(
                f"the gzip member at offset {offset} is not exactly one record"
            )
        return record

    def _plain_end(self, offset: int) -> int | None:
        size = READ_BYTES
        while True:
            header, separator, _ = self._read(offset, size).partition(BLANK_LINE)
            version, *lines = header.split(b"\r\n")
            is_header = len(version) == len(WARC_MAGIC) + 1 and all(
                b":" in line or line.startswith((b" ", b"\t")) for line in lines[:-1]
            )
            if separator or not is_header or len(header) < size:
                break
            size *= 2
        content_length = (
            parse_length(parse_fields(header).get("content-length"))
            if is_header
            else None
        )
        if not separator or content_length is None:
            return None
        block_end = offset + len(header) + len(BLANK_LINE) + content_length
        is_terminated = self._read(block_end, len(BLANK_LINE)) == BLANK_LINE
        return block_end + len(BLANK_LINE) if is_terminated else None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        prefix = b""
        while not decompressor.eof:
            data = self._read(offset, READ_BYTES)
            try:
                decompressed = decompressor.decompress(data)
            except zlib.error:
                return None
            prefix += decompressed[: len(WARC_MAGIC) - len(prefix)]
            if not data or not WARC_MAGIC.startswith(prefix):
                return None
            offset += len(data)
        return offset - len(decompressor.unused_data) if prefix == WARC_MAGIC else None

    def _read(self, offset: int, size: int) -> bytes:
        buffer_offset = offset - self.start
        if buffer_offset + size <= len(self._buffer):
            return self._buffer[buffer_offset : buffer_offset + size]
        return self.file.read_at(size, offset) if offset < self.file_size else b""


def parse_length(text: str | None) -> int | None:
    """Parse a header value as a length, returning None if it is missing or invalid."""
    return (
        int(text)
        if text and text.isascii() and text.isdigit() and len(text) < 19
        else None
    )
