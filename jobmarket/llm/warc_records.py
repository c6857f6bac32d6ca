"""Serialize and parse WARC 1.1 records, stored as one gzip member per record."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

END_OF_HEADERS = END_OF_RECORD = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_BYTES = 2**15


class Record(NamedTuple):
    """A parsed WARC record or HTTP message, with lowercase header names."""

    headers: dict[str, str]
    block: bytes

    def http(self) -> "Record":
        """Parse the block into HTTP headers and payload; non-HTTP blocks get empty headers."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return _split_message(self.block) if is_http else Record({}, self.block)


def build_header_block(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize the start line and headers, omitting headers whose value is None."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + END_OF_HEADERS


def pack_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    header_block = build_header_block(
        "WARC/1.1", {**headers, "Content-Length": len(block)}
    )
    return zlib.compress(
        header_block + block + END_OF_RECORD, compression_level, GZIP_WBITS
    )


def unpack_record(member: bytes) -> Record:
    return _parse_record(zlib.decompress(member, GZIP_WBITS))


def scan_records(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, compressed length, record)`` per record. Raise if the archive is corrupt."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(READ_BYTES)):
                raise ValueError(f"The archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, _parse_record(b"".join(chunks))
        offset += length


def resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(location, safe=":/@"))


def _parse_record(content: bytes) -> Record:
    headers, body = _split_message(content)
    length = int(headers.get("content-length", 0))
    if not content.startswith(b"WARC/1.") or body[length:] != END_OF_RECORD:
        raise ValueError("A gzip member does not hold exactly one WARC record")
    return Record(headers, body[:length])


def _split_message(message: bytes) -> Record:
    head, _, body = message.partition(END_OF_HEADERS)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return Record({name.lower(): value.strip(" \t") for name, _, value in fields}, body)
