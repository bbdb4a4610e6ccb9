"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 64 * 1024


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP headers that precede an HTML payload in a record's content block."""
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as one gzip member, omitting fields whose value is None."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(
        ["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"]
    ).encode()
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_FRAMING)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        header, _, body = data.partition(_BLANK_LINE)
        version, *lines = header.decode(errors="replace").split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        length = int(fields.get("content-length", -1))
        if not version.startswith("WARC/") or not 0 <= length <= len(body):
            raise ValueError("not a whole WARC record")
        return cls(fields, body[:length])

    @classmethod
    def decode(cls, member: bytes) -> Record:
        return cls.parse(zlib.decompress(member, _GZIP_FRAMING))

    @property
    def payload(self) -> bytes:
        """The content block without HTTP headers. Transfer and content encodings are left as is."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    @property
    def stated_digest(self) -> str | None:
        return self.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None


def scan_records(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Stream an archive, yielding (offset, compressed length, record) for each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length
