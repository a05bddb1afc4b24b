"""The WARC 1.1 record format (ISO 28500), with each record stored as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = zlib.MAX_WBITS | 16
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14


@dataclass(frozen=True)
class Record:
    """A WARC record: header ``fields`` and a content ``block`` (an HTTP response for captures)."""

    fields: Mapping[str, str]
    block: bytes

    def compressed(self, level: int) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return zlib.compress(
            _HEADER_TERMINATOR.join([header.encode(), self.block, b""]),
            level,
            _GZIP_WBITS,
        )

    @classmethod
    def parse(cls, member: bytes) -> Record:
        """Parse a single record, lowercasing its field names."""
        fields, body = split_message(member)
        length = int(fields.get("content-length", -1))
        if (
            not member.startswith(b"WARC/")
            or length < 0
            or body[length:] != _HEADER_TERMINATOR
        ):
            raise ValueError("a gzip member does not hold exactly one WARC record")
        return cls(fields, body[:length])


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields and body, skipping the start line."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record), holding one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        bytes_read = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := stream.read(_CHUNK_BYTES)):
                raise ValueError(f"the archive ends within the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            bytes_read += len(chunk)
        buffer = decompressor.unused_data
        yield offset, bytes_read - len(buffer), Record.parse(b"".join(parts))
        offset += bytes_read - len(buffer)


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
