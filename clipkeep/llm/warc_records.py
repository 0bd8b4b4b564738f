"""Read and write WARC records (ISO 28500), uncompressed or as one gzip member per record.

Members written here store their compressed length in the gzip extra field 'sl', as other crawlers
do. A reader can then skip a record after decompressing only its headers.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header: deflate, FEXTRA flag, no mtime, unknown OS, and an 'sl' field of two 32-bit lengths.
_MEMBER_FLAGS = _GZIP_MAGIC + b"\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_HEADER_FORMAT = "<4s5xB6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_HEADER_BYTES = 512
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class WarcError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


class Record(NamedTuple):
    """Headers keyed by lowercase name, and a lazy block reader valid until the next record."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a record, percent-encoding control characters to keep each header on one line."""
    lines = (
        f"{name}: {_CONTROL_CHARS.sub(lambda m: quote(m[0]), value)}\r\n"
        for name, value in headers
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join((header.encode(), block, b"\r\n\r\n"))


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own length in the header."""
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    length = _MEMBER_HEADER_BYTES + len(compressed) + len(trailer)
    header = struct.pack(
        _MEMBER_HEADER_FORMAT, _MEMBER_FLAGS, 255, _SKIP_FIELD, length, len(record)
    )
    return b"".join((header, compressed, trailer))


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file, skipping blocks that the caller does not read."""
    file_size, offset = file.seek(0, io.SEEK_END), 0
    while offset < file_size:
        file.seek(offset)
        member_header = file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
        flags, _, extra, length, _ = struct.unpack(_MEMBER_HEADER_FORMAT, member_header)
        file.seek(offset)
        if (flags, extra) != (_MEMBER_FLAGS, _SKIP_FIELD):
            is_gzipped = flags.startswith(_GZIP_MAGIC)
            yield from _scan_stream(
                gzip.GzipFile(fileobj=file, mode="rb") if is_gzipped else file
            )
            return
        if length < _MEMBER_HEADER_BYTES or offset + length > file_size:
            raise WarcError("the last record is cut off")
        member = io.BufferedReader(_GzipMemberReader(file), _HEADER_BYTES)
        if headers := _read_headers(member):
            yield Record(headers, partial(_read_block, member, headers))
        offset += length


def split_block(headers: dict[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP status and header lines (None if not HTTP) and raw payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    http_header, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return http_header.decode(errors="replace"), b"".join(payload)


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                break
        return 0


def _scan_stream(stream: BinaryIO) -> Iterator[Record]:
    while headers := _read_headers(stream):
        block_start = stream.tell()
        yield Record(headers, partial(_read_block, stream, headers))
        if stream.tell() == block_start:
            stream.seek(block_start + int(headers["content-length"]))
            _read_record_terminator(stream)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, or return None at EOF. Repeated fields are comma-joined."""
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise WarcError(f"a record starts with {version[:20]!r}")
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            field, _, value = line.partition(":")
            name, value = field.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("a record has no valid Content-Length")
    return headers


def _read_block(stream: BinaryIO, headers: dict[str, str]) -> bytes:
    block = stream.read(int(headers["content-length"]))
    _read_record_terminator(stream)
    return block


def _read_record_terminator(stream: BinaryIO) -> None:
    if stream.read(4) != b"\r\n\r\n":
        raise WarcError("a record does not end where its Content-Length says")
