"""Serialise WARC records, and scan their headers without reading their content blocks.

Each record is written as its own gzip member. The member's header stores its length in the
conventional "sl" extra field, so a reader can skip a record without decompressing it. Uncompressed
files and gzip files without that field can also be read.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# Layout of a gzip header with one extra field: magic, method and flags; mtime, level and OS; the
# extra field's size, subfield ID and length; and the member and record lengths.
_MEMBER_HEADER = "<4s6x6sII"
_MEMBER_START = b"\x1f\x8b\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_TRAILER = "<II"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER)
_HEADER_READ_BYTES = 512
_MAX_LINE_BYTES = 1 << 20
# Header values cannot contain control characters or leading or trailing spaces.
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x1f\x7f]|^ | $")

Headers = dict[str, str]


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting null headers and percent-encoding unsafe ones."""
    header_lines = [
        f"{name}: {_UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in headers.items()
        if value is not None
    ]
    warc_header = (
        f"WARC/1.1\r\n{''.join(header_lines)}Content-Length: {len(block)}\r\n\r\n"
    )
    record = b"".join([warc_header.encode(), block, b"\r\n\r\n"])
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    size = _MEMBER_HEADER_BYTES + len(compressed) + struct.calcsize(_MEMBER_TRAILER)
    gzip_header = struct.pack(
        _MEMBER_HEADER, _MEMBER_START, _SKIP_FIELD, size, len(record)
    )
    return (
        gzip_header
        + compressed
        + struct.pack(_MEMBER_TRAILER, zlib.crc32(record), len(record))
    )


def scan_records(file: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lower-case name, and a function that reads its block.

    Calling the function is optional, but only valid before advancing to the next record. A corrupt
    or truncated file raises an error.
    """
    size = file.seek(0, io.SEEK_END)
    offset = 0
    while offset < size:
        file.seek(offset)
        header_bytes = file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
        signature, extra_field, member_size, _ = struct.unpack(
            _MEMBER_HEADER, header_bytes
        )
        file.seek(offset)
        if (signature, extra_field) != (_MEMBER_START, _SKIP_FIELD):
            yield from _scan_stream(
                gzip.open(file) if signature.startswith(_GZIP_MAGIC) else file
            )
            return
        offset += member_size
        if offset > size or member_size <= _MEMBER_HEADER_BYTES:
            raise ValueError("A WARC record is cut short")
        yield _read_member_record(
            io.BufferedReader(_GzipMember(file, member_size), _HEADER_READ_BYTES)
        )


def extract_http_body(block: bytes) -> bytes:
    """Return the raw body of an HTTP message, without decoding it."""
    separator = re.search(rb"\r?\n\r?\n", block)
    return block[separator.end() :] if separator else b""


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._unread = file, size
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            chunk = self._file.read(min(self._unread, len(buffer)))
            self._unread -= len(chunk)
            data = self._inflater.decompress(
                self._inflater.unconsumed_tail + chunk, len(buffer)
            )
            if not (data or chunk or self._inflater.eof):
                raise ValueError("A WARC record is cut short")
        buffer[: len(data)] = data
        return len(data)


def _read_member_record(member: BinaryIO) -> tuple[Headers, Callable[[], bytes]]:
    headers = _read_headers(member)
    if headers is None:
        raise ValueError("A gzip member holds no WARC record")
    length = int(headers["content-length"])
    # Read to the end of the member so that its checksum is verified.
    return headers, lambda: _check_block_length(member.read()[:length], length)


def _scan_stream(stream: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    while (headers := _read_headers(stream)) is not None:
        length = int(headers["content-length"])
        block_end = stream.tell() + length
        yield headers, lambda: _check_block_length(stream.read(length), length)
        stream.seek(block_end)
        if stream.read(2) not in (b"\r\n", b"\n\n"):
            raise ValueError("A WARC record does not end where its length says")


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Parse the next record's headers, or return None at the end of the stream."""
    while (version := stream.readline(_MAX_LINE_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"Expected a WARC record but found {version[:40]!r}")
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A WARC record lacks its length")
    return headers


def _check_block_length(block: bytes, length: int) -> bytes:
    if len(block) < length:
        raise ValueError("A WARC record is cut short")
    return block
