"""Serialize and parse WARC 1.1 records (ISO 28500) and the chunked HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_READ_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record: ``headers`` keyed by lowercase name and a content ``block`` (None if corrupt)."""

    headers: dict[str, str]
    block: bytes | None

    def number(self, name: str) -> int | None:
        """Parse a header as a signed 64-bit integer, returning None if it is missing or invalid."""
        value = self.headers.get(name, "")
        is_int64 = (
            re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        )
        return int(value) if is_int64 else None


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from consecutive chunks of one file, continuing past corrupt records."""
    stream = io.BufferedReader(_ConcatenatedStream(chunks), 1 << 16)
    for line in stream:
        if not line.startswith(b"WARC/1."):
            continue
        record = Record(_read_headers(stream), None)
        length = record.number("content-length")
        if length is not None and length >= 0:
            content = _read_up_to(stream, length + len(BLANK_LINE))
            if content[length:] == BLANK_LINE:
                record = Record(record.headers, content[:length])
        yield record


def format_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap the payload in an HTTP response with chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return HTTP_RESPONSE_HEADER + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the framing is malformed."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        return None
    position, chunks = header_end.end(), []
    if not _IS_CHUNKED.search(message, 0, position):
        return message[position:]
    while size_line := _CHUNK_SIZE.match(message, position):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        if size > len(message) or not (
            line_end := _LINE_END.match(message, start + size)
        ):
            break
        chunks.append(message[start : start + size])
        position = line_end.end()
    return None


def is_digest_mismatch(digest: str | None, payload: bytes) -> bool:
    """Return whether a hex or base32 digest such as ``sha1:...`` fails to match the payload."""
    algorithm, _, expected = (digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, payload).digest()
    if expected == actual.hex():
        return False
    return expected.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    headers: dict[str, str] = {}
    name = ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _read_up_to(stream: io.BufferedReader, length: int) -> bytes:
    """Read up to ``length`` bytes without preallocating, since the declared length may be wrong."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over an iterable of byte strings."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        num_bytes = min(len(buffer), len(chunk))
        buffer[:num_bytes], self._rest = chunk[:num_bytes], chunk[num_bytes:]
        return num_bytes
