"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is short enough to use as a record's ``problem``."""


def serialize_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return zlib.compress(header + block + b"\r\n\r\n", gzip_level, wbits=31)


def iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and block of each record in an uncompressed stream."""
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise WarcFormatError("not a record")
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        fields = _parse_header_fields(lines)
        length = number(fields.get("content-length"))
        if length is None or length < 0:
            raise WarcFormatError("record without length")
        yield fields, b"".join(_read_exactly(stream, length))


def number(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning None if it is missing or invalid."""
    return (
        int(value)
        if value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
        else None
    )


def build_chunked_response(
    payload: bytes | None, content_type: str, chunk_bytes: int
) -> bytes:
    """Build an HTTP response with chunked transfer encoding, or only its header if ``payload`` is None."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [header, *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return an HTTP message's body with chunk framing removed. Content encodings such as gzip are not decoded."""
    parts = _HEADER_END.split(message, maxsplit=1)
    if len(parts) < 2:
        raise WarcFormatError("unfinished HTTP head")
    transfer_encoding = _parse_header_fields(parts[0].splitlines()[1:]).get(
        "transfer-encoding", ""
    )
    return (
        b"".join(_iter_chunks(parts[1]))
        if transfer_encoding.lower().endswith("chunked")
        else parts[1]
    )


def _iter_chunks(body: bytes) -> Iterator[bytes]:
    """Yield the data of each chunk, skipping chunk extensions and trailers."""
    offset = 0
    while size_line := _CHUNK_LINE.match(body, offset):
        size = int(size_line[1], 16)
        if not size:
            return
        end = size_line.end() + size
        if end > len(body) or not (terminator := _LINE_END.match(body, end)):
            break
        yield body[size_line.end() : end]
        offset = terminator.end()
    raise WarcFormatError("bad chunk framing")


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase name. A line starting with whitespace continues the previous one."""
    unfolded = re.sub(r"\n[ \t]+", " ", b"\n".join(lines).decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _read_exactly(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield exactly ``length`` bytes in bounded reads, so a corrupt length cannot trigger an oversized allocation."""
    while length:
        data = stream.read(min(length, 1 << 24))
        if not data:
            raise WarcFormatError("truncated record")
        length -= len(data)
        yield data
