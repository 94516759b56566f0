"""Serialize and parse WARC 1.1 records and the HTTP responses inside them."""

import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW_BITS = 31
READ_BYTES = 16 << 10
MAX_HEAD_BYTES = 4 << 20

# Matches a start line and header lines up to a blank line, a layout shared by WARC and HTTP.
RECORD_HEAD = re.compile(rb"\s*+(.*+)\n((?:[^\r\n].*+\n)*+)\r?\n")
STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
CHUNK_HEAD = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")

Headers = dict[str, str]


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * CRLF
    )


def parse_records(archive: bytes) -> Iterator[tuple[Headers, bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block. Raise ValueError on reaching corrupt data."""
    buffer = bytearray()
    chunks = _inflate(archive) if archive.startswith(GZIP_MAGIC) else _cut(archive)
    for chunk in chunks:
        buffer += chunk
        while head := RECORD_HEAD.match(buffer):
            headers = _parse_headers(head[2]) if head[1].startswith(b"WARC/") else {}
            start = head.end()
            if (length := parse_unsigned_int(headers.get("content-length"))) is None:
                raise ValueError("malformed record header")
            while len(buffer) < start + length:
                if (chunk := next(chunks, None)) is None:
                    raise ValueError("truncated record")
                buffer += chunk
            yield headers, bytes(buffer[start : start + length])
            del buffer[: start + length]
        if len(buffer) > MAX_HEAD_BYTES:
            raise ValueError("malformed record header")
    if buffer.strip():
        raise ValueError("truncated record")


def parse_unsigned_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) < 19 else None


def format_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def parse_chunks(body: bytes) -> bytes:
    """Decode a body with chunked transfer encoding, skipping chunk extensions and trailers."""
    chunks, offset = [], 0
    while head := CHUNK_HEAD.match(body, offset):
        if not (size := int(head[1], 16)):
            return b"".join(chunks)
        offset = head.end() + size + len(CRLF)
        if body[offset - len(CRLF) : offset] != CRLF:
            break
        chunks.append(body[head.end() : head.end() + size])
    raise ValueError("broken chunk framing")


def parse_response(block: bytes) -> tuple[int | None, bytes]:
    """Return the status code and payload of an HTTP response. Any Content-Encoding is left undecoded."""
    if not (head := RECORD_HEAD.match(block)):
        return None, b""
    status = STATUS_LINE.match(head[1])
    body = block[head.end() :]
    chunked = "chunked" in _parse_headers(head[2]).get("transfer-encoding", "").lower()
    return int(status[1]) if status else None, (
        parse_chunks(body) if chunked and body else body
    )


def _parse_headers(lines: bytes) -> Headers:
    unfolded = (
        lines.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[:-1])
    return {name.rstrip().lower(): value.strip(" \t") for name, _, value in fields}


def _cut(archive: bytes) -> Iterator[bytes]:
    return (
        archive[start : start + READ_BYTES]
        for start in range(0, len(archive), READ_BYTES)
    )


def _inflate(archive: bytes) -> Iterator[bytes]:
    """Decompress gzip members incrementally. Avoids `gzip.GzipFile`, which copies its large buffer for each member."""
    decompressor = None
    for chunk in _cut(archive):
        while chunk:
            decompressor = decompressor or zlib.decompressobj(GZIP_WINDOW_BITS)
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as exc:
                raise ValueError("damaged gzip stream") from exc
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise ValueError("truncated gzip stream")
