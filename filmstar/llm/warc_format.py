"""Serialize and parse WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_TERMINATOR = b"\r\n\r\n"

_VERSION = re.compile(rb"WARC/\d\.\d+\r?\n")
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_READ_BYTES = 2**24


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + RECORD_TERMINATOR + block + RECORD_TERMINATOR


def parse_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield (fields, block, fault) for each record in an uncompressed stream.

    Field names are lowercased. ``fault`` is an error code: ``header`` if Content-Length is missing
    or invalid, ``truncated`` if the stream ends mid-block, and ``framing`` if the block is not
    followed by a line break. After an error, parsing resumes at the next record.
    """
    while line := stream.readline(_READ_BYTES):
        if not _VERSION.fullmatch(line):
            continue
        fields = _parse_fields(stream)
        if not re.fullmatch(r"[0-9]{1,18}", length := fields.get("content-length", "")):
            yield fields, b"", "header"
            continue
        parts, remaining = [], int(length)
        while remaining and (part := stream.read(min(remaining, _READ_BYTES))):
            parts.append(part)
            remaining -= len(part)
        fault = (
            "truncated"
            if remaining
            else "framing" if stream.readline(2).strip() else None
        )
        yield fields, b"".join(parts), fault


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = ""
    while line := stream.readline(_READ_BYTES).decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name in fields:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def split_http(message: bytes) -> tuple[str, bytes | None]:
    """Split an HTTP message into header and payload. The payload is None if chunks are malformed."""
    header, *body = _HEAD_END.split(message, maxsplit=1)
    payload = b"".join(body)
    return header.decode("latin-1"), (
        _decode_chunked(payload) if _IS_CHUNKED.search(header) else payload
    )


def _decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, or return None if it is malformed.

    Chunk extensions and trailers are ignored. An empty body decodes to an empty payload.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_START.match(body, offset):
        data_end = size_match.end() + int(size_match[1], 16)
        if data_end == size_match.end():
            return b"".join(chunks)
        if data_end > len(body) or not (end_match := _CHUNK_END.match(body, data_end)):
            break
        chunks.append(body[size_match.end() : data_end])
        offset = end_match.end()
    return None if body else b""
