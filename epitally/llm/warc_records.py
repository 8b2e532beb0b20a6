"""Serialize, parse and validate individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since the format requires a target URI.
_DEFAULT_TARGET_URI = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def sha1_label(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(page: dict, date: str) -> bytes:
    """Serialize ``page`` as a response record, or as a revisit without payload if it has an ``original``.

    All headers are derived from ``page`` and ``date``, so the output is deterministic.
    """
    payload = page["payload"]
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block += _BLANK_LINE + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["sort_key"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["sort_key"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    headers |= {
        "WARC-Payload-Digest": sha1_label(payload),
        "WARC-Block-Digest": sha1_label(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, so readers can seek to any record. No timestamp is stored."""
    compressor = zlib.compressobj(wbits=31)
    return compressor.compress(record) + compressor.flush()


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse records from an uncompressed stream, raising ``ValueError`` on truncation or a digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        record_id = headers.get("warc-record-id")
        record_type = headers.get("warc-type")
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"Record {record_id} is cut off")
        payload = block.partition(_BLANK_LINE)[2] if record_type == "response" else None
        for name, data in (
            ("warc-block-digest", block),
            ("warc-payload-digest", payload),
        ):
            if (
                data is not None
                and name in headers
                and headers[name] != sha1_label(data)
            ):
                raise ValueError(f"Record {record_id} does not match its {name}")
        yield {
            "record_id": record_id,
            "record_type": record_type,
            "page_id": int(headers["page-id"]) if "page-id" in headers else None,
            "url": (
                None
                if headers.get("warc-target-uri") == _DEFAULT_TARGET_URI
                else headers.get("warc-target-uri")
            ),
            "payload_digest": headers.get("warc-payload-digest"),
            "refers_to": headers.get("warc-refers-to"),
            "payload": payload,
        }


def _record_id(sort_key: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, sort_key.hex()).urn}>"


def _encode_target_uri(url: bytes | None) -> str:
    """Format a URL as a header value, percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else _DEFAULT_TARGET_URI
