"""Encode and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import zlib
from collections.abc import Iterator
from typing import BinaryIO

RESPONSE, REVISIT = "response", "revisit"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, captured_at string, refers_to_id string, "
    "refers_to_url string, payload_digest string, payload binary"
)

# The standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


def compress(data: bytes) -> bytes:
    """Compress ``data`` into one gzip member. Members can be concatenated and still be read individually."""
    return zlib.compress(data, wbits=_GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    """Decompress one gzip member and verify its CRC."""
    return zlib.decompress(member, wbits=_GZIP_WBITS)


def build_warcinfo_record(file_name: str, record_id: str, captured_at: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": captured_at,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: roadloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, captured_at: str) -> bytes:
    """Build a page's response or revisit record. A revisit has the same HTTP header but an empty ``payload``."""
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": captured_at,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["record_type"] == REVISIT:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": page["refers_to_id"],
            "WARC-Refers-To-Target-URI": page["refers_to_url"],
            "WARC-Refers-To-Date": captured_at,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    return _encode_record(headers, http_header.encode() + _BLANK_LINE + page["payload"])


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of an uncompressed stream as ``RECORD_SCHEMA`` rows.

    The payload is the raw HTTP body, without decoding. A malformed or truncated record raises ``ValueError``.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record can't begin with {version[:40]!r}")
        lines = (
            line.decode(errors="replace").partition(":")
            for line in iter(lambda: stream.readline().strip(), b"")
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in lines}
        block = stream.read(int(headers.get("content-length", "")))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"the WARC record {headers.get('warc-record-id')} doesn't end where it says"
            )
        if headers.get("warc-type") in (RESPONSE, REVISIT):
            is_http = headers.get("content-type", "").startswith("application/http")
            yield {
                "page_id": int(headers["page-id"]) if "page-id" in headers else None,
                "url": headers.get("warc-target-uri"),
                "record_type": headers["warc-type"],
                "record_id": headers.get("warc-record-id"),
                "captured_at": headers.get("warc-date"),
                "refers_to_id": headers.get("warc-refers-to"),
                "refers_to_url": headers.get("warc-refers-to-target-uri"),
                "payload_digest": headers.get("warc-payload-digest"),
                "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
            }


def _encode_record(headers: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )
