"""Serialization and parsing of WARC 1.1 response and revisit records."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from tunemill.errors import DataQualityError

RESPONSE, REVISIT = "response", "revisit"

# WARC format constants. Page-ID is a custom header field that other readers ignore.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"
_DOUBLE_CRLF = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_PLACEHOLDER_URI = "about:invalid"


class Record(NamedTuple):
    """A page's WARC record. A revisit references the ``original`` record and has no payload."""

    record_id: str
    page_id: int | None
    url: str | None
    record_type: str
    original: str | None
    payload_digest: str
    payload: bytes | None


RECORD_SCHEMA = (
    "record_id STRING, page_id LONG, url STRING, record_type STRING, original STRING,"
    " payload_digest STRING, payload BINARY"
)


def record_id(page_id: int | None, payload_digest: str, date: str) -> str:
    """Return a deterministic record id, so revisits can reference the original without a lookup."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{date}/{page_id}/{payload_digest}").urn


def serialize_record(record: Record, payload_length: int, date: str) -> bytes:
    """Serialize a record to WARC bytes, percent-encoding invalid characters in its URI."""
    block = (
        _HTTP_HEADER_TEMPLATE % payload_length + _DOUBLE_CRLF + (record.payload or b"")
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(record.url, _URI_SAFE_CHARS) if record.url else _PLACEHOLDER_URI
        ),
        "WARC-Payload-Digest": _DIGEST_LABEL + record.payload_digest,
        "WARC-Profile": record.original and _REVISIT_PROFILE,
        "WARC-Refers-To": record.original and f"<{record.original}>",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def parse_records(data: bytes) -> Iterator[Record]:
    """Parse ``data`` as concatenated records written by ``serialize_record``."""
    offset = 0
    while offset < len(data):
        try:
            record, offset = _parse_record(data, offset)
        except (KeyError, ValueError) as error:
            raise DataQualityError(
                f"No WARC record at byte {offset}: {error}"
            ) from error
        yield record


def _parse_record(data: bytes, offset: int) -> tuple[Record, int]:
    header_end = data.index(_DOUBLE_CRLF, offset)
    version, *lines = data[offset:header_end].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_DOUBLE_CRLF)
    block_end = block_start + int(fields["Content-Length"])
    if version != _VERSION or not data.startswith(_DOUBLE_CRLF, block_end):
        raise ValueError("its version or length is wrong")

    payload_start = data.index(_DOUBLE_CRLF, block_start, block_end) + len(_DOUBLE_CRLF)
    record = Record(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        page_id=int(fields["Page-ID"]) if "Page-ID" in fields else None,
        url=(
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URI
            else fields["WARC-Target-URI"]
        ),
        record_type=fields["WARC-Type"],
        original=fields.get("WARC-Refers-To", "").strip("<>") or None,
        payload_digest=fields["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL),
        payload=(
            data[payload_start:block_end] if fields["WARC-Type"] == RESPONSE else None
        ),
    )
    return record, block_end + len(_DOUBLE_CRLF)
