"""Serialization and parsing of WARC 1.1 response and revisit records (ISO 28500)."""

import string
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

# The version line, separator and identical-payload revisit profile defined by the standard.
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_PLACEHOLDER_URL = "about:invalid"


class Record(NamedTuple):
    """A WARC response or revisit record.

    A revisit has no payload and references its response in ``refers_to``. The digest is unprefixed hex SHA-256.
    """

    record_id: str
    refers_to: str | None
    page_id: int | None
    url: str | None
    date: str
    payload_digest: str
    payload: bytes | None


RECORD_SCHEMA = "record_id string, refers_to string, page_id long, url string, date string, payload_digest string, payload binary"


def serialize(record: Record) -> bytes:
    """Serialize a record with its trailing blank lines, percent-encoding invalid URI characters such as line breaks."""
    is_revisit = record.refers_to is not None
    length_header = (
        b"" if is_revisit else b"\r\nContent-Length: %d" % len(record.payload)
    )
    block = _HTTP_HEAD + length_header + _BLANK_LINE + (record.payload or b"")
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": (
            quote(record.url, safe=string.punctuation)
            if record.url
            else _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record.refers_to,
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse(content: bytes) -> Iterator[Record]:
    """Parse any number of concatenated records written by ``serialize``. A malformed record raises an error."""
    offset = 0
    while offset < len(content):
        block_start = content.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
        version, *lines = content[offset:block_start].decode().split("\r\n")[:-2]
        headers = dict(line.split(": ", 1) for line in lines)
        block_end = block_start + int(headers["Content-Length"])
        if version != _VERSION or not content.startswith(_BLANK_LINE, block_end):
            raise ValueError(f"There is no whole WARC record at byte {offset}.")
        payload_start = content.index(_BLANK_LINE, block_start, block_end) + len(
            _BLANK_LINE
        )
        yield Record(
            record_id=headers["WARC-Record-ID"],
            refers_to=headers.get("WARC-Refers-To"),
            page_id=int(headers["Page-ID"]) if "Page-ID" in headers else None,
            url=(
                None
                if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
                else headers["WARC-Target-URI"]
            ),
            date=headers["WARC-Date"],
            payload_digest=headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            payload=(
                None
                if headers["WARC-Type"] == "revisit"
                else content[payload_start:block_end]
            ),
        )
        offset = block_end + len(_BLANK_LINE)
