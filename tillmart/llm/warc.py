"""Parse and serialize individual WARC 1.1 records and their CDXJ index lines."""

import json
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from tillmart.llm.zip_directory import GZIP, DamagedArchiveError, inflate

# The WARC profile URI for identical-payload revisit records, and their MIME type in an index.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
REVISIT_MIME = "warc/revisit"

_END_OF_HEADERS = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Higher levels save only a few per cent on records this small and take up to twice as long.
_GZIP_LEVEL = 3
_URL_PATTERN = re.compile(r"(?:[^/]*://)?(?:www\.)?([^/?#]*)([^#]*)")


class Record(NamedTuple):
    headers: dict[str, str]  # keyed by lowercase header name
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse a single record, decompressing it first if it is a gzip member."""
        try:
            if data.startswith(_GZIP_MAGIC):
                data = b"".join(inflate([data], GZIP))
            raw_headers, _, body = data.partition(_END_OF_HEADERS)
            headers = _parse_headers(raw_headers)
            content_length = int(headers["content-length"])
        except (zlib.error, KeyError, ValueError) as error:
            raise DamagedArchiveError(f"not a WARC record: {error}") from error
        if not raw_headers.startswith(b"WARC/") or len(body) < content_length:
            raise DamagedArchiveError("not a whole WARC record")
        return cls(headers, body[:content_length])

    def payload(self) -> bytes:
        """Return the content block with any HTTP headers and chunked transfer encoding removed."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return self.block
        raw_headers, _, body = self.block.partition(_END_OF_HEADERS)
        is_chunked = (
            _parse_headers(raw_headers).get("transfer-encoding", "").lower()
            == "chunked"
        )
        return _decode_chunked_body(body) if is_chunked else body


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    raw_headers = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode()
    return zlib.compress(
        _END_OF_HEADERS.join([raw_headers, block, b""]), _GZIP_LEVEL, GZIP
    )


def format_index_line(timestamp: str, entry: Mapping[str, object]) -> str:
    """Format a CDXJ line. Its SURT key reverses the host labels so a site's pages sort together."""
    host, path_and_query = _URL_PATTERN.match(entry["url"].lower()).groups()
    surt_key = f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
    return f"{surt_key} {timestamp} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Return a CDXJ line's fields and ``timestamp``, or None for a blank or metadata line."""
    if not line.strip() or line.startswith((b"!meta ", b"!OpenWayback")):
        return None
    try:
        _, timestamp, fields = line.decode().split(" ", 2)
        return json.loads(fields) | {"timestamp": timestamp}
    except (ValueError, TypeError) as error:
        raise DamagedArchiveError(f"not a CDXJ line: {line[:200]!r}") from error


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Some crawlers decode the body but keep the header; such a body is returned unchanged.
    """
    chunks, offset = [], 0
    while header := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        chunks.append(body[header.end() : header.end() + size])
        offset = min(header.end() + size + 2, len(body))
    return body
