"""Read legacy ARC records (versions 1 and 2), and read and serialize WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

from tonemill.errors import TonemillError

# Header line fields by ARC version.
ARC_FIELDS = {
    b"1": ("url", "address", "date", "content_type", "length"),
    b"2": (
        "url",
        "address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file",
        "length",
    ),
}
FILE_DESCRIPTION = "filedesc:"
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 24
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
_INVALID_URI_BYTES = re.compile(rb"[^\x21-\x7E]")


class CorruptArchiveError(TonemillError):
    """Raised when a corrupt record prevents reading the rest of an archive."""


class ArcRecord(NamedTuple):
    """An ARC record mapped to WARC fields. Its full content is ``http_head`` followed by ``payload``."""

    record_type: str
    url: str
    address: str
    date: str
    content_type: str
    http_head: bytes
    payload: bytes


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head (status line and headers) and body. Non-HTTP content has an empty head."""
    head_match = _HTTP_HEADER_PATTERN.match(content)
    return (
        (head_match[0], content[head_match.end() :]) if head_match else (b"", content)
    )


def _read_declared_bytes(stream: BinaryIO, declared_length: str) -> bytes:
    """Read exactly ``declared_length`` bytes, in chunks so that a corrupt length cannot cause a huge allocation."""
    if not declared_length.isdecimal():
        raise CorruptArchiveError(f"{declared_length[:40]!r} is not a length")
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"a record lacks {remaining} of its {declared_length} bytes"
        )
    return b"".join(chunks)


def _to_warc_date(arc_date: str) -> str:
    """Convert an ARC date (GMT) to WARC format. Early crawlers omitted seconds or added fractional seconds."""
    try:
        return (
            datetime.fromisoformat(
                f"{arc_date[:8]}T{arc_date[8:14].ljust(6, '0')}"
            ).isoformat()
            + "Z"
        )
    except ValueError:
        raise CorruptArchiveError(f"{arc_date[:40]!r} is not a date") from None


def _build_arc_record(header: Mapping[str, str], content: bytes) -> ArcRecord:
    url = header["url"]
    content_type = header["content_type"]
    http_head, payload = split_http(content)
    if url.startswith(FILE_DESCRIPTION):
        record_type = "warcinfo"
    else:
        record_type = "response" if http_head or url.startswith("dns:") else "resource"
    if http_head or "/" not in content_type:
        content_type = HTTP_RESPONSE if http_head else "application/octet-stream"
    return ArcRecord(
        record_type,
        url,
        header["address"],
        _to_warc_date(header["date"]),
        content_type,
        http_head,
        payload,
    )


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file. Each ``filedesc:`` record sets the header layout from that point on."""
    fields = None
    while line := stream.readline(_MAX_LINE_BYTES):
        tokens = [
            _INVALID_URI_BYTES.sub(
                lambda match: b"%%%02X" % match[0][0], token
            ).decode()
            for token in line.split()
        ]
        if not tokens:
            continue
        content = _read_declared_bytes(stream, tokens[-1])
        if tokens[0].startswith(FILE_DESCRIPTION):
            fields = ARC_FIELDS.get(content.partition(b" ")[0])
        if fields is None:
            raise CorruptArchiveError(
                "no description of ARC version 1 or 2 comes first"
            )
        if len(tokens) < len(fields):
            raise CorruptArchiveError(
                f"a header line has {len(tokens)} of {len(fields)} fields"
            )
        # Early crawlers did not escape spaces in URLs, so a URL can span several tokens.
        url_token_count = len(tokens) - len(fields) + 1
        yield _build_arc_record(
            dict(
                zip(
                    fields,
                    ["%20".join(tokens[:url_token_count]), *tokens[url_token_count:]],
                )
            ),
            content,
        )


def serialize_warc_record(
    record: ArcRecord, record_id: str, original: Mapping[str, str] | None = None
) -> bytes:
    """Serialize an ARC record as WARC. If ``original`` is given, return a revisit record that refers to it."""
    block = record.http_head if original else record.http_head + record.payload
    headers = {
        "WARC-Type": "revisit" if original else record.record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": record.date,
    }
    if record.record_type != "warcinfo":
        headers |= {
            "WARC-Target-URI": record.url,
            "WARC-Payload-Digest": f"sha1:{sha1_base32(record.payload)}",
        }
        if record.address.strip("0.-"):
            headers["WARC-IP-Address"] = record.address
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    headers |= {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": record.content_type,
        "Content-Length": len(block),
    }
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block, verifying its SHA-1 digest if present."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"{line[:40]!r} does not begin a WARC record")
        headers = {}
        while line := stream.readline(_MAX_LINE_BYTES).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = _read_declared_bytes(stream, headers.get("content-length", ""))
        digest_match = re.fullmatch(
            "sha1:([A-Z2-7]{32})", headers.get("warc-block-digest", "")
        )
        if digest_match and digest_match[1] != sha1_base32(block):
            raise CorruptArchiveError(
                f"the block of {headers.get('warc-record-id')} does not match its digest"
            )
        yield headers, block
