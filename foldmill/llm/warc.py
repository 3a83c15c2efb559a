"""Parse and serialize WARC 1.1 records, and convert legacy ARC records to WARC."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from foldmill.llm.arc import ArcRecord
from foldmill.llm.archive_files import MAX_LINE_BYTES, ArchiveError, read_exactly

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class WarcRecord:
    fields: dict[str, str]
    block: bytes

    @classmethod
    def from_arc(cls, record: ArcRecord, archive: str) -> WarcRecord:
        """The equivalent record: `warcinfo` for a version block, `response` for HTTP and DNS, else `resource`.

        Its id is a name-based UUID of the archive and offset, so converting again gives the same record.
        """
        header = record.header
        scheme = header["url"].partition(":")[0].lower()
        is_http = record.content.startswith(b"HTTP/")
        fields = {
            "WARC-Type": "response" if is_http or scheme == "dns" else "resource",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{record.offset}').urn}>",
            "WARC-Date": arc_date_to_iso(header["date"]),
            "WARC-Block-Digest": digest(record.content),
            "Content-Type": HTTP_RESPONSE if is_http else header["content_type"],
        }
        if scheme == "filedesc":
            return cls(fields | {"WARC-Type": "warcinfo"}, record.content)
        fields["WARC-Target-URI"] = escape_uri(header["url"])
        fields["WARC-Payload-Digest"] = digest(
            cls(fields, record.content).head_and_payload()[1]
        )
        if header["ip_address"] not in ("-", "0", "0.0.0.0"):
            fields["WARC-IP-Address"] = header["ip_address"]
        return cls(fields, record.content)

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP head (status line and headers, empty if not HTTP) and its payload."""
        if not self.fields.get("Content-Type", "").startswith("application/http"):
            return b"", self.block
        header_end = _HEADER_END_PATTERN.search(self.block).end()
        return self.block[:header_end], self.block[header_end:]

    def as_revisit(self, record_id: str, target_uri: str, date: str) -> WarcRecord:
        """Return a revisit record that omits the payload and refers to the original record that stores it."""
        http_head = self.head_and_payload()[0]
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": target_uri,
            "WARC-Refers-To-Date": date,
            "WARC-Block-Digest": digest(http_head),
        }
        return WarcRecord(self.fields | revisit_fields, http_head)

    def to_bytes(self) -> bytes:
        lines = (
            f"{name}: {value}\r\n"
            for name, value in (
                self.fields | {"Content-Length": len(self.block)}
            ).items()
        )
        return b"".join(
            [f"WARC/1.1\r\n{''.join(lines)}\r\n".encode(), self.block, b"\r\n\r\n"]
        )


# Canonical casing of the header fields this library reads. WARC field names are case-insensitive.
_CANONICAL_FIELD_NAMES = {
    name.lower(): name
    for name in (
        "WARC-Type",
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
        "WARC-Refers-To",
        "WARC-Block-Digest",
        "WARC-Payload-Digest",
        "Content-Type",
        "Content-Length",
    )
}


def read_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a WARC stream. Raises `ArchiveError` on corrupt data or a SHA-1 block digest mismatch."""
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"a record begins with {line[:40]!r}")
        fields = _read_fields(stream)
        block = read_exactly(stream, fields.pop("Content-Length", ""))
        if digest_to_hex(fields.get("WARC-Block-Digest")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise ArchiveError(
                f"the block of {fields.get('WARC-Record-ID')} does not match its digest"
            )
        yield WarcRecord(fields, block)


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def digest_to_hex(digest_field: str | None) -> str | None:
    """Convert a Base32 or Base16 SHA-1 digest field to unprefixed lowercase hex. Return None for any other input."""
    if not (
        match := re.fullmatch(
            "SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", (digest_field or "").upper()
        )
    ):
        return None
    return base64.b32decode(match[1]).hex() if match[1] else match[2].lower()


def arc_date_to_iso(arc_date: str) -> str:
    """Convert YYYYMMDDhhmmss to an ISO 8601 UTC timestamp.

    Missing time digits default to zero. A missing or invalid date returns `UNKNOWN_DATE`.
    """
    digits = arc_date.ljust(14, "0")
    try:
        return f"{datetime(int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))).isoformat()}Z"
    except ValueError:
        return UNKNOWN_DATE


def escape_uri(uri: str) -> str:
    """Percent-encode spaces and control characters, which would break a header line."""
    return _UNSAFE_URI_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", uri)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = _CANONICAL_FIELD_NAMES.get(name.lower(), name)
            fields[name] = value.strip(" \t")
    return fields
