"""Read legacy ARC web archives, versions 1 and 2."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

from foldmill.llm.archive_files import MAX_LINE_BYTES, ArchiveError, read_exactly

# Record header fields by ARC format version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file_name",
        "length",
    ),
}


@dataclass(frozen=True)
class ArcRecord:
    """A record's header fields and content, and the byte offset of its header in the uncompressed archive."""

    offset: int
    header: dict[str, str]
    content: bytes


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield an archive's records, its version block first, holding one at a time.

    Content is read by its declared length, so it may hold anything. An empty stream has no records. A
    damaged one raises `ArchiveError` after the records before the damage.
    """
    version, offset = None, 0
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            offset += len(line)
            continue
        text = line.decode(errors="replace").rstrip()
        if text.startswith("filedesc:"):
            content = read_exactly(stream, text.rpartition(" ")[2])
            version = _parse_version(content)
            header = _parse_header(text, version)
        elif version is None:
            raise ArchiveError("the archive does not begin with a version block")
        else:
            header = _parse_header(text, version)
            content = read_exactly(stream, header["length"])
        yield ArcRecord(offset, header, content)
        offset += len(line) + len(content)


def _parse_version(block: bytes) -> int:
    raw_version = block.partition(b" ")[0]
    if not raw_version.isdigit() or int(raw_version) not in HEADER_FIELDS:
        raise ArchiveError(f"unknown ARC version {raw_version[:20]!r}")
    return int(raw_version)


def _parse_header(line: str, version: int) -> dict[str, str]:
    """Parse a header line, splitting from the right because old crawlers left unescaped spaces in URLs."""
    field_names = HEADER_FIELDS[version]
    values = line.rsplit(" ", len(field_names) - 1)
    if len(values) != len(field_names):
        raise ArchiveError(
            f"a version {version} header has {len(field_names)} fields: {line[:200]!r}"
        )
    return dict(zip(field_names, values))
