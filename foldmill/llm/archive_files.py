"""Stream archive files inside Spark tasks, on any file system that PyArrow supports."""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

MAX_LINE_BYTES = 1 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive is malformed or corrupt."""


def list_archives(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Return the `archive` URI of every non-empty file under `path` with this extension, gzipped or not.

    File contents are not read, but the rows are partitioned by file size.
    """
    options = {
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
        "recursiveFileLookup": True,
    }
    return spark.read.load(path, "binaryFile", **options).selectExpr("path AS archive")


@contextmanager
def opened(uri: str) -> Iterator[BinaryIO]:
    """Open a buffered input stream, decompressing gzip if detected. Corrupt gzip members raise `ArchiveError`."""
    file_system, path = _resolve_uri(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as stream:
        try:
            yield (
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2).startswith(_GZIP_MAGIC)
                else stream
            )
        except (EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ArchiveError(f"broken compression: {error}") from error


@contextmanager
def created(uri: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and rename it to `uri` on success, so failed or retried tasks are safe."""
    file_system, path = _resolve_uri(uri)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, so readers can seek to any record."""
    return gzip.compress(record, compresslevel=1, mtime=0)


def read_exactly(stream: BinaryIO, declared_length: str) -> bytes:
    """Read `declared_length` bytes in chunks, so a corrupt length cannot allocate more memory than the file holds."""
    if not (declared_length.isascii() and declared_length.isdigit()):
        raise ArchiveError(
            f"the declared length {declared_length[:40]!r} is not a number"
        )
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, _BUFFER_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ArchiveError(
            f"the archive ends {remaining} bytes before its last record does"
        )
    return b"".join(chunks)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for `uri`, adding the percent-encoding that Spark omits and PyArrow expects."""
    return fs.FileSystem.from_uri(
        uri if uri.startswith("/") else quote(uri, safe="/:@")
    )
