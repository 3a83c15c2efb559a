"""Convert a collection of legacy ARC files to deduplicated WARC files, and read WARC files into a DataFrame.

Payloads are never shuffled. The first pass builds an index of payload digests, which Spark uses to find duplicates.
The second pass streams each ARC file into a WARC file, rewriting its duplicates as revisit records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldmill.llm.arc import read_arc
from foldmill.llm.archive_files import (
    ArchiveError,
    created,
    gzip_member,
    list_archives,
    opened,
)
from foldmill.llm.batches import SLICE_BYTES, Batches
from foldmill.llm.tables import ScratchStore
from foldmill.llm.warc import WarcRecord, digest_to_hex, read_warc

MIN_REVISIT_BYTES = 1000

_RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, date string, target_uri string, refers_to string, "
    "http_head string, payload_digest string, payload_bytes long, payload binary"
)
_MANIFEST_SCHEMA = (
    "archive string, warc string, n_records long, n_revisits long, error string"
)
_BATCH_ROWS = 4096


def convert_arc_files(
    spark: SparkSession,
    arc_path: str,
    warc_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | str = "date",
) -> DataFrame:
    """Convert each `.arc` or `.arc.gz` file under `arc_path` to `.warc.gz`, and return one manifest row per file.

    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the lowest
    `precedence` value keeps the payload and the rest become revisit records. `precedence` is an expression over the
    columns of `read_warc_files`; nulls sort first and the record ID breaks ties. Duplicate captures are never dropped.

    A corrupt file is converted up to the first error, which is reported in the `error` column. Empty files and an
    empty directory produce no rows. `warc_dir` must be accessible from every executor.
    """
    scratch = ScratchStore(spark)
    archives = list_archives(spark, arc_path, "arc")
    records = _build_records_df(archives, _read_arc_until_error, with_payloads=False)
    candidates = records.where(
        (F.col("record_type") == "response")
        & (F.col("payload_bytes") >= min_revisit_bytes)
    )
    record_ref = F.struct(
        F.coalesce(precedence).alias("precedence"), "record_id", "target_uri", "date"
    )
    index = scratch.table(
        candidates.select(
            "archive", "payload_digest", "payload_bytes", record_ref.alias("own")
        )
    )

    dedup_keys = ["payload_digest", "payload_bytes"]
    duplicates = (
        index.groupBy(*dedup_keys)
        .agg(F.min("own").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = index.join(scratch.table(duplicates), dedup_keys).where(
        "own.record_id != original.record_id"
    )
    revisits_by_archive = revisits.groupBy("archive").agg(
        F.collect_list(F.struct("own.record_id", "original")).alias("revisits")
    )

    def convert_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, archive_revisits in zip(
                batch["archive"].to_pylist(), batch["revisits"]
            ):
                originals = {
                    revisit["record_id"]: revisit["original"]
                    for revisit in archive_revisits.as_py() or []
                }
                yield pa.RecordBatch.from_pylist(
                    [_convert_file(archive, warc_dir, originals)], schema
                )

    # Each row is tiny but represents a whole file to convert, so Spark must not coalesce these partitions.
    tasks = archives.repartition(max(1, archives.count()), "archive").join(
        revisits_by_archive, "archive", "left"
    )
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))
    return scratch.table(tasks.mapInArrow(convert_partition, _MANIFEST_SCHEMA))


def read_warc_files(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `path`, one row per record. A corrupt file fails the job.

    `payload_digest` is the declared SHA-1 in hex; for a revisit, it is the payload digest of the `refers_to` record.
    `payload` and `payload_bytes` cover only the bytes stored in the record itself, after its `http_head`.
    """
    return _build_records_df(
        list_archives(spark, path, "warc"), _read_warc_records, with_payloads
    )


def _read_warc_records(archive: str) -> Iterator[WarcRecord]:
    with opened(archive) as stream:
        yield from read_warc(stream)


def _read_arc_as_warc(archive: str) -> Iterator[WarcRecord]:
    with opened(archive) as stream:
        for record in read_arc(stream):
            yield WarcRecord.from_arc(record, archive)


def _read_arc_until_error(archive: str) -> Iterator[WarcRecord]:
    """Yield converted records up to the first `ArchiveError`, which is left for the second pass to report."""
    with suppress(ArchiveError):
        yield from _read_arc_as_warc(archive)


def _convert_file(archive: str, warc_dir: str, originals: dict[str, dict]) -> dict:
    # Append a hash of the path so that same-named files from different directories do not overwrite each other.
    stem = archive.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    output_path = (
        f"{warc_dir}/{stem}-{hashlib.sha1(archive.encode()).hexdigest()[:12]}.warc.gz"
    )
    manifest_row = {
        "archive": archive,
        "warc": output_path,
        "n_records": 0,
        "n_revisits": 0,
        "error": None,
    }
    with created(output_path) as stream:
        try:
            for record in _read_arc_as_warc(archive):
                if original := originals.get(record.fields["WARC-Record-ID"]):
                    record = record.as_revisit(
                        original["record_id"], original["target_uri"], original["date"]
                    )
                    manifest_row["n_revisits"] += 1
                stream.write(gzip_member(record.to_bytes()))
                manifest_row["n_records"] += 1
        except ArchiveError as error:
            manifest_row["error"] = str(error)
    return manifest_row


def _build_records_df(
    archives: DataFrame,
    reader: Callable[[str], Iterable[WarcRecord]],
    with_payloads: bool,
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            for record in reader(archive):
                rows.append(_row(archive, record, with_payloads))
                batch_bytes += len(record.block)
                if batch_bytes >= SLICE_BYTES or len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    records = archives.mapInArrow(read_partition, _RECORD_SCHEMA)
    return records if with_payloads else records.drop("payload")


def _row(archive: str, record: WarcRecord, with_payload: bool) -> dict:
    http_head, payload = record.head_and_payload()
    return {
        "archive": archive,
        "record_id": record.fields.get("WARC-Record-ID"),
        "record_type": record.fields.get("WARC-Type"),
        "date": record.fields.get("WARC-Date"),
        "target_uri": record.fields.get("WARC-Target-URI"),
        "refers_to": record.fields.get("WARC-Refers-To"),
        "http_head": http_head.decode("latin-1"),
        "payload_digest": digest_to_hex(record.fields.get("WARC-Payload-Digest")),
        "payload_bytes": len(payload),
        "payload": payload if with_payload else None,
    }
