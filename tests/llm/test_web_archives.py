"""Tests for ARC to WARC conversion on hand-built archives. All addresses, captures and corruption are synthetic."""

import gzip
import hashlib
import io

import pytest

from foldmill.llm.arc import read_arc
from foldmill.llm.archive_files import ArchiveError
from foldmill.llm.warc import UNKNOWN_DATE, WarcRecord, arc_date_to_iso, read_warc
from foldmill.llm.web_archives import convert_arc_files, read_warc_files

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def build_arc_record(version, url, content, date="19961104142103"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def build_version_block(version):
    return build_arc_record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Made Up\nURL IP-address and so on\n".encode(),
    )


def convert_arc_to_warc(archive: bytes) -> list[WarcRecord]:
    return [
        WarcRecord.from_arc(record, "old.arc")
        for record in read_arc(io.BytesIO(archive))
    ]


@pytest.mark.parametrize("version", [1, 2])
def test_reads_records_by_declared_length_and_maps_fields_to_warc(version):
    embedded_records = (
        b"\n"
        + build_arc_record(version, "http://decoy.example/", b"\0\xff")
        + b"WARC/1.1\r\n\r\n"
    )
    captures = [
        ("http://a.example/a b", HTTP_HEADER + embedded_records),
        ("dns:a.example", b"a. IN A"),
        ("ftp://a.example/f", b""),
    ]
    archive = build_version_block(version) + b"".join(
        build_arc_record(version, *capture) for capture in captures
    )
    records = convert_arc_to_warc(archive)
    assert [record.fields["WARC-Type"] for record in records] == [
        "warcinfo",
        "response",
        "response",
        "resource",
    ]
    assert records[1].head_and_payload() == (HTTP_HEADER, embedded_records)
    assert records[1].fields.items() >= {
        ("WARC-Target-URI", "http://a.example/a%20b"),
        ("WARC-Date", "1996-11-04T14:21:03Z"),
        ("WARC-IP-Address", "192.0.2.7"),
        ("Content-Type", "application/http;msgtype=response"),
    }
    assert (
        records[3].fields["WARC-Payload-Digest"]
        == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )
    assert (
        len({record.fields["WARC-Record-ID"] for record in records}) == 4
        and convert_arc_to_warc(archive) == records
    )
    assert (
        list(read_warc(io.BytesIO(b"".join(record.to_bytes() for record in records))))
        == records
    )


def test_handles_partial_and_invalid_dates():
    assert [arc_date_to_iso(date) for date in ("20010203", "20011399", "-")] == [
        "2001-02-03T00:00:00Z",
        UNKNOWN_DATE,
        UNKNOWN_DATE,
    ]


@pytest.mark.parametrize(
    ("archive", "message"),
    [
        (build_arc_record(1, "http://a.example/", b"x"), "version block"),
        (build_version_block(3), "unknown ARC version"),
        (
            build_version_block(2) + build_arc_record(1, "http://a.example/", b"x"),
            "10 fields",
        ),
        (
            build_version_block(1) + b"http://a.example/ 0 1996 text/html -5\n",
            "not a number",
        ),
        (
            build_version_block(1)
            + b"http://a.example/ 0 1996 text/html 99999999999999\nshort",
            "ends",
        ),
    ],
)
def test_malformed_arc_files_raise_descriptive_errors(archive, message):
    with pytest.raises(ArchiveError, match=message):
        convert_arc_to_warc(archive)


def test_read_warc_parses_folded_case_insensitive_headers_and_validates_digests():
    (record,) = read_warc(
        io.BytesIO(
            b"WARC/1.0\r\nwarc-type: metadata\r\nNote: one\r\n two\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
        )
    )
    assert record == WarcRecord({"WARC-Type": "metadata", "Note": "one two"}, b"hi")
    with pytest.raises(ArchiveError, match="digest"):
        list(
            read_warc(
                io.BytesIO(
                    convert_arc_to_warc(build_version_block(1))[0]
                    .to_bytes()
                    .replace(b"Made", b"Fade")
                )
            )
        )


def test_conversion_deduplicates_payloads_across_files_with_revisit_records(
    spark, tmp_path
):
    large = b"L" * 1000
    small = b"s" * 999
    huge = bytes(range(256)) * 12_000
    newer_records = [
        build_arc_record(
            1, f"http://late.example/{len(body)}", HTTP_HEADER + body, "2003"
        )
        for body in (large, large, small, huge)
    ]
    older_records = [
        build_arc_record(
            2, f"http://early.example/{len(body)}", HTTP_HEADER + body, "19690101"
        )
        for body in (large, small, b"")
    ]
    files = {
        "crawl 100%/a.arc": b"".join([build_version_block(1), *newer_records]),
        "a.arc.gz": b"".join(
            map(gzip.compress, [build_version_block(2), *older_records])
        ),
        "cut.arc.gz": gzip.compress(build_version_block(1))
        + gzip.compress(newer_records[-1])[:-500],
        "empty.arc": b"",
        "notes.txt": b"not an archive",
    }
    (tmp_path / "in" / "crawl 100%").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)

    manifest = (
        convert_arc_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        .orderBy("archive")
        .collect()
    )
    assert [(row.n_records, row.n_revisits, bool(row.error)) for row in manifest] == [
        (4, 0, False),
        (5, 2, False),
        (1, 0, True),
    ]
    rows = (
        read_warc_files(spark, f"{tmp_path}/out")
        .where("record_type != 'warcinfo'")
        .collect()
    )
    responses_by_id = {
        row.record_id: row for row in rows if row.record_type == "response"
    }
    payloads = [responses_by_id[row.refers_to or row.record_id].payload for row in rows]
    assert sorted(payloads) == sorted([large, large, small, huge, large, small, b""])
    assert [row.payload_digest for row in rows] == [
        hashlib.sha1(payload).hexdigest() for payload in payloads
    ]
    revisits = [
        (responses_by_id[row.refers_to].target_uri, row.http_head, row.payload)
        for row in rows
        if row.refers_to
    ]
    assert revisits == [("http://early.example/1000", HTTP_HEADER.decode(), b"")] * 2


def test_directory_without_archives_returns_no_rows(spark, tmp_path):
    assert convert_arc_files(spark, str(tmp_path), f"{tmp_path}/out").collect() == []
    assert read_warc_files(spark, str(tmp_path)).collect() == []
