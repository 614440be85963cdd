"""Tests for web archive writes and range reads. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.builders import rows
from tests.llm.corpus import sort_rows, generate_text, table
from tillmart.llm import warc, web_archive, zip_directory
from tillmart.llm.zip_directory import DamagedArchiveError

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 6, 1, 12)


def read(spark, archive_dir, predicate: str = "true"):
    index_df = web_archive.read_index(
        web_archive.list_packages(spark, str(archive_dir))
    )
    return web_archive.read_records(index_df.filter(predicate))


def make_zip(members: dict[str, tuple[bytes, int]], comment: bytes = b"") -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = comment
        for name, (content, compression) in members.items():
            archive.writestr(name, content, compression)
    return buffer.getvalue()


def test_round_trips_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, no_broadcast
):
    duplicate_html = "é" * 50
    archive_dir = tmp_path / "crawl 100%"
    pages = [
        *((n, f"https://a.example/{n}", duplicate_html) for n in range(30, 10, -1)),
        (None, "https://a.example/unnamed", duplicate_html),
        *[(1, "https://b.example/", "x" * 99), (2, "https://b.example/", "x" * 99)] * 2,
        (3, None, None),
        (
            4,
            "https://c.example/a b\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\nPK\x05\x06\x00",
        ),
        (-(2**63), "https://c.example/чай", generate_text(0, 300_000)),
    ]
    pages_df = table(spark, PAGES_SCHEMA, pages, "digest", "payload", "original")
    web_archive.write_packages(
        pages_df, str(archive_dir), CAPTURE_TIME, package_records=4
    )
    package_paths = list(archive_dir.glob("*.wacz"))
    (archive_dir / "pages-leftover.wacz").write_bytes(b"half a package")

    records = read(spark, archive_dir).collect()
    assert sort_rows(
        (r.page_id, r.payload, r.record_type, r.refers_to) for r in records
    ) == sort_rows(
        (
            page_id,
            (html or "").encode(),
            *(("revisit", 11) if (page_id or 0) > 11 else ("response", None)),
        )
        for page_id, _, html in pages
    )
    urls = {record.page_id: record.url for record in records}
    assert (urls[3], urls[4]) == (
        "about:blank",
        "https://c.example/a%20b%0D%0AWARC-Type:%20revisit",
    )
    assert rows(read(spark, archive_dir, "url LIKE '%/20'"), "page_id", "payload") == [
        (20, duplicate_html.encode())
    ]

    assert len(package_paths) >= 7
    for package in map(zipfile.ZipFile, package_paths):
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )


def test_empty_input_writes_no_records(spark, output):
    web_archive.write_packages(table(spark, PAGES_SCHEMA, []), output, CAPTURE_TIME)
    assert read(spark, output).isEmpty()


def test_reads_third_party_package_and_reports_invalid_package_by_name(spark, tmp_path):
    def make_warc_record(record_type: str, block: bytes) -> bytes:
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Type:\r\n application/http\r\n"
        return (
            f"{header}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    def make_cdxj_line(
        filename: str, offset: int, data: bytes, **extra_fields
    ) -> bytes:
        entry = {
            "filename": filename,
            "offset": str(offset),
            "length": str(len(data)),
        } | extra_fields
        return f"example)/ 20250101000000 {json.dumps(entry)}\n".encode()

    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    response_record = make_warc_record("response", chunked_response)
    orphan_revisit = gzip.compress(make_warc_record("revisit", b""))
    index_lines = [
        b"!meta 0 {}\n",
        make_cdxj_line(
            "b.warc.gz", 0, orphan_revisit, mime=warc.REVISIT_MIME, digest="gone"
        ),
    ]
    members = {
        "archive/a.warc": (b"skipped" + response_record, zipfile.ZIP_STORED),
        "archive/b.warc.gz": (orphan_revisit, zipfile.ZIP_STORED),
        "indexes/a.cdxj": (
            make_cdxj_line("a.warc", 7, response_record),
            zipfile.ZIP_DEFLATED,
        ),
        "indexes/b.cdx.gz": (
            b"".join(map(gzip.compress, index_lines)),
            zipfile.ZIP_STORED,
        ),
    }
    Path(tmp_path, "a b").mkdir()
    Path(tmp_path, "a b", "crawl.wacz").write_bytes(make_zip(members))
    assert rows(read(spark, tmp_path), "record_type", "payload") == [
        ("response", b"abc"),
        ("revisit", None),
    ]

    members["archive/a.warc"] = response_record, zipfile.ZIP_DEFLATED
    Path(tmp_path, "packed.wacz").write_bytes(make_zip(members))
    with pytest.raises(PySparkException, match=r"packed\.wacz: no stored member"):
        read(spark, tmp_path)


@pytest.mark.parametrize("zip64_from", [2**31, 10])
def test_reads_all_members_via_central_directory(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "stored": (b"s" * 100, zipfile.ZIP_STORED),
        "empty": (b"", zipfile.ZIP_STORED),
        "чай/deflated": (b"d" * 5_000_000, zipfile.ZIP_DEFLATED),
    }
    zip_bytes = make_zip(
        members, comment=b"PK\x05\x06" + b"looks like the end record" * 2
    )
    assert (b"PK\x06\x06" in zip_bytes) == (zip64_from == 10)
    file = pa.BufferReader(zip_bytes)
    actual_members = zip_directory.iter_members(file)
    assert {
        m.name: (b"".join(zip_directory.iter_member_chunks(file, m)), m.method)
        for m in actual_members
    } == members


@pytest.mark.parametrize("cut", [slice(0), slice(-1), slice(60, None)])
def test_rejects_truncated_package(cut):
    zip_bytes = make_zip({"a": (b"a" * 100, zipfile.ZIP_STORED)})[cut]
    with pytest.raises(DamagedArchiveError):
        list(zip_directory.iter_members(pa.BufferReader(zip_bytes)))


def test_rejects_truncated_record():
    record = warc.format_record({"WARC-Type": "resource"}, b"content")
    assert warc.Record.parse(record).payload() == b"content"
    for corrupt_record in (record[:-5], gzip.decompress(record)[:-5], b"<html>"):
        with pytest.raises(DamagedArchiveError):
            warc.Record.parse(corrupt_record)
