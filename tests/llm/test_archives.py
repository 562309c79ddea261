"""Tests for ZIP directory parsing, and for packaging WARC records and reading them by range."""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.plain import generate_text
from tests.llm.tables import in_order, pages, table
from tests.support.compare import assert_same_rows
from viewmill.llm import warc_records
from viewmill.llm.archive_reader import locate_records, read_records, resolve_revisits
from viewmill.llm.archive_writer import write_archives
from viewmill.llm.zip_directory import ArchiveError, iter_members

MEMBERS = {"a.txt": b"first", "folder/ü.bin": bytes(range(256)), "empty": b""}


def build_zip(
    members: dict[str, bytes], comment: bytes = b"", deflate: str = ""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if name == deflate else None
            )
    return buffer.getvalue()


def read_package(spark, directory: Path, content: bytes):
    (directory / "other.wacz").write_bytes(content)
    paths = [((directory / "other.wacz").as_uri(),)] * 2 + [(None,)]
    return read_records(locate_records(table(spark, paths, "path string")))


def build_third_party_members() -> dict[str, bytes]:
    """Build package members as another tool might: an uncompressed WARC and a block-gzip index."""
    warc = b""
    index = gzip.compress(b'!meta 0 {"format": "cdxj"}\n')
    for i in range(3):
        block = b"HTTP/1.1 200 OK\r\n\r\nbody %d" % i
        record = (
            b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/%d\r\n"
            b"Content-Type:\r\n application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        ) % (i, len(block), block)
        entry = {
            "offset": str(len(warc)),
            "length": str(len(record)),
            "filename": "crawl.warc",
        }
        index += gzip.compress(f"example,a)/{i} 2025 {json.dumps(entry)}\n".encode())
        warc += record
    return {"indexes/index.cdx.gz": index, "archive/crawl.warc": warc}


@pytest.mark.parametrize(
    "comment", [b"", b"PK\x05\x06" + b"x" * 60_000], ids=["bare", "comment"]
)
@pytest.mark.parametrize("zip64_from", [2**31, 100, 0])
def test_finds_members_with_and_without_zip64(monkeypatch, zip64_from, comment):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    content = build_zip(MEMBERS, comment)
    file = pa.BufferReader(content)

    actual = {
        m.name: content[m.data_offset(file) :][: m.size] for m in iter_members(file)
    }

    assert actual == MEMBERS
    assert (b"PK\x06\x06" in content) == (zip64_from < 2**31)


def test_supports_member_count_above_16_bit_limit():
    content = build_zip({str(i): b"" for i in range(66_000)})

    assert sum(1 for _ in iter_members(pa.BufferReader(content))) == 66_000


@pytest.mark.parametrize("kept", [slice(0, 0), slice(0, -1), slice(9, None)])
def test_rejects_corrupt_zip_directory(kept):
    # The archive is deliberately truncated.
    with pytest.raises(ArchiveError):
        list(iter_members(pa.BufferReader(build_zip(MEMBERS)[kept])))


def test_digest_is_base32_sha1():
    assert warc_records.digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\r\n"
    expected = [
        (1, "http://a.example/1", warc_like_html, "revisit", 30),
        (30, "http://a.example/30 {x}", warc_like_html, "response", None),
        (30, "http://a.example/30 {x}", warc_like_html, "response", None),
        (None, "http://a.example/ü", warc_like_html, "revisit", 30),
        (4, None, None, "revisit", 5),
        (5, "", "", "response", None),
        (-6, "http://b.example", generate_text(1, 200_000), "response", None),
        (None, None, "no id", "response", None),
    ]
    output_dir = f"{tmp_path}/with space"

    packages_df = write_archives(
        pages(spark, [row[:3] for row in expected]), output_dir, package_bytes=1
    )
    records_df = read_records(locate_records(packages_df))

    payloads = [(html or "").encode() for _, _, html, *_ in expected]
    columns = (
        "page_id url record_type refers_to payload payload_bytes payload_digest".split()
    )
    assert packages_df.count() == len(expected)
    assert_same_rows(
        resolve_revisits(records_df).select(columns),
        [
            (*row[:2], *row[3:], payload, len(payload), warc_records.digest(payload))
            for row, payload in zip(expected, payloads, strict=True)
        ],
    )
    records_by_id = {row.record_id: row for row in records_df.collect()}
    revisits = [row for row in records_by_id.values() if row.record_type == "revisit"]
    assert len(records_by_id) == len(set(expected)) and all(
        row.payload is None for row in revisits
    )
    assert all(
        records_by_id[row.refers_to_record].page_id == row.refers_to for row in revisits
    )


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [
        (1, "x\r\nWARC-Type: revisit", "ab"),
        (2, "x", "ab"),
        (3, "x", "abc"),
        (4, "x", "abc"),
    ]

    packages_df = write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)

    actual = in_order(read_records(locate_records(packages_df)))
    assert [row["record_type"] for row in actual] == [
        "response",
        "response",
        "revisit",
        "response",
    ]
    assert actual[0]["url"] == "x%0D%0AWARC-Type: revisit"


def test_package_is_readable_by_standard_tools_and_supports_range_reads(
    spark, tmp_path
):
    rows = [(i, f"http://a.example/{i}", generate_text(i, 50)) for i in range(3)]
    locations_df = locate_records(
        write_archives(pages(spark, rows).coalesce(1), str(tmp_path))
    )
    (package_path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(package_path) as package:
        assert package.testzip() is None
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 3
        )

    # Deliberately corrupt the first record.
    corrupted = bytearray(package_path.read_bytes())
    corrupted[100:200] = bytes(100)
    package_path.write_bytes(corrupted)

    (intact_record,) = read_records(locations_df.filter("url LIKE '%/2'")).collect()
    assert intact_record.payload == rows[2][2].encode()
    with pytest.raises(
        PythonException, match=f"{package_path.name}: a record does not decompress"
    ):
        read_records(locations_df).collect()


def test_reads_third_party_package(spark, tmp_path):
    content = build_zip(build_third_party_members(), deflate="indexes/index.cdx.gz")

    records_df = read_package(spark, tmp_path, content).select(
        "page_id", "url", "payload"
    )

    assert_same_rows(
        records_df, [(None, f"http://a.example/{n}", b"body %d" % n) for n in range(3)]
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            build_zip(build_third_party_members(), deflate="archive/crawl.warc"),
            "not a stored member",
        ),
        (
            build_zip(build_third_party_members() | {"archive/crawl.warc": b""}),
            "points outside",
        ),
        (build_zip(MEMBERS), "no index"),
    ],
    ids=["compressed", "cut", "unindexed"],
)
def test_job_fails_when_package_does_not_support_range_reads(
    spark, tmp_path, content, complaint
):
    with pytest.raises(PythonException, match=complaint):
        read_package(spark, tmp_path, content).collect()
