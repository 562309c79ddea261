"""Write pages as WARC records to ZIP packages that follow the WACZ layout.

A package contains `archive/data.warc.gz`, stored without ZIP compression to allow range reads, the
CDXJ index `indexes/index.cdxj`, and the manifest `datapackage.json`, which lists both.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct

from viewmill.files import StoragePath
from viewmill.llm import warc_records
from viewmill.llm.batches import SLICE_BYTES, iter_slices
from viewmill.llm.frames import content_hash, stage, utf8, with_lookup
from viewmill.llm.shipping import ship_package

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_RECORDS_PER_PACKAGE = 100_000


def write_archives(
    pages: DataFrame,
    output_folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per page and return each package's `path` and record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response, and the others as revisits that refer to it. Null ids sort lowest.
    Rows that tie for the largest id are all responses; if they also share a URL, the same record is
    written twice. Null HTML becomes an empty payload, and a null id or URL is omitted from the
    record. Only `page_id`, `url` and `html` are read, and empty input writes nothing. A package is
    closed only after it exceeds `package_bytes`, so a page is never split.

    `output_folder` must be accessible to PyArrow on the executors. Every task attempt writes unique
    file names and only successful attempts are returned, so read the returned paths instead of
    listing the folder.
    """
    spark = pages.sparkSession
    ship_package(spark)
    output_path = StoragePath(spark, output_folder)
    output_path.make_folder()
    output_folder = output_path.full_uri()
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    builder = _WarcRecordBuilder(captured_at, level)

    def write_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["payload"], SLICE_BYTES)
        )
        records = map(
            builder.record, chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        )
        for first_record in records:
            path = f"{output_folder}/{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                path, chain([first_record], records), package_bytes
            )
            yield pa.record_batch({"path": [path], "n_records": [record_count]})

    pages_with_originals = _add_original_references(pages, min_revisit_bytes)
    return stage(
        pages_with_originals.mapInArrow(write_packages, "path string, n_records long")
    )


def _add_original_references(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an `original` reference to duplicate pages. Groups by digest rather than full payload."""
    payloads = pages.select(
        col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )
    join_key = content_hash(col("payload"))
    meets_min_size = (octet_length("payload") >= min_bytes).alias("is_large")
    digests = stage(
        payloads.select(join_key.alias("key"), meets_min_size, "page_id", "url")
    )
    originals = (
        digests.filter("is_large")
        .groupBy("key")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return with_lookup(
        payloads, join_key, stage(originals.drop("copies")), keys=digests
    )


class _WarcRecordBuilder:
    """Builds the WARC records for a single run."""

    def __init__(self, captured_at: datetime, level: int) -> None:
        self._date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
        self._timestamp = captured_at.strftime("%Y%m%d%H%M%S")
        self._level = level
        self._run = uuid.uuid4()

    def record(self, page: dict) -> tuple[bytes, str, dict]:
        """Return a page's serialized WARC record, and the key and fields of its index entry."""
        payload = page["payload"]
        original = page["original"]
        digest = f"sha1:{warc_records.digest(payload)}"
        # Derive the original's record id deterministically, since other tasks write its revisits.
        original_id = original and uuid.uuid5(
            self._run, f"{original['page_id']} {digest}"
        )
        is_original = original == {"page_id": page["page_id"], "url": page["url"]}
        is_revisit = original is not None and original["page_id"] != page["page_id"]
        warc_headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": f"<{(original_id if is_original else uuid.uuid4()).urn}>",
            "WARC-Date": self._date,
            "WARC-Target-URI": page["url"],
            "WARC-Payload-Digest": digest,
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            warc_headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": f"<{original_id.urn}>",
                "WARC-Refers-To-Target-URI": original["url"],
                "WARC-Refers-To-Date": self._date,
                "Refers-To-Page-ID": original["page_id"],
            }
        http_header = f"{_HTTP_HEADER.format(len(payload))}\r\n\r\n".encode()
        record = warc_records.serialize_record(
            warc_headers,
            http_header if is_revisit else http_header + payload,
            self._level,
        )
        mime = "warc/revisit" if is_revisit else "text/html"
        entry = {"url": page["url"], "mime": mime, "status": 200, "digest": digest}
        return record, f"{_to_surt_key(page['url'])} {self._timestamp}", entry


def _write_package(
    path: str, records: Iterator[tuple[bytes, str, dict]], max_bytes: int
) -> int:
    """Stream `records` into a package until it is full, and return the number written."""
    index_lines: list[str] = []

    def iter_and_index_records() -> Iterator[bytes]:
        offset = 0
        for record, key, entry in records:
            location = {"offset": offset, "length": len(record), "filename": _WARC_NAME}
            index_lines.append(f"{key} {json.dumps(entry | location)}\n")
            yield record
            offset += len(record)
            if offset >= max_bytes or len(index_lines) >= _RECORDS_PER_PACKAGE:
                return

    filesystem, file_path = FileSystem.from_uri(path)
    with filesystem.open_output_stream(file_path, buffer_size=2**20) as stream:
        with zipfile.ZipFile(stream, "w") as package:
            resources = [
                _add_member(package, f"archive/{_WARC_NAME}", iter_and_index_records()),
                _add_member(
                    package, "indexes/index.cdxj", map(str.encode, sorted(index_lines))
                ),
            ]
            manifest = {"profile": "data-package", "resources": resources}
            package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    checksum, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            checksum.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{checksum.hexdigest()}",
        "bytes": size,
    }


def _to_surt_key(url: str | None) -> str:
    """Convert a URL to a SURT key such as `org,example)/path`, so a site's URLs sort together."""
    host, _, path = (url or "").lower().split("://", 1)[-1].partition("/")
    return re.sub(r"[\s{]", "_", f"{','.join(reversed(host.split('.')))})/{path}")
