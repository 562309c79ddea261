"""Read WARC records directly from ZIP packages such as WACZ files, without extracting them.

The first step reads only each package's central directory and indexes, and returns one row per
record. Those rows can be filtered, for example by URL. The second step repartitions them by offset,
so that a large package is read in parallel, and fetches only the required byte ranges.
"""

from __future__ import annotations

import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit
from pyspark.sql.pandas.types import from_arrow_schema

from viewmill.llm import warc_records
from viewmill.llm.frames import stage, with_lookup
from viewmill.llm.shipping import ship_package
from viewmill.llm.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    Member,
    iter_members,
    read_range,
)

_LOCATION_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "captured_at": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_READ_BYTES = 4 * 2**20
_MAX_GAP_BYTES = 2**16
_INDEX_READ_BYTES = 2**18
_ENTRIES_PER_BATCH = 10_000


def locate_records(packages: DataFrame) -> DataFrame:
    """Return each record's package `path`, `url`, and byte `offset` and `length` in the package.

    Paths must be URIs that PyArrow can open on the executors. Null paths are ignored and duplicates
    are read once. Indexes are CDXJ, plain or gzipped, stored or deflated. The job fails with
    `ArchiveError` if a package has no index, a compressed WARC member or a corrupt directory.
    """
    ship_package(packages.sparkSession)

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        entries = chain.from_iterable(map(_read_index_entries, paths))
        while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _LOCATION_SCHEMA)

    paths = (
        packages.select("path")
        .dropna()
        .repartition(_get_num_partitions(packages), "path")
        .distinct()
    )
    return paths.mapInArrow(read_indexes, from_arrow_schema(_LOCATION_SCHEMA))


def read_records(locations: DataFrame, split_bytes: int = _READ_BYTES) -> DataFrame:
    """Read the records listed by `locate_records`. Each task reads whole splits of `split_bytes`.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload. They are computed
    for a response, and read from the headers for a revisit, whose `payload` is null. `page_id` and
    `refers_to` are null unless the writer set them. A corrupt record fails the job with
    `ArchiveError`. Empty input returns an empty DataFrame.
    """
    ship_package(locations.sparkSession)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for path, package_entries in groupby(entries, itemgetter("path")):
            with _open_archive(path) as file:
                for ranges in _coalesce_ranges(package_entries):
                    base_offset = ranges[0][0]
                    content = read_range(
                        file, base_offset, max(end for _, end in ranges) - base_offset
                    )
                    rows = [
                        _parse_record_row(
                            content[start - base_offset : end - base_offset]
                        )
                        for start, end in ranges
                    ]
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return (
        locations.select("path", "offset", "length")
        .repartition(
            _get_num_partitions(locations), "path", floor(col("offset") / split_bytes)
        )
        .sortWithinPartitions("path", "offset")
        .mapInArrow(read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload` from a record with the same digest, if one exists."""
    records = stage(records)
    join_key = coalesce("payload_digest", lit(""))
    revisit_keys = (
        records.where(col("payload").isNull()).select(join_key.alias("key")).distinct()
    )
    payload_lookup = records.where(col("payload").isNotNull()).select(
        join_key.alias("key"), "payload"
    )
    payload_lookup = payload_lookup.dropDuplicates(["key"]).join(revisit_keys, "key")
    revisits = with_lookup(
        records.where(col("payload").isNull()), join_key, payload_lookup
    )
    return records.where(col("payload").isNotNull()).unionByName(revisits)


def _get_num_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Passing it explicitly stops Spark from coalescing partitions by data size, which does not
    reflect the work done per row.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    filesystem, file_path = FileSystem.from_uri(path)
    with filesystem.open_input_file(file_path) as file:
        try:
            yield file
        except ArchiveError as error:
            raise ArchiveError(f"{path}: {error}") from error


def _read_index_entries(path: str) -> Iterator[dict]:
    with _open_archive(path) as file:
        members = list(iter_members(file))
        indexes = [
            member for member in members if _INDEX_NAME_PATTERN.fullmatch(member.name)
        ]
        if not indexes:
            raise ArchiveError("the package has no index")
        warc_locations = {
            posixpath.basename(member.name): (member.data_offset(file), member.size)
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        }
        for line in chain.from_iterable(_read_lines(file, index) for index in indexes):
            if not line.strip() or line.startswith(b"!meta "):
                continue
            entry = json.loads(line[line.index(b" {") :])
            name = posixpath.basename(entry["filename"])
            if name not in warc_locations:
                raise ArchiveError(f"{name} is not a stored member")
            base_offset, size = warc_locations[name]
            offset, length = int(entry["offset"]), int(entry["length"])
            if not 0 <= offset <= offset + length <= size:
                raise ArchiveError(f"an index entry points outside {name}")
            yield {
                "path": path,
                "url": entry.get("url"),
                "offset": base_offset + offset,
                "length": length,
            }


def _read_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the lines of a ZIP member, reading and decompressing it in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} is neither stored nor deflated")
    base_offset = member.data_offset(file)
    chunks: Iterable[bytes] = (
        read_range(
            file, base_offset + start, min(_INDEX_READ_BYTES, member.size - start)
        )
        for start in range(0, member.size, _INDEX_READ_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ArchiveError("an index is cut off")


def _coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[tuple[int, int]]]:
    """Group sorted entries into lists of (start, end) ranges that can be fetched in one read."""
    ranges: list[tuple[int, int]] = []
    for entry in entries:
        start = entry["offset"]
        end = entry["offset"] + entry["length"]
        if ranges and (
            start - ranges[-1][1] > _MAX_GAP_BYTES or end - ranges[0][0] > _READ_BYTES
        ):
            yield ranges
            ranges = []
        ranges.append((start, end))
    yield ranges


def _parse_record_row(content: bytes) -> dict:
    warc_headers, http_headers, payload = warc_records.parse_record(content)
    row = {
        "page_id": _parse_int(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "record_type": warc_headers.get("warc-type"),
        "record_id": warc_headers.get("warc-record-id"),
        "captured_at": warc_headers.get("warc-date"),
        "refers_to": _parse_int(warc_headers.get("refers-to-page-id")),
        "refers_to_record": warc_headers.get("warc-refers-to"),
    }
    if row["record_type"] != "revisit":
        digest = warc_records.digest(payload)
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    algorithm, _, digest = warc_headers.get("warc-payload-digest", "").partition(":")
    size = _parse_int(http_headers.get("content-length"))
    return row | {
        "payload_bytes": size,
        "payload_digest": digest if algorithm == "sha1" else None,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
