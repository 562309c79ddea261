"""Locate the members of a ZIP file from its central directory using a few range reads.

Record layouts follow PKWARE's APPNOTE, sections 4.3 and 4.5.3, including ZIP64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from struct import Struct

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and layout of each record type. Unused fields are skipped as padding.
_END_RECORD = b"PK\x05\x06", Struct("<4xH4xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", Struct("<8xQ4x")
_ZIP64_END_RECORD = b"PK\x06\x06", Struct("<16xI12xQQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", Struct("<26xHH")
_EXTRA_HEADER = Struct("<HH")
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support range reads."""


@dataclass(frozen=True)
class Member:
    """A file in a ZIP archive. `size` is its compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the data offset, which requires reading the variable-length local header."""
        fixed_size = _LOCAL_HEADER[1].size
        lengths = _unpack_fields(
            _LOCAL_HEADER, read_range(file, self.header_offset, fixed_size)
        )
        return self.header_offset + fixed_size + sum(lengths)


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes starting at `offset`."""
    if offset < 0 or offset + size > file.size():
        raise ArchiveError(f"bytes {offset} to {offset + size} lie outside the file")
    return file.read_at(size, offset)


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield a `Member` for each central directory entry."""
    count, size, offset = _find_directory(file)
    directory, pos = read_range(file, offset, size), 0
    for _ in range(count):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _unpack_fields(_DIRECTORY_ENTRY, directory, pos)
        )
        name_pos = pos + _DIRECTORY_ENTRY[1].size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        yield Member(name, method, compressed_size, header_offset)
        pos = name_pos + sum(lengths)


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    size = min(
        file.size(), _ZIP64_LOCATOR[1].size + _END_RECORD[1].size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - size, size)
    end_record_pos = _find_end_record(tail)
    disk, *directory, _ = _unpack_fields(_END_RECORD, tail, end_record_pos)
    locator_pos = end_record_pos - _ZIP64_LOCATOR[1].size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (offset,) = _unpack_fields(_ZIP64_LOCATOR, tail, locator_pos)
        disk, *directory = _unpack_fields(
            _ZIP64_END_RECORD, read_range(file, offset, _ZIP64_END_RECORD[1].size)
        )
    if disk:
        raise ArchiveError("the archive spans several files")
    return tuple(directory)


def _find_end_record(tail: bytes) -> int:
    """Return the offset of the end of central directory record in `tail`.

    The signature may also occur in the archive comment, so a candidate is only accepted if its
    comment ends exactly at the end of the file.
    """
    signature, layout = _END_RECORD
    pos = max(len(tail) - layout.size + len(signature), 0)
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        if pos + layout.size + layout.unpack_from(tail, pos)[-1] == len(tail):
            return pos
    raise ArchiveError("there is no ZIP directory at the end of the file")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    pos, zip64_data = 0, b""
    while pos + _EXTRA_HEADER.size <= len(extra):
        header_id, size = _EXTRA_HEADER.unpack_from(extra, pos)
        pos += _EXTRA_HEADER.size + size
        if header_id == _ZIP64_EXTRA_ID:
            zip64_data = extra[pos - size : pos]
    if len(zip64_data) < 8 * values.count(_ZIP64_SENTINEL):
        raise ArchiveError("a ZIP64 extra field is missing or too short")
    zip64_values = (
        int.from_bytes(zip64_data[i : i + 8], "little")
        for i in range(0, len(zip64_data), 8)
    )
    return [
        next(zip64_values) if value == _ZIP64_SENTINEL else value for value in values
    ]


def _unpack_fields(
    record: tuple[bytes, Struct], content: bytes, pos: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not content.startswith(signature, pos) or pos + layout.size > len(content):
        raise ArchiveError(f"a ZIP record {signature!r} is missing or cut off")
    return layout.unpack_from(content, pos)
