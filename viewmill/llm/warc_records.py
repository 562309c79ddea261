"""Serialize and parse WARC 1.1 (ISO 28500) HTTP response records, one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from viewmill.llm.zip_directory import ArchiveError

_GZIP, _GZIP_MAGIC = 31, b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|^ | $")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A parsed record: WARC and HTTP headers keyed by lowercase name, and the raw HTTP body."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def digest(content: bytes) -> str:
    """Return the uppercase Base32 SHA-1 digest that follows `sha1:` in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def serialize_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Build a gzipped record, omitting null fields and percent-encoding control characters."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {_escape_header_value(value)}"
        for name, value in fields.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP
    )


def parse_record(content: bytes) -> Record:
    """Parse a single, optionally gzipped record. Raise `ArchiveError` if it is corrupt."""
    if content.startswith(_GZIP_MAGIC):
        try:
            content = zlib.decompress(content, _GZIP)
        except zlib.error as error:
            raise ArchiveError(f"a record does not decompress: {error}") from error
    header, _, rest = content.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    length = fields.get("content-length", "")
    if (
        not header.startswith(b"WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise ArchiveError("an index entry does not point at a whole WARC record")
    block = rest[: int(length)]
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, {}, block)
    http_header, _, payload = block.partition(_BLANK_LINE)
    return Record(fields, _parse_header_fields(http_header), payload)


def _escape_header_value(value: object) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", str(value))


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}
