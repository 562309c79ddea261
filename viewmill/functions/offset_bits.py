"""Bitmap encoding of log offsets in 64-bit words.

Offsets are nearly contiguous, so a bitmap needs about 1/64 as many rows. It is built with a plain
aggregation, which runs before the shuffle and also deduplicates offsets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright, zeroifnull

WORD_BITS = 64


def offset_word_index() -> Column:
    """Return the index of the bitmap word containing the row's `kafka_offset`."""
    return shiftright("kafka_offset", 6)


def offset_bitmask() -> Column:
    """Return a 64-bit mask with only the bit for the row's `kafka_offset` set."""
    return expr("1L << int(kafka_offset & 63)")


def contains_offset(bitmap_col: str) -> Column:
    """Return whether the row's `kafka_offset` bit is set in `bitmap_col`, treating null as 0."""
    return zeroifnull(bitmap_col).bitwiseAND(offset_bitmask()) != 0
