"""Avro integer encoding and decoding, written in SQL to keep the bit arithmetic readable.

Integers are zigzag varints: the sign moves to the lowest bit, and the result is written seven bits
per byte, least significant first, with the continuation bit set on every byte but the last.
String arguments are column names.
"""

from __future__ import annotations

MAX_LONG_BYTES = 10
MAX_INT_BYTES = 5


def zigzag_encode(signed: str) -> str:
    """Build SQL that zigzag-encodes a signed integer as an unsigned bit pattern."""
    return f"(bigint({signed}) << 1) ^ (bigint({signed}) >> 63)"


def encode(unsigned: str, max_bytes: int = MAX_LONG_BYTES) -> str:
    """Build SQL for the shortest varint of a `zigzag_encode` result, assembled as Latin-1 text."""
    prefix_length = f"int((length(bin({unsigned})) - 1) div 7)"
    groups = ", ".join(
        f"char({unsigned} >>> {7 * i} & 127 | 128)" for i in range(max_bytes - 1)
    )
    prefix = (
        f"if({unsigned} >>> 7 = 0, '', substr(concat({groups}), 1, {prefix_length}))"
    )
    return f"encode(concat({prefix}, char({unsigned} >>> 7 * {prefix_length})), 'ISO-8859-1')"


def encoded_length(data: str) -> str:
    """Build SQL for the byte length of the leading varint in `data`; null if it exceeds 64 bits.

    A truncated varint yields a length greater than that of `data`.
    """
    cases = [
        f"WHEN substr({data}, {pos}, 1) < X'80' THEN {pos}"
        for pos in range(1, MAX_LONG_BYTES)
    ]
    cases.append(
        f"WHEN substr({data}, {MAX_LONG_BYTES}, 1) < X'02' THEN {MAX_LONG_BYTES}"
    )
    return f"CASE {' '.join(cases)} END"


def word(data: str, width: str) -> str:
    """Build SQL that packs up to 8 varint bytes into a long, high byte first; null if truncated."""
    num_bytes = f"least({width}, 8)"
    return f"""CASE WHEN {width} > length({data}) THEN NULL
                    WHEN {width} = 1 THEN bigint(ascii(string(substr({data}, 1, 1))))
                    WHEN {width} > 1 THEN bigint(conv(hex(substr({data}, 1, {num_bytes})), 16, -10))
               END << (64 - 8 * {num_bytes})"""


def value(data: str, width: str, word: str) -> str:
    """Build SQL that decodes the leading signed varint in `data` from its width and packed word."""
    groups = [f"(({word} >>> {56 - 8 * i} & 127L) << {7 * i})" for i in range(8)]
    for i in range(8, MAX_LONG_BYTES):
        byte = f"bigint(conv(hex(substr({data}, {i + 1}, 1)), 16, 10))"
        groups.append(f"if({width} > {i}, ({byte} & 127L) << {7 * i}, 0L)")
    return f"(({' | '.join(groups)}) >>> 1) ^ ({word} << 7 >> 63)"
