"""Multi-pattern glob matching with the Shift-And algorithm (Baeza-Yates and Gonnet, 1992).

| Syntax | Matches |
| --- | --- |
| `**` | zero or more characters |
| `*` | zero or more characters other than `/` |
| `?` | one character other than `/` |
| `[a-z.]`, `[!a-z.]` | one character in the class; one character outside it, other than `/` |
| `\\x` | the literal character `x` |
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

from viewmill.llm.arrays import lengths_to_offsets

_ATOM = re.compile(r"\*+|\[!?[^\]]+\]|\\.|.", re.DOTALL)
_CLASS_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_MAX_STATE_WORDS = 2**18


def escape(literal: str) -> str:
    """Escape glob metacharacters so the resulting pattern matches only `literal`."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", literal)


class GlobAutomaton:
    """A bit-parallel NFA that packs all patterns into one state vector of 64-bit words.

    Each pattern has a start bit plus one bit per character it consumes; a set bit means the input
    so far matches the pattern up to that position. Each input character shifts the vector by one
    and masks it with the bits that accept the character. A star adds a self-loop to the bit before.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        bits_by_kind: dict[str, list[int]] = defaultdict(list)
        accept_bits: dict[str, list[int]] = defaultdict(list)
        reject_bits: dict[str, list[int]] = defaultdict(list)
        bit = -1
        for pattern in patterns:
            bits_by_kind["start"].append(bit := bit + 1)
            for atom in _ATOM.findall(pattern):
                if atom.startswith("*"):
                    bits_by_kind[atom[:2]].append(bit)
                    continue
                bit += 1
                characters, negated = _parse_atom(atom)
                if negated:
                    bits_by_kind["negated"].append(bit)
                for character in characters:
                    (reject_bits if negated else accept_bits)[character].append(bit)

        self._words = max(bit, 0) // 64 + 1
        self._final_bits = np.array(bits_by_kind["start"][1:] + [bit + 1]) - 1
        self._start = self._row(bits_by_kind["start"])
        self._final = self._row(self._final_bits[: len(patterns)])
        alphabet = sorted({"/", *accept_bits, *reject_bits})
        self._alphabet = np.array([ord(character) for character in alphabet])
        default_mask = self._row(bits_by_kind["negated"])
        masks = [
            self._row(accept_bits[c]) | default_mask & ~self._row(reject_bits[c])
            for c in alphabet
        ]
        self._masks = np.stack([*masks, default_mask])
        self._loops = np.stack(
            [
                self._row(bits_by_kind["*"] + bits_by_kind["**"]),
                self._row(bits_by_kind["**"]),
            ]
        )

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1 if none."""
        matches = np.full(len(texts), -1)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(_MAX_STATE_WORDS // self._words, 1)
        for batch_start in range(0, len(texts), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            final_states = self._run([texts[row] for row in rows]) & self._final
            rows, final_states = (
                rows[final_states.any(axis=1)],
                final_states[final_states.any(axis=1)],
            )
            word_index = (final_states != 0).argmax(axis=1)
            word = final_states[np.arange(len(rows)), word_index]
            lowest_bit = 64 * word_index + np.bitwise_count(~word & (word - 1))
            matches[rows] = np.searchsorted(self._final_bits, lowest_bit)
        return matches

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        """Scan texts in lockstep and return their end states. Texts must be sorted longest first."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbol_ids = np.searchsorted(self._alphabet, code_points)
        symbol_ids[self._alphabet.take(symbol_ids, mode="clip") != code_points] = len(
            self._alphabet
        )
        is_slash = (code_points == ord("/")).astype(np.intp)
        lengths = np.array([len(text) for text in texts])
        starts = lengths_to_offsets(lengths)
        states = np.tile(self._start, (len(texts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            char_indices = starts[:num_active] + position
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._loops[is_slash[char_indices]]
            state |= shifted & self._masks[symbol_ids[char_indices]]
        return states

    def _row(self, bits: Iterable[int]) -> np.ndarray:
        flags = np.zeros(64 * self._words, bool)
        flags[list(bits)] = True
        return np.packbits(flags, bitorder="little").view("<u8")


def _parse_atom(atom: str) -> tuple[set[str], bool]:
    """Return an atom's character set and whether the set is negated."""
    if atom == "?":
        return {"/"}, True
    if len(atom) < 3:
        return {atom[-1]}, False
    negated = atom[1] == "!" and len(atom) > 3
    members = _CLASS_MEMBER.findall(atom[1 + negated : -1])
    characters = {
        chr(code)
        for low, high in members
        for code in range(ord(low), ord(high or low) + 1)
    }
    return (characters | {"/"} if negated else characters), negated
