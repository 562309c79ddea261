"""Multi-pattern search with block shifts (Wu and Manber, 1994), over integer symbols."""

from __future__ import annotations

import numpy as np

from viewmill.llm import arrays

_BLOCK_SYMBOLS = 3
_LANE_SYMBOLS = 128


class WuManber:
    """Matcher for the patterns of `length` symbols that begin at `starts` in `source`.

    The shift table maps the hash of the block ending at a cursor to the distance the cursor can
    advance without skipping a match. When the shift is zero, the same hash selects a bucket of
    candidate patterns by suffix, which are compared with the text symbol by symbol.
    """

    def __init__(self, source: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.length = length
        self._source = source
        self._block = min(_BLOCK_SYMBOLS, (length + 1) // 2)
        self._bits = (8 * min(len(source), length * len(starts))).bit_length()

        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(2**self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(source, starts + length - 1 - shift)] = (
                shift
            )

        buckets = self._block_hashes(source, starts + length - 1)
        columns = [source[starts + step] for step in range(length)]
        order = np.lexsort([*reversed(columns), buckets])
        is_new = np.logical_or.reduce(
            [arrays.run_start_mask(column[order]) for column in columns]
        )
        self._starts = starts[order].astype(np.int32)
        self._copies = np.append(np.flatnonzero(is_new), len(order)).astype(np.int32)
        self._buckets = buckets[order][is_new]

    def search(
        self, text: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted match starts and their pattern IDs. Matches never span sequences."""
        ends = self.possible_ends(text)
        starts = ends - self.length + 1
        return self._confirm(
            text, starts[starts >= offsets[arrays.sequence_indices_at(offsets, ends)]]
        )

    def sources(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return all start positions of the given patterns in the source."""
        first = self._copies[pattern_ids]
        return self._starts[
            arrays.expand_ranges(first, self._copies[pattern_ids + 1] - first)
        ]

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return candidate match end positions, using a vectorized scan with a cursor per lane."""
        cursors = np.arange(self.length - 1, len(text), _LANE_SYMBOLS)
        limits = np.minimum(cursors + _LANE_SYMBOLS, len(text))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.sort(np.concatenate(candidates))

    def _confirm(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidates by binary search in sorted buckets, so common suffixes stay cheap."""
        buckets = self._block_hashes(text, starts + self.length - 1)
        low, high = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        pattern_ids = np.full(len(starts), -1)
        steps = np.arange(self.length)
        while len(pending := np.flatnonzero((low < high) & (pattern_ids < 0))):
            middle = (low[pending] + high[pending]) // 2
            pattern = self._source[self._starts[self._copies[middle], None] + steps]
            difference = text[starts[pending, None] + steps] - pattern
            sign = difference[np.arange(len(middle)), (difference != 0).argmax(axis=1)]
            pattern_ids[pending[sign == 0]] = middle[sign == 0]
            low[pending[sign > 0]] = middle[sign > 0] + 1
            high[pending[sign < 0]] = middle[sign < 0]
        return starts[pattern_ids >= 0], pattern_ids[pattern_ids >= 0]

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + symbols[ends - offset].astype(np.uint64)
            ) * arrays.HASH_BASE
        return (hashes >> (64 - self._bits)).astype(np.int32)
