"""Sort the suffixes of repetitive texts using prefix-free parsing (Boucher et al., 2019).

A trigger is a short byte window with a low rolling hash, and a phrase spans from one trigger to the
end of the next. The distinct phrases form the dictionary; the texts, encoded as phrase ids, form
the parse. Both are small for repetitive texts. No phrase suffix ending in a trigger is a proper
prefix of another, so positions are ordered by the rank of their phrase suffix in the dictionary's
suffix array, with ties broken by the rank of the following phrases in the parse's suffix array.
The texts themselves are never suffix-sorted.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from viewmill.llm import arrays
from viewmill.llm.suffixes import suffix_ranks

_COMPARE_BATCH_BYTES = 2**22


class PrefixFreeParse:
    """A parse of non-empty texts, with a `width`-byte trigger about every `spacing` bytes."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, width: int = 6, spacing: int = 32
    ) -> None:
        self._data, self._offsets = data, offsets
        triggers = np.flatnonzero(
            arrays.RollingHash(data).of_all(width) <= (2**64 - 1) // spacing
        )
        triggers = triggers[
            triggers + width
            <= offsets[arrays.sequence_indices_at(offsets, triggers) + 1]
        ]
        self._bounds = np.union1d(offsets, triggers)
        self._starts = self._bounds[:-1]
        self._text_ends = offsets[arrays.sequence_indices_at(offsets, self._starts) + 1]
        self._ends = np.minimum(self._bounds[1:] + width, self._text_ends)

        sizes = self._ends - self._starts
        phrase_bytes = data[arrays.expand_ranges(self._starts, sizes)]
        phrases = arrays.binary_array(
            arrays.lengths_to_offsets(sizes), phrase_bytes
        ).dictionary_encode()
        self.dictionary = phrases.dictionary
        self.parse = phrases.indices.to_numpy()

    def sorted_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Sort all `length`-byte windows bytewise; return starts and an equals-previous mask."""
        dict_bytes, dict_offsets = arrays.to_byte_buffers(self.dictionary)
        dict_ranks = suffix_ranks(dict_bytes, dict_offsets, length)
        entry_starts = dict_offsets[self.parse]
        parse_offsets = np.searchsorted(self._starts, self._offsets)
        parse_suffix_array = np.argsort(
            suffix_ranks(dict_ranks[entry_starts], parse_offsets, length)
        )
        parse_ranks = np.argsort(parse_suffix_array)

        starts = arrays.window_starts(self._offsets, length)
        phrase_idx = arrays.owners(self._bounds)[starts]
        head_ranks = dict_ranks[(entry_starts - self._starts)[phrase_idx] + starts]
        tail_ranks = parse_ranks.take(phrase_idx + 1, mode="clip")
        order = np.argsort(head_ranks * len(parse_ranks) + tail_ranks)
        starts = starts[order]
        phrase_idx = phrase_idx[order]
        tail_ranks = tail_ranks[order]

        equals_previous = ~arrays.run_start_mask(head_ranks[order])
        beyond_phrase = np.flatnonzero(
            equals_previous & (starts + length > self._ends[phrase_idx])
        )
        required_lcp = (
            starts[beyond_phrase] + length - self._bounds[phrase_idx[beyond_phrase] + 1]
        )
        lcp = self._common_bytes(parse_suffix_array, length)
        low = tail_ranks[beyond_phrase - 1]
        high = tail_ranks[beyond_phrase]
        equals_previous[beyond_phrase] = _range_minima(lcp, low, high) >= required_lcp
        return starts, equals_previous

    def _common_bytes(self, parse_suffix_array: np.ndarray, limit: int) -> np.ndarray:
        """Return longest common prefix lengths of adjacent parse suffixes, up to `limit` bytes."""
        starts = self._starts[parse_suffix_array]
        suffix_lengths = np.minimum(self._text_ends[parse_suffix_array] - starts, limit)
        lcp = np.minimum(suffix_lengths[:-1], suffix_lengths[1:]).astype(np.int32)
        windows = sliding_window_view(np.pad(self._data, (0, limit)), limit)
        batch_size = max(_COMPARE_BATCH_BYTES // limit, 1)
        for batch_start in range(0, len(lcp), batch_size):
            batch = windows[starts[batch_start : batch_start + batch_size + 1]]
            mismatch = batch[:-1] != batch[1:]
            batch_lcp = lcp[batch_start : batch_start + batch_size]
            np.minimum(
                batch_lcp,
                np.where(mismatch.any(axis=1), mismatch.argmax(axis=1), limit),
                out=batch_lcp,
            )
        return lcp


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of each non-empty `values[low:high]`, building a sparse table by level."""
    minima = np.empty(len(low), values.dtype)
    pending, span = np.arange(len(low)), 1
    while len(pending):
        minima[pending] = np.minimum(values[low[pending]], values[high[pending] - span])
        pending = pending[high[pending] - low[pending] > 2 * span]
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
    return minima
