"""Vectorized NumPy operations on batches of variable-length sequences.

As in Arrow, sequences are concatenated in a flat array, with the i-th at `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element at `positions`."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of positions."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start of every window of `window_size` elements that fits within one sequence."""
    return expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def sliding_windows(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence index, start and size of every sliding window.

    A non-empty sequence shorter than `window_size` produces a single window.
    """
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - window_size + 1, lengths > 0)
    sequence_indices = owners(lengths_to_offsets(window_counts))
    return (
        sequence_indices,
        expand_ranges(offsets[:-1], window_counts),
        np.minimum(lengths, window_size)[sequence_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def merge_spans(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Merge overlapping or adjacent spans per sequence, with `start` and `end` relative to it."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    sequence_indices = sequence_indices_at(offsets, starts)
    is_run_start = run_start_mask(sequence_indices)
    is_run_start[1:] |= starts[1:] > ends[:-1]
    base_offsets = offsets[sequence_indices[is_run_start]]
    spans = struct_array(
        start=starts[is_run_start] - base_offsets,
        end=ends[np.roll(is_run_start, -1)] - base_offsets,
    )
    return list_array(np.searchsorted(starts[is_run_start], offsets), spans)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """Computes the Karp-Rabin hash, modulo 2**64, of any slice of unsigned `values` in O(1)."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), HASH_BASE))
        self._undo = np.cumprod(np.full(len(values), _INVERSE_BASE)) * HASH_BASE
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the slices given by `starts` and `sizes`."""
        return (self._sums[starts + sizes] - self._sums[starts]) * self._undo[starts]

    def of_all(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of `window_size` values."""
        window_sums = self._sums[window_size:] - self._sums[:-window_size]
        return window_sums * self._undo[: len(window_sums)]


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    """Build an Arrow binary array from offsets and bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
