"""Suffix sorting by prefix doubling (Manber and Myers, 1993; Larsson and Sadakane, 2007)."""

from __future__ import annotations

import numpy as np

from viewmill.llm.arrays import run_start_mask


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array rank of each position in sequences of non-negative `symbols`.

    Suffixes stop at the end of their sequence and are compared on their first `depth` symbols. Tied
    suffixes share the lowest rank of their group. Each pass sorts only those that are still tied.
    """
    size = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    keys, prefix_length = _pack_leading_symbols(symbols, suffix_lengths, depth)
    ranks = np.empty(size, np.int64)
    suffixes = positions = np.arange(size)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_group_start = run_start_mask(keys[order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, positions, 0))
        if prefix_length == depth:
            break
        is_tied = ~(is_group_start & np.roll(is_group_start, -1)) & (
            suffix_lengths[suffixes] >= prefix_length
        )
        suffixes = suffixes[is_tied]
        positions = positions[is_tied]
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.where(
            suffix_lengths[suffixes] > step,
            ranks.take(suffixes + step, mode="clip") + 1,
            0,
        )
        keys = ranks[suffixes] * (size + 1) + next_ranks
        prefix_length = prefix_length + step
    return ranks


def _pack_leading_symbols(
    symbols: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into one integer. Return the keys and the prefix length."""
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = min(63 // symbol_bits, depth)
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + len(symbols)]
    excess_bits = symbol_bits * np.maximum(prefix_length - suffix_lengths, 0)
    return keys >> excess_bits << excess_bits, prefix_length
