"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from viewmill.llm import arrays
from viewmill.llm.words import WHITE_SPACE, split_words

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 44


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, plus per-text offsets.

    A text with fewer than `shingle_words` words yields a single shingle, or none if it has no words.
    """
    words = split_words(texts, WHITE_SPACE)
    text_indices, starts, sizes = arrays.sliding_windows(words.offsets, shingle_words)
    shingles = arrays.RollingHash(words.hashes()).of(starts, sizes)
    for start, end in pairwise(arrays.run_offsets(text_indices).tolist()):
        shingles[start:end].sort()
    distinct_mask = arrays.run_start_mask(shingles) | arrays.run_start_mask(
        text_indices
    )
    return shingles[distinct_mask], np.searchsorted(
        text_indices[distinct_mask], np.arange(len(texts) + 1)
    )


def sketch_sets(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a similarity sketch of `size` coordinates for each set.

    Two sketches agree on a coordinate with probability equal to the sets' Jaccard similarity.

    Each round hashes every element to a bin and a value, and each bin keeps the minimum value from
    the earliest round that hit it. The first `size` rounds assign bins randomly; round `size + i`
    assigns every element to bin `i`, so all bins get filled. A set stops once its bins are full,
    which takes one round for a large set and about `size * log(size)` hashes for a small one. The
    number of matching coordinates satisfies Chernoff bounds, as with independent MinHash functions.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY)
    set_indices = arrays.owners(offsets)
    for round_index in range(2 * size):
        if not len(elements):
            break
        hashes = arrays.mix64(
            elements ^ arrays.mix64(np.array([round_index + 1], np.uint64))
        )
        random_bins = (hashes >> _VALUE_BITS) * size >> (64 - _VALUE_BITS)
        bins = (
            random_bins.astype(np.int64) if round_index < size else round_index - size
        )
        values = hashes & (2**_VALUE_BITS - 1) | round_index << _VALUE_BITS
        np.minimum.at(sketches.reshape(-1), set_indices * size + bins, values)
        set_offsets = arrays.run_offsets(set_indices)
        has_empty_bins = (
            (sketches[set_indices[set_offsets[:-1]]] == _EMPTY)
            .any(axis=1)
            .repeat(np.diff(set_offsets))
        )
        elements = elements[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
    return sketches


def band_hashes(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed hash per LSH band of each sketch, seeded by band to keep bands distinct."""
    hashes = np.tile(np.arange(num_bands, dtype=np.uint64), (len(sketches), 1))
    for coordinates in np.hsplit(sketches, sketches.shape[1] // num_bands):
        hashes = arrays.mix64(hashes * arrays.HASH_BASE + coordinates)
    return hashes.view(np.int64)
