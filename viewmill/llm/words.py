"""Vectorized word tokenization for batches of UTF-8 texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from viewmill.llm.arrays import binary_array, to_byte_buffers, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with each word encoded as an index into a shared `vocabulary`."""

    vocabulary: list[bytes]
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        hashes = map(xxhash.xxh3_64_intdigest, self.vocabulary)
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))[self.ids]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on ASCII `separators` and lowercase A-Z. Null texts produce no words."""
    data, text_offsets = to_byte_buffers(texts)
    content = data.tobytes()
    word_byte_table = bytes(code not in separators for code in range(256))
    word_mask = np.frombuffer(b"\0" + content.translate(word_byte_table) + b"\0", bool)
    before, after = word_mask[:-1], word_mask[1:]
    is_boundary = before != after
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    ends = np.flatnonzero(is_boundary & before)
    word_bytes = content.translate(_LOWER_CASE, separators)
    words = binary_array(
        lengths_to_offsets(ends - starts), word_bytes
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        words.dictionary.to_numpy(False).tolist(), words.indices.to_numpy(), offsets
    )
