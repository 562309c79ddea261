"""Text tokenization with a word-level cache that avoids re-encoding repeated words."""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from viewmill.llm import arrays

_CACHE_BYTES = 6 * 2**20
_WORDS_PER_CALL = 2048

# Byte classes. Bytes in class _OTHER or above are never part of a whitespace character.
_SPACE, _BREAK, _UNSURE, _OTHER, _LEAD, _ALPHANUMERIC, _SIGN = range(7)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a `tokenizer.json` string, cached per Python worker across tasks."""
    return Encoder(definition)


class Encoder:
    """A caching encoder whose ids match tokenizing each full text without adding special tokens.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so texts
    are split at those boundaries and each word's ids are kept in an LRU cache. Other tokenizers
    fall back to encoding the full text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_word = _splits_before_words(self._tokenizer)
        self._kinds = _classify_bytes("".join(token.content for token in added_tokens))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be valid UTF-8."""
        if not self._by_word:
            encoded = [self._ids(text.decode()) for text in texts.to_pylist()]
            return np.concatenate(encoded), arrays.lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, offsets = arrays.to_byte_buffers(texts)
        boundaries = _find_word_boundaries(
            np.frombuffer(data.tobytes().translate(self._kinds), np.uint8), offsets
        )
        words = arrays.binary_array(boundaries, data).dictionary_encode()
        ids, id_offsets = arrays.to_byte_buffers(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words and move them to the front of the cache."""
        word_indices = pc.index_in(self._known_words, words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        batches = (
            misses[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = [self._encode_words(words.take(batch)) for batch in batches]
        unordered_ids = pa.concat_arrays(
            [self._known_ids.filter(word_indices.is_valid()), *encoded]
        )
        ids = unordered_ids.take(np.argsort(np.concatenate([hits, misses])))

        words_by_recency = pa.concat_arrays(
            [words, self._known_words.filter(word_indices.is_null())]
        )
        num_retained = np.searchsorted(
            arrays.to_byte_buffers(words_by_recency)[1], _CACHE_BYTES
        )
        self._known_words, self._known_ids = (
            words_by_recency[:num_retained],
            pa.concat_arrays([ids, self._known_ids.filter(word_indices.is_null())])[
                :num_retained
            ],
        )
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        decoded = words.cast(pa.large_string()).to_numpy(False).tolist()
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return arrays.binary_array(4 * offsets, np.array(encoding.ids, "<u4"))


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_context_sensitive = (
        any(
            [
                token.lstrip,
                token.rstrip,
                token.single_word,
                *map(str.isspace, token.content),
            ]
        )
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
        and not any(is_context_sensitive)
    )


def _classify_bytes(added_token_chars: str) -> bytes:
    """Build the byte class lookup table. Punctuation used in added tokens never causes a split."""
    bytes_by_class = {
        _LEAD: bytes(range(0xC3, 0xF5)),
        # Lead bytes of non-ASCII whitespace, and all UTF-8 continuation bytes.
        _UNSURE: bytes([*range(0x1C, 0x20), *range(0x80, 0xC3), 0xE1, 0xE2, 0xE3]),
        _SPACE: b" ",
        _BREAK: b"\t\n\v\f\r",
        _ALPHANUMERIC: (string.ascii_letters + string.digits).encode(),
        _SIGN: "".join(set(string.punctuation) - set(added_token_chars)).encode(),
    }
    class_by_byte = {
        byte: byte_class
        for byte_class, codes in bytes_by_class.items()
        for byte in codes
    }
    return bytes(class_by_byte.get(byte, _OTHER) for byte in range(256))


def _find_word_boundaries(byte_classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text bounds, word ends and ends of single line breaks between words."""
    non_whitespace = byte_classes >= _OTHER
    # A continuation byte is not whitespace if its lead byte cannot start a whitespace character.
    non_whitespace[1:] |= (byte_classes[1:] == _UNSURE) & (byte_classes[:-1] == _LEAD)
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = non_whitespace[:-1] & (byte_classes[1:] <= _BREAK)
    is_boundary[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
        byte_classes[1:] == _SIGN
    )
    is_boundary[2:-1] |= (
        non_whitespace[:-2] & (byte_classes[1:-1] == _BREAK) & non_whitespace[2:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
