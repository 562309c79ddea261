"""Compression-based language identification using per-language Zstandard dictionaries."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    length,
    lit,
    map_from_arrays,
    substring,
    xxhash64,
)

from viewmill.llm import arrays
from viewmill.llm.batches import map_texts
from viewmill.llm.frames import utf8, with_udf_fields
from viewmill.llm.shipping import ship_package
from viewmill.operators.ordering import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_ASCII_NON_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_SPACES = re.compile(rb"  +")
_CLASSIFY_SLICE_BYTES = 2**24
# In longer chunks, back-references into the text itself would outweigh dictionary matches.
_CHUNK_BYTES = 4096
# The compressor skips matching in the last bytes of its input, which make up most of a short text.
_PADDING = bytes(16)
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 2,
    "hash_log": 18,
    "chain_log": 18,
    "window_log": 20,
}


def learn_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = 500,
    excerpt_chars: int = 500,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language, ordered by descending distinct text count.

    A dictionary takes `excerpt_chars` from the middle of each of the language's
    `texts_per_language` distinct texts with the lowest hashes. The sample is uniform and
    independent of ids and row order, and its size and `MAX_LANGUAGES` bound the data collected to
    the driver. Rows with a null language or no letters are ignored, so the result may be empty.
    """
    rows = labelled.filter(col(language).isNotNull() & _has_letter(text)).select(
        col(language).cast("string").alias("language"),
        xxhash64(text).alias("draw"),
        col(text).alias("text"),
    )
    hashes = rows.select("language", "draw").distinct()
    sampled_hashes = top_per_group(hashes, ["language"], ["draw"], texts_per_language)
    languages = (
        sampled_hashes.groupBy("language")
        .agg(F.max("draw").alias("last_draw"))
        .join(hashes.groupBy("language").count(), "language")
        .orderBy(desc("count"), "language")
        .take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} values")
    if not languages:
        return {}

    names, max_hashes, _ = map(list, zip(*languages, strict=True))
    max_hash = map_from_arrays(lit(names), lit(max_hashes))[col("language")]
    start = (
        greatest(floor((length("text") - excerpt_chars) / 2), lit(0)).cast("int") + 1
    )
    excerpt = substring("text", start, excerpt_chars).cast("binary").alias("excerpt")
    sample = (
        rows.filter(col("draw") <= max_hash)
        .select("language", "draw", excerpt)
        .distinct()
    )
    dictionaries = {
        name: _normalise(b" ".join(row.excerpt for row in excerpts))
        for name, excerpts in groupby(
            sorted(sample.collect()), lambda row: row.language
        )
    }
    return {name: dictionaries[name] for name in names}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    text: str = "text",
) -> DataFrame:
    """Identify each text's language by comparing its compressed size under every dictionary.

    Texts are lowercased and ASCII non-letters are replaced with spaces. Long texts are compressed
    in chunks and the sizes summed, so every part has equal weight. Adds:

    - `best_language`: the language with the smallest size; ties go to the earlier dictionary;
    - `language_margin`: the fraction of bytes saved relative to the runner-up, from 0 to 1. With a
      single dictionary, the runner-up is compression without a dictionary;
    - `language`: `best_language`, or `und` if the margin is below `min_margin`.

    If the text is null or has no letters, or there are no dictionaries, both languages are `und`
    and the margin is 0. Only the text is read, so duplicate rows get identical results. There is no
    shuffle, and empty input gives an empty result.
    """
    ship_package(docs.sparkSession)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )
    names = pa.array([*dictionaries, UNDETERMINED], pa.string())
    n_languages = len(dictionaries)

    def compare_compressed_sizes(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        contents = [_normalise(content) for content in texts.to_pylist()]
        candidates = [*broadcast_dicts.value, b"", b""][: max(n_languages, 2)]
        sizes = np.array(
            [_compressed_sizes(contents, candidate) for candidate in candidates]
        )
        best = sizes[: max(n_languages, 1)].argmin(axis=0)
        row_indices = np.arange(len(contents))
        best_sizes = sizes[best, row_indices]
        sizes[best, row_indices] = np.iinfo(sizes.dtype).max
        is_classifiable = has_letter.to_numpy(False)
        margin = np.where(
            is_classifiable, np.maximum(1 - best_sizes / sizes.min(axis=0), 0), 0
        )
        best = np.where(is_classifiable, best, n_languages)
        return arrays.struct_array(
            best_language=names.take(best),
            language_margin=margin,
            language=names.take(np.where(margin >= min_margin, best, n_languages)),
        )

    result_type = "best_language string, language_margin double, language string"
    inputs = utf8(text), _has_letter(text)
    prediction = map_texts(
        compare_compressed_sizes,
        result_type,
        *inputs,
        slice_bytes=_CLASSIFY_SLICE_BYTES,
    )
    return with_udf_fields(docs, prediction)


def _has_letter(text: str) -> Column:
    return coalesce(text, lit("")).rlike(r"\p{L}")


def _normalise(content: bytes) -> bytes:
    """Lowercase `content` and replace each run of ASCII non-letters with a single space.

    Case, digits and punctuation carry little language signal but would break up matches.
    """
    lower = content.decode(errors="replace").lower().encode()
    return _SPACES.sub(b" ", b" " + lower.translate(_TO_SPACES) + b" ")


def _compressed_sizes(contents: list[bytes], dictionary: bytes) -> list[int]:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress

    def get_compressed_size(content: bytes) -> int:
        starts = range(0, len(content), _CHUNK_BYTES)
        return sum(
            len(compress(content[pos : pos + _CHUNK_BYTES] + _PADDING))
            for pos in starts
        )

    return list(map(get_compressed_size, contents))
