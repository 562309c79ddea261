"""Benchmark contamination detection using word-level Wu-Manber search."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from viewmill.llm import arrays
from viewmill.llm.batches import map_texts
from viewmill.llm.frames import stage, utf8, with_udf_fields
from viewmill.llm.shipping import ship_package
from viewmill.llm.words import NOT_ALPHANUMERIC, split_words
from viewmill.llm.wu_manber import WuManber

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    bytes_per_pass: int = 8 * 2**20,
) -> DataFrame:
    """Flag the words in `docs` covered by an n-gram of `window` words from a benchmark item.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than `window` is a single n-gram, and an item with no words matches nothing. Adds:

    - `n_words` and `n_hit`: the total and flagged word counts;
    - `hit_spans`: the maximal runs of flagged words, as `start` and exclusive `end`;
    - `item_ids`: the distinct ids of the matched items, as sorted strings;
    - `contaminated`: whether any word is flagged.

    A null text has no words. An item with a null id flags words but is not listed; items that share
    an id are listed once. Each document is searched independently and in full, so duplicate rows
    get identical results. Empty `items` flags nothing, and empty `docs` gives an empty result.

    Documents are never shuffled. The items are sized and hash-partitioned into shards of about
    `bytes_per_pass`. Each shard's index is broadcast and takes one pass over the documents.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(
        col(item_id).cast("string").alias("id"), utf8(item_text).alias("text")
    )
    items = items.distinct()
    row_bytes = octet_length("text") + zeroifnull(octet_length("id"))
    n_passes = max(
        ceil(items.agg(zeroifnull(F.sum(row_bytes))).first()[0] / bytes_per_pass), 1
    )

    no_hits = {
        "hit_spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    docs = docs.withColumns(no_hits)
    for pass_index in range(n_passes):
        shard = items.filter(
            pmod(xxhash64("id", "text"), n_passes) == pass_index
        ).toArrow()
        benchmark = spark.sparkContext.broadcast(_BenchmarkIndex(shard, window))
        docs = _add_hits(docs, text, benchmark)
        if pass_index < n_passes - 1:
            docs = stage(docs)
            benchmark.destroy()

    zero = lit(0).cast("long")
    n_hit = aggregate(
        "hit_spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return docs.withColumns({"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0})


def _add_hits(docs: DataFrame, text: str, benchmark: Broadcast) -> DataFrame:
    def search_windows(
        texts: pa.Array, spans: pa.Array, item_ids: pa.Array
    ) -> pa.Array:
        return benchmark.value.search(texts, spans, item_ids)

    result_type = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
    previous_hits = col("hit_spans"), col("item_ids")
    return with_udf_fields(
        docs, map_texts(search_windows, result_type, utf8(text), *previous_hits)
    )


class _BenchmarkIndex:
    """Wu-Manber search tables for the n-grams of one shard of benchmark items.

    Each n-gram length has its own table, because the shortest pattern limits the shift distance.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        self._symbols = {word: symbol for symbol, word in enumerate(words.vocabulary)}
        self._item_ids = items["id"].to_pylist()
        self._item_offsets = words.offsets
        _, starts, sizes = arrays.sliding_windows(words.offsets, window)
        self._tables = [
            WuManber(words.ids, starts[sizes == size], size)
            for size in np.unique(sizes).tolist()
        ]

    def search(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        """Search `texts` and merge the hits with the `spans` and `item_ids` of previous passes."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        symbols = np.array(
            [self._symbols.get(word, -1) for word in words.vocabulary], np.int32
        )
        symbols = symbols[words.ids]
        doc_offsets = np.repeat(words.offsets[:-1], spans.value_lengths().to_numpy())
        starts, ends = (
            [doc_offsets + field.to_numpy()] for field in spans.flatten().flatten()
        )
        matched_ids = [set(ids) for ids in item_ids.to_pylist()]
        for table in self._tables:
            positions, patterns = table.search(symbols, words.offsets)
            starts.append(positions)
            ends.append(positions + table.length)
            bounds = np.searchsorted(positions, words.offsets)
            for doc in np.flatnonzero(np.diff(bounds)):
                sources = table.sources(
                    np.unique(patterns[bounds[doc] : bounds[doc + 1]])
                )
                item_indices = np.unique(
                    arrays.sequence_indices_at(self._item_offsets, sources)
                )
                matched_ids[doc].update(self._item_ids[index] for index in item_indices)
        return arrays.struct_array(
            n_words=np.diff(words.offsets),
            hit_spans=arrays.merge_spans(
                np.hstack(starts), np.hstack(ends), words.offsets
            ),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
            ),
        )
