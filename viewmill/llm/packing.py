"""Pack tokenized documents into training sequences using best-fit vector bin packing.

Documents are split only if they exceed the sequence length (Ding et al., 2024). Each sequence has
three capacity limits, and chunks are assigned using the heuristics of Panigrahy et al. (2011).
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from viewmill.llm import arrays
from viewmill.llm.batches import map_texts
from viewmill.llm.frames import stage, unique_column_name, utf8
from viewmill.llm.shipping import ship_package
from viewmill.llm.tokens import encoder_for

_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_TOKENIZE_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the heuristic for assigning chunks to sequences.

    `attention` limits the sum of squared chunk lengths, which is the cost of intra-document
    attention; it defaults to the cost of one full-length chunk. With all three dimensions
    normalised by capacity, `norm` minimises the weighted squared norm of the residual capacity, and
    `dot` maximises the weighted dot product of the chunk's demand and the sequence's load.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    choice: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.limits) < 1 or self.choice not in ("norm", "dot"):
            raise ValueError(
                "capacities must be positive, and choice either norm or dot"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents into chunks with columns `doc_id`, `piece`, `start`, `length` and `ids`.

    `end_id` is appended to each document. Only documents longer than `max_tokens` are split; the
    first chunk holds the remainder and all others are full. `start` is the chunk's token offset,
    and `ids` holds little-endian uint32 token ids. A null or empty text yields one chunk containing
    only `end_id`. Rows are processed independently, so null and duplicate document ids pass
    through. Other columns are ignored, and empty input yields empty output.

    `tokenizer_file`, a `tokenizer.json`, is read on the driver and then broadcast.
    """
    ship_package(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder_for(tokenizer_json.value).encode(texts)
        return _build_chunks(
            np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, max_tokens
        )

    content = utf8(make_valid_utf8(text))
    chunks = map_texts(
        tokenize_batch, _PIECES_TYPE, content, slice_bytes=_TOKENIZE_SLICE_BYTES
    )
    return docs.select(col(doc_id).alias("doc_id"), inline(chunks))


def pack_chunks(
    chunks: DataFrame,
    config: PackingConfig = PackingConfig(),
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Pack chunks by `length`, adding a `sequence_id` and a contiguous, zero-based `offset`.

    Chunks are hash-partitioned into shards of about `shard_pieces`, regardless of id or source.
    Each shard is packed using best-fit decreasing: a chunk goes to the best sequence that stays
    within all three limits, the earliest on a tie. A new sequence is opened only if none fits.

    Duplicate rows are packed like any others, and empty input yields empty output. A chunk whose
    length is null, non-positive or too large for an empty sequence gets nulls.
    """
    ship_package(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    row_id_col = unique_column_name(chunks)
    indexed = stage(chunks.withColumn(row_id_col, monotonically_increasing_id()))
    shard_col = unique_column_name(indexed)
    n_shards = max(ceil(indexed.count() / shard_pieces), 1)

    def pack_shard(table: pa.Table) -> pa.Table:
        lengths = table["length"].fill_null(0).to_numpy().astype(np.int64)
        order = np.lexsort([table[row_id_col].to_numpy(), -lengths])
        sequence, offset = np.empty((2, len(table)), np.int64)
        sequence[order], offset[order] = pack_best_fit(lengths[order], config)
        unassigned = sequence < 0
        sequence_id = sequence * n_shards + table[shard_col][0].as_py()
        return (
            table.drop_columns([row_id_col, shard_col])
            .append_column("sequence_id", pa.array(sequence_id, mask=unassigned))
            .append_column("offset", pa.array(offset, mask=unassigned))
        )

    schema = (
        indexed.drop(row_id_col)
        .schema.add("sequence_id", LongType())
        .add("offset", LongType())
    )
    sharded = indexed.withColumn(shard_col, pmod(xxhash64(row_id_col), n_shards))
    return sharded.groupBy(shard_col).applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its chunks' ordered `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(chunks["ids"], lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            ids.alias("ids"),
            chunks["doc_id"].alias("doc_ids"),
            chunks["offset"].alias("offsets"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order. Return each one's sequence and offset, or -1 if it cannot fit."""
    limits = np.array(config.limits, float)
    scale = np.array(config.weights) / limits**2
    demands = np.stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)], axis=1
    )
    valid_chunks = np.flatnonzero((lengths > 0) & (demands <= limits).all(axis=1))
    sequence, offset = np.full((2, len(lengths)), -1)
    residual, n_open = np.empty((3, len(lengths))), 0
    for chunk in valid_chunks:
        demand = demands[chunk, :, None]
        feasible = np.flatnonzero(residual[0, :n_open] >= demand[0])
        if len(feasible):
            feasible = feasible[(residual[:, feasible] >= demand).all(axis=0)]
        if not len(feasible):
            residual[:, n_open], best, n_open = limits, n_open, n_open + 1
        elif config.choice == "norm":
            best = feasible[
                (scale @ np.square(residual[:, feasible] - demand)).argmin()
            ]
        else:
            best = feasible[
                (
                    (scale * demand[:, 0]) @ (limits[:, None] - residual[:, feasible])
                ).argmax()
            ]
        sequence[chunk], offset[chunk] = best, limits[0] - residual[0, best]
        residual[:, best] -= demand[:, 0]
    return sequence, offset


def _build_chunks(
    ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.Array:
    n_chunks = -(-doc_lengths // max_tokens)
    offsets = arrays.lengths_to_offsets(n_chunks)
    chunk_idx = arrays.expand_ranges(np.zeros_like(n_chunks), n_chunks)
    ends = (
        np.repeat(doc_lengths - n_chunks * max_tokens, n_chunks)
        + (chunk_idx + 1) * max_tokens
    )
    starts = np.maximum(ends - max_tokens, 0)
    id_bytes = arrays.binary_array(
        4 * arrays.lengths_to_offsets(ends - starts), ids
    ).cast(pa.binary())
    fields = {
        "piece": chunk_idx.astype(np.int32),
        "start": starts,
        "length": ends - starts,
    }
    return arrays.list_array(offsets, arrays.struct_array(**fields, ids=id_bytes))
