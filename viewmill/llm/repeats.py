"""Exact substring deduplication: remove long substrings that occur more than once in a corpus.

A byte window is repeated if it equals its neighbour in the corpus's suffix order, which
`prefix_free` derives from the suffix arrays of a phrase dictionary and a parse. That order is too
large for a single task, so it is built in buckets, with equal windows always in the same bucket:

1. A window's anchor (minimizer) is its minimum rolling hash. Consecutive windows usually share an
   anchor, and the bytes they cover form a chunk, identified by its digest in the `piece` column.
2. Chunks whose anchor occurs only once cannot match and are dropped. The rest are deduplicated and
   shuffled with their occurrence counts.
3. Chunks that share an anchor are highly similar, which is the ideal case for prefix-free parsing.
4. An oversized bucket, such as at the boundary of a passage shared by many documents, is salted
   into sub-buckets that are sorted separately. The distinct windows of each sub-bucket are then
   compared again using wider anchors. The final anchor spans the whole window, so its bucket
   contains only that window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from viewmill.llm import arrays
from viewmill.llm.batches import map_texts, rebatch_by_key
from viewmill.llm.frames import (
    content_hash,
    skew_join,
    stage,
    utf8,
    with_lookup,
    with_udf_fields,
)
from viewmill.llm.prefix_free import PrefixFreeParse
from viewmill.llm.shipping import ship_package
from viewmill.workspace import materialize_and_clean_up

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CHUNKS_TYPE = "array<struct<start: int, size: int, anchor: long, piece: binary, periodic: boolean>>"
_HASH_BATCH_BYTES = 2**16
_SORT_BATCH_BYTES = 2**18
_WINDOWS_PER_CHUNK = 4096


def remove_repeats(
    docs: DataFrame, length: int = 400, text: str = "text", bucket_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Substrings never
    cross document boundaries. Adds these columns:

    - `removed_spans`: the merged UTF-8 byte ranges removed, as `start` and exclusive `end`;
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the remaining text, excluding partially removed characters.

    Null text has no bytes and yields a null `kept_text`. Rows with equal text, including duplicate
    rows, count as repeats regardless of their ids. Texts are never truncated, and empty input
    yields empty output. `bucket_bytes` bounds memory per task and does not affect the result.
    """
    spans = _find_spans_by_key(docs, length, text, bucket_bytes)
    result_schema = f"removed_spans {_SPANS_TYPE}, kept_bytes binary, kept_text string"
    cleaned = map_texts(
        _cut_out, result_schema, col(text).cast("binary"), col("removed_spans")
    )
    return with_udf_fields(with_lookup(docs, content_hash(utf8(text)), spans), cleaned)


def measure_repeats(
    docs: DataFrame, length: int = 400, text: str = "text", bucket_bytes: int = 2**20
) -> DataFrame:
    """Count the `repeated_bytes` that `remove_repeats` would remove, without modifying the text.

    Returns one row per distinct text with repeats, with the text's `content_hash` as `key`.
    """

    def make_accumulator(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        start, end = (greatest(span[bound], acc["reach"]) for bound in ("start", "end"))
        return make_accumulator(acc["total"] + end - start, end)

    coverage = aggregate(
        sort_array("removed_spans"), make_accumulator(lit(0), lit(0)), add_span
    )
    spans = _find_spans_by_key(docs, length, text, bucket_bytes)
    return spans.select("key", coverage["total"].alias("repeated_bytes"))


def _find_spans_by_key(
    docs: DataFrame, length: int, text: str, bucket_bytes: int
) -> DataFrame:
    """Materialize `removed_spans` for each distinct text with repeats. Spans may still overlap."""
    if length < 1:
        raise ValueError("length must be positive")
    ship_package(docs.sparkSession)
    key = content_hash(utf8(text))
    texts = docs.filter(octet_length(text) >= length).select(
        key.alias("key"),
        utf8(text).alias("content"),
        lit(1).cast("long").alias("copies"),
    )
    anchor_widths = sorted({max(length // 4, 1), length - length // 12, length})

    def find_spans() -> DataFrame:
        by_text = _find_repeated_spans(
            texts, length, anchor_widths, bucket_bytes
        ).groupBy("key")
        return by_text.agg(collect_list(struct("start", "end")).alias("removed_spans"))

    return materialize_and_clean_up(docs.sparkSession, find_spans, stage)


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_widths: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return spans by `key` covering the repeated windows of `content`, accounting for `copies`."""
    anchor_width, *remaining_widths = anchor_widths
    occurrences = _find_shared_anchor_chunks(texts, length, anchor_width)
    chunks = stage(_deduplicate_chunks(texts, occurrences))
    num_sub_buckets = ceil(F.sum("size") / bucket_bytes) if remaining_widths else lit(1)
    skewed_anchors = stage(
        chunks.groupBy("anchor").agg(num_sub_buckets.alias("parts")).filter("parts > 1")
    )
    if skewed_anchors.isEmpty():
        compared = _compare_in_buckets(chunks.withColumn("parts", lit(1)), length)
        chunk_spans = compared.select("piece", inline("spans"))
    else:
        annotated_chunks = skew_join(chunks, skewed_anchors, "anchor", "left").fillna(
            1, "parts"
        )
        compared = stage(_compare_in_buckets(annotated_chunks, length))
        cross_bucket_spans = _find_repeated_spans(
            _extract_unresolved_runs(compared, length),
            length,
            remaining_widths,
            bucket_bytes,
        )
        chunk_spans = compared.select("piece", inline("spans")).union(
            cross_bucket_spans.selectExpr(
                "key.piece", "key.start + start", "key.start + end"
            )
        )
    chunk_offsets = stage(
        occurrences.select("key", "piece", col("start").alias("base")).distinct()
    )
    return skew_join(chunk_offsets, stage(chunk_spans), "piece").selectExpr(
        "key", "base + start AS start", "base + end AS end"
    )


def _find_shared_anchor_chunks(
    texts: DataFrame, length: int, anchor_width: int
) -> DataFrame:
    """Return the position and digest of every chunk whose anchor occurs more than once."""

    def split_at_anchors(contents: pa.Array) -> pa.Array:
        return _split_into_chunks(contents, length, anchor_width)

    exploded_chunks = inline(map_texts(split_at_anchors, _CHUNKS_TYPE, col("content")))
    # Rows of duplicate texts differ only in their source partition, so salting relies on `origin`.
    occurrences = stage(
        texts.select("key", "copies", exploded_chunks).withColumn(
            "origin", spark_partition_id()
        )
    )
    is_repeated = (F.sum("copies") > 1) | bool_or("periodic")
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(is_repeated.alias("recurs"))
        .filter("recurs")
        .select("anchor")
    )
    return stage(
        skew_join(occurrences.drop("periodic"), stage(shared_anchors), "anchor")
    )


def _deduplicate_chunks(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return one row per distinct chunk, with its bytes read from one text that contains it."""
    source = F.min(struct("key", "start", "size", "anchor")).alias("source")
    distinct_chunks = (
        occurrences.groupBy("piece")
        .agg(F.sum("copies").alias("copies"), source)
        .select("piece", "copies", "source.*")
    )
    content = substring("content", col("start") + 1, col("size")).alias("content")
    distinct_texts = texts.select("key", "content").dropDuplicates(["key"])
    return distinct_texts.join(distinct_chunks, "key").select(
        "anchor", "piece", "copies", "size", content
    )


def _compare_in_buckets(chunks: DataFrame, length: int) -> DataFrame:
    """Find the `spans` of each chunk that are covered by windows repeated within its sub-bucket.

    If a bucket is split (`parts` > 1), each chunk also retains its `content` and reports the runs
    of windows that are unique in the sub-bucket (`alone`) or the first of duplicates (`first`).
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "bucket", "content", _SORT_BATCH_BYTES):
            yield _compare_block(block, length)

    bucket = xxhash64("anchor", pmod(xxhash64("piece"), "parts")).alias("bucket")
    result_schema = f"piece binary, content binary, spans {_SPANS_TYPE}, alone {_SPANS_TYPE}, first {_SPANS_TYPE}"
    return (
        chunks.select(
            bucket, "piece", "copies", "content", (col("parts") > 1).alias("is_split")
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare_partition, result_schema)
    )


def _compare_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = arrays.to_byte_buffers(block["content"])
    starts, equals_previous = PrefixFreeParse(data, offsets).sorted_windows(length)
    chunk_indices = arrays.owners(offsets)[starts]
    is_repeated = (
        equals_previous
        | np.roll(equals_previous, -1)
        | (block["copies"].to_numpy() > 1)[chunk_indices]
    )
    is_split = block["is_split"].to_numpy(False)
    is_unresolved = ~equals_previous & is_split[chunk_indices]

    def mask_to_spans(mask: np.ndarray, size: int) -> pa.Array:
        sorted_starts = np.sort(starts[mask])
        return arrays.merge_spans(sorted_starts, sorted_starts + size, offsets)

    return pa.record_batch(
        {
            "piece": block["piece"],
            "content": block["content"].take(
                pa.array(np.arange(len(block)), mask=~is_split)
            ),
            "spans": mask_to_spans(is_repeated, length),
            "alone": mask_to_spans(is_unresolved & ~is_repeated, 1),
            "first": mask_to_spans(is_unresolved & is_repeated, 1),
        }
    )


def _extract_unresolved_runs(compared: DataFrame, length: int) -> DataFrame:
    """Return the window runs that still need comparing across sub-buckets, as separate texts."""

    def runs_to_texts(runs_col: str, copies: int) -> DataFrame:
        size = col("end") - col("start") + (length - 1)
        return compared.select("piece", "content", inline(runs_col)).select(
            struct("piece", "start").alias("key"),
            substring("content", col("start") + 1, size).alias("content"),
            lit(copies).cast("long").alias("copies"),
        )

    return runs_to_texts("alone", 1).union(runs_to_texts("first", 2))


def _split_into_chunks(contents: pa.Array, length: int, anchor_width: int) -> pa.Array:
    """Split each text into chunks so that every window belongs to exactly one chunk."""
    data, offsets = arrays.to_byte_buffers(contents)
    change_positions, anchors = _find_anchor_changes(data, length, anchor_width)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([change_positions, offsets, window_ends]))
    has_windows = (
        bounds[:-1] < window_ends[arrays.sequence_indices_at(offsets, bounds[:-1])]
    )
    run_starts = bounds[:-1][has_windows]
    ends = bounds[1:][has_windows]

    # Cap the chunk size, since periodic text can keep the same anchor indefinitely.
    chunks_per_run = -((run_starts - ends) // _WINDOWS_PER_CHUNK)
    starts = (
        run_starts.repeat(chunks_per_run)
        + arrays.expand_ranges(np.zeros_like(chunks_per_run), chunks_per_run)
        * _WINDOWS_PER_CHUNK
    )
    ends = (
        np.minimum(starts + _WINDOWS_PER_CHUNK, ends.repeat(chunks_per_run))
        + length
        - 1
    )
    content = data.tobytes()
    digests = []
    periodic = []
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        digests.append(xxhash.xxh3_128_digest(content[start:end]))
        # If two windows in a chunk are equal, the overlap of all its windows also occurs earlier.
        overlap = content[end - length : start + length]
        periodic.append(content.find(overlap, start, end) < end - length)
    chunks = arrays.struct_array(
        start=(starts - offsets[arrays.sequence_indices_at(offsets, starts)]).astype(
            np.int32
        ),
        size=(ends - starts).astype(np.int32),
        anchor=anchors[arrays.sequence_indices_at(change_positions, starts)].view(
            np.int64
        ),
        piece=pa.array(digests, pa.binary()),
        periodic=pa.array(periodic, pa.bool_()),
    )
    return arrays.list_array(np.searchsorted(starts, offsets), chunks)


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimum rolling hash changes, and the new minima."""
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - length + 1, _HASH_BATCH_BYTES):
        hashes = arrays.RollingHash(
            data[batch_start : batch_start + _HASH_BATCH_BYTES + length - 1]
        ).of_all(anchor_width)
        minima = _sliding_minima(hashes, length - anchor_width + 1)
        changed = np.flatnonzero(arrays.run_start_mask(minima))
        positions.append(batch_start + changed)
        anchors.append(minima[changed])
    minima = np.concatenate(anchors)
    changed = arrays.run_start_mask(minima)
    return np.concatenate(positions)[changed], minima[changed]


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _cut_out(contents: pa.Array, spans: pa.Array) -> pa.Array:
    _, offsets = arrays.to_byte_buffers(contents)
    base_offsets = np.repeat(
        offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        base_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    merged_spans = arrays.merge_spans(starts, ends, offsets)
    kept_bytes, kept_texts = [], []
    for content, removed_spans in zip(
        contents.to_pylist(), merged_spans.to_pylist(), strict=True
    ):
        bounds = [
            0,
            *(bound for span in removed_spans for bound in span.values()),
            None,
        ]
        kept_ranges = zip(bounds[::2], bounds[1::2], strict=True)
        segments = [content[start:end] for start, end in kept_ranges] if content else []
        kept_bytes.append(b"".join(segments))
        kept_text = "".join(segment.decode(errors="ignore") for segment in segments)
        kept_texts.append(None if content is None else kept_text)
    return arrays.struct_array(
        removed_spans=merged_spans,
        kept_bytes=pa.array(kept_bytes, pa.binary()),
        kept_text=pa.array(kept_texts, pa.string()),
    )
