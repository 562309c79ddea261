"""Running NumPy code on the executors, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from viewmill.llm.arrays import run_offsets

SLICE_BYTES = 2**20


def map_texts(
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *others: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function of Arrow arrays to `text` and `others`, slice by slice."""

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in iter_slices(batch.field(0), slice_bytes):
                yield function(*batch[part].flatten())
                # Workers outlive their tasks, and would else keep the most that they ever needed.
                pa.default_memory_pool().release_unused()

    in_slices.__name__ = function.__name__
    inputs = (
        column.alias(f"input_{number}") for number, column in enumerate([text, *others])
    )
    return arrow_udf(in_slices, result_type)(struct(*inputs))


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive slices that hold at most `max_bytes` besides their first text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    for start, end in pairwise(run_offsets(ends // max_bytes).tolist()):
        yield slice(start, end)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, text: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by an integer `key` into blocks of whole keys, about `max_bytes`."""
    unfinished: list[pa.RecordBatch] = []
    for batch in batches:
        for part in iter_slices(batch[text], max_bytes):
            block = pa.concat_batches([*unfinished, batch[part]])
            last_group = int(run_offsets(block[key].to_numpy())[-2])
            if last_group:
                yield block[:last_group]
            unfinished = [block[last_group:]]
    yield from unfinished
