"""Tests for tokenization, chunking and sequence packing under three capacity limits."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.plain import generate_text
from tests.llm.tables import documents, in_order, table
from viewmill.llm.jobs import TOKENIZER_FILE
from viewmill.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from viewmill.llm.tokens import Encoder

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXT_FRAGMENTS = [
    *" \n\t\x1f\x85\u00a0\u2003\u3000.'é😀1",
    " ",
    "  ",
    "'s",
    "the",
    "Word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = (TOKENIZER_DIR / request.param).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def get_sequence_piece_lengths(rows: list[dict]) -> list[list[int]]:
    """Return the chunk lengths in each sequence, asserting that the chunks are contiguous."""
    lengths_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(lengths_by_sequence[row["sequence_id"]])
        lengths_by_sequence[row["sequence_id"]].append(row["length"])
    return list(lengths_by_sequence.values())


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders

    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(st.lists(st.integers(1, 11), max_size=40), st.sampled_from(["norm", "dot"]))
@settings(deadline=None, database=None)
def test_best_fit_packing_matches_brute_force(lengths, choice):
    config = PackingConfig(16, 4, 128, weights=(1, 0.5, 2), choice=choice)

    def get_utilisation(sequence: list[int]) -> np.ndarray:
        return np.divide(
            [sum(sequence), len(sequence), np.square(sequence).sum()], config.limits
        )

    def get_cost(sequence: list[int], length: int) -> float:
        if choice == "norm":
            return np.dot(
                config.weights, (1 - get_utilisation([*sequence, length])) ** 2
            )
        return -np.dot(
            config.weights, get_utilisation(sequence) * get_utilisation([length])
        )

    sequences, expected = [], []
    for length in lengths:
        candidates = [
            i
            for i, sequence in enumerate(sequences)
            if max(get_utilisation([*sequence, length])) <= 1
        ]
        _, best_index = min(
            [(get_cost(sequences[i], length), i) for i in candidates]
            or [(0, len(sequences))]
        )
        sequences += [[]] * (best_index == len(sequences))
        expected.append((best_index, sum(sequences[best_index])))
        sequences[best_index].append(length)

    assert (
        list(zip(*pack_best_fit(np.array(lengths, int), config), strict=True))
        == expected
    )


@pytest.mark.parametrize("choice", ["norm", "dot"])
def test_packing_respects_all_capacity_limits_across_shards(spark, choice):
    rng = Random(1)
    lengths = [rng.choice([1, 2, rng.randint(1, 50)]) for _ in range(2_000)]
    config = PackingConfig(tokens=100, documents=6, attention=3_000, choice=choice)

    packed_df = pack_chunks(
        table(spark, enumerate(lengths), "n long, length int"), config, 300
    )

    sequences = get_sequence_piece_lengths(in_order(packed_df))
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert all(
        sum(s) <= 100 and len(s) <= 6 and np.square(s).sum() <= 3_000 for s in sequences
    )


def test_packing_overhead_is_below_one_percent(spark):
    rng = Random(2)
    lengths = [min(int(rng.lognormvariate(5.5, 1)) + 1, 1_024) for _ in range(6_000)]
    chunks_df = table(spark, enumerate(lengths), "n long, length long")

    packed_df = pack_chunks(chunks_df, shard_pieces=2_000)

    assert (
        len(get_sequence_piece_lengths(in_order(packed_df)))
        < 1.01 * sum(lengths) / 1_024
    )


def test_null_empty_and_oversized_chunks_are_unassigned(spark):
    chunks_df = table(spark, enumerate([None, 0, 9, 7, 6]), "n long, length long")

    actual = in_order(pack_chunks(chunks_df, PackingConfig(tokens=8, attention=36)))

    assert [(row["sequence_id"], row["offset"]) for row in actual] == [
        (None, None)
    ] * 4 + [(0, 0)]


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer_path = str(TOKENIZER_DIR / TOKENIZER_FILE)
    texts = [
        None,
        "",
        " a" * 62,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(1, 9),
        generate_text(2, 20_000),
    ]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts]
    )

    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, texts), tokenizer_path, 2, 64),
        PackingConfig(tokens=64),
    )

    sequences = assemble_sequences(packed_df).collect()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences
    }
    rows = packed_df.orderBy("piece").collect()
    for doc_id, encoding in enumerate(encodings):
        doc_chunks = [row for row in rows if row.doc_id == doc_id]
        lengths = [row.length for row in doc_chunks]
        ids = np.concatenate(
            [
                ids_by_sequence[row.sequence_id][row.offset :][: row.length]
                for row in doc_chunks
            ]
        )
        assert ids.tolist() == [*encoding.ids, 2]
        assert 0 < lengths[0] <= 64 and set(lengths[1:]) <= {64}
        starts = accumulate(lengths[:-1], initial=0)
        assert [(row.piece, row.start) for row in doc_chunks] == list(enumerate(starts))
