"""Tests for suffix sorting with prefix-free parsing and exact substring deduplication."""

from __future__ import annotations

from bisect import bisect_left
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.plain import generate_text
from tests.llm.tables import documents, in_order, spans_to_tuples, table
from viewmill.llm.arrays import to_byte_buffers
from viewmill.llm.prefix_free import PrefixFreeParse
from viewmill.llm.repeats import remove_repeats
from viewmill.llm.suffixes import suffix_ranks

FRAGMENTS = st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abracadabra", b"aaaaaaaaa"])
REPETITIVE_TEXTS = st.lists(
    st.lists(FRAGMENTS, min_size=1).map(b"".join), min_size=1, max_size=5
)


def assert_matches_brute_force(spark, texts, min_length, **options) -> None:
    actual = in_order(remove_repeats(documents(spark, texts), min_length, **options))
    expected_spans = plain.find_repeated_spans(texts, min_length)
    assert [spans_to_tuples(row["removed_spans"]) for row in actual] == expected_spans
    assert [row["kept_bytes"] for row in actual] == list(
        map(plain.without, texts, expected_spans)
    )


@given(REPETITIVE_TEXTS, st.integers(1, 40))
@settings(deadline=None, database=None)
def test_suffix_ranks_match_sorted_suffix_positions(texts, depth):
    suffixes = [
        text[start : start + depth] for text in texts for start in range(len(text))
    ]
    sorted_suffixes = sorted(suffixes)

    ranks = suffix_ranks(*to_byte_buffers(pa.array(texts)), depth)

    assert ranks.tolist() == [
        bisect_left(sorted_suffixes, suffix) for suffix in suffixes
    ]


@given(
    REPETITIVE_TEXTS,
    st.integers(1, 30),
    st.integers(1, 4),
    st.sampled_from([1, 3, 8, 10**6]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_prefix_free_parse_sorts_windows_and_flags_duplicates(
    texts, length, width, spacing
):
    data, offsets = to_byte_buffers(pa.array(texts))

    starts, equals_previous = PrefixFreeParse(
        data, offsets, width, spacing
    ).sorted_windows(length)

    windows = [data[start : start + length].tobytes() for start in starts]
    assert windows == sorted(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    assert equals_previous.tolist() == [a == b for a, b in pairwise([None, *windows])]


def test_phrase_dictionary_compresses_near_duplicates():
    data, offsets = to_byte_buffers(
        pa.array([generate_text(seed, 3) + generate_text(0, 400) for seed in range(50)])
    )

    dictionary, _ = to_byte_buffers(PrefixFreeParse(data, offsets).dictionary)

    assert len(dictionary) < len(data) / 15


def test_removes_duplicate_substrings_of_at_least_400_bytes(spark):
    passage = "".join(Random(1).choices("abcdefgh ", k=1_200))
    texts = [
        f"1{passage[:400]}2",
        f"3{passage[:400]}4",
        f"5{passage[400:799]}6",
        f"7{passage[400:799]}8",
        f"{generate_text(1, 90)} {passage[800:]} {generate_text(2, 90)} {passage[800:]}",
        generate_text(3, 200),
        generate_text(4, 200),
        generate_text(4, 200),
        "ab" * 200,
        "cd" * 201,
        generate_text(5, 60_000) + generate_text(3, 100) + "z" * 30_000,
        "",
        None,
    ]

    assert_matches_brute_force(spark, texts, 400)


def test_matches_do_not_cross_document_boundaries(spark):
    assert_matches_brute_force(spark, ["abcd", "efgh", "cdef", "abcdX"], 4)


@pytest.mark.parametrize("length", [1, 24])
def test_splitting_skewed_buckets_preserves_results(spark, length):
    rng, passage = Random(2), generate_text(6, 12)

    def generate_padding() -> str:
        return "".join(rng.choices("xyz", k=rng.randrange(30)))

    texts = [
        generate_padding() + passage[rng.randrange(9) :] + generate_padding()
        for _ in range(300)
    ] + ["ü"]

    assert_matches_brute_force(spark, texts, length, bucket_bytes=300)


def test_kept_text_excludes_partial_utf8_characters(spark):
    texts = ["1äshared-passageä2", "3Ĥshared-passageö4", "", None]

    actual = in_order(remove_repeats(documents(spark, texts), 10))

    assert [row["kept_bytes"] for row in actual] == [
        b"1\xc3\xa42",
        b"3\xc4\xb64",
        b"",
        b"",
    ]
    assert [row["kept_text"] for row in actual] == ["12", "34", "", None]


def test_deduplicates_by_text_regardless_of_doc_id(spark):
    rows = [
        (1, "the same row"),
        (1, "the same row"),
        (1, "0123456789"),
        (None, "no id at all"),
    ]

    result_df = remove_repeats(table(spark, rows, "doc_id long, text string"), 8)

    kept_texts = sorted(row.kept_text for row in result_df.collect())
    assert kept_texts == ["", "", "0123456789", "no id at all"]
