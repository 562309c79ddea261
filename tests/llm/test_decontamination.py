"""Tests for Wu-Manber search and benchmark contamination detection."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.plain import generate_text
from tests.llm.tables import documents, in_order, spans_to_tuples, table
from viewmill.llm.decontamination import find_contamination
from viewmill.llm.wu_manber import WuManber

SYMBOLS = st.lists(st.integers(0, 2), min_size=8, max_size=300)


def assert_matches_brute_force(
    spark, texts, items, ngram_size=10, **options
) -> list[dict]:
    benchmark_df = table(spark, items, "item_id long, text string")
    rows = in_order(
        find_contamination(documents(spark, texts), benchmark_df, ngram_size, **options)
    )
    actual = [
        (row["n_words"], spans_to_tuples(row["hit_spans"]), row["item_ids"])
        for row in rows
    ]
    assert actual == plain.contamination(texts, items, ngram_size)
    return rows


@given(SYMBOLS, SYMBOLS, st.integers(1, 8))
@settings(deadline=None, database=None)
def test_search_finds_all_matches_and_their_sources(source, text, length):
    def get_ngrams(symbols: list[int]) -> list[list[int]]:
        return [symbols[i : i + length] for i in range(len(symbols) - length + 1)]

    patterns = get_ngrams(source)
    matcher = WuManber(np.array(source), np.arange(len(patterns)), length)

    starts, matches = matcher.search(np.array(text), np.array([0, len(text)]))

    assert starts.tolist() == [
        i for i, ngram in enumerate(get_ngrams(text)) if ngram in patterns
    ]
    expected_sources = [
        i for i, pattern in enumerate(patterns) if pattern in get_ngrams(text)
    ]
    assert sorted(matcher.sources(np.unique(matches))) == expected_sources


def test_shifts_skip_most_positions_in_unrelated_text(monkeypatch):
    source, text = np.random.default_rng(0).integers(0, 5_000, (2, 50_000))
    matcher = WuManber(source, np.arange(len(source) - 9), 10)
    visited = []
    block_hashes = matcher._block_hashes
    monkeypatch.setattr(
        matcher,
        "_block_hashes",
        lambda s, pos: visited.extend(pos) or block_hashes(s, pos),
    )

    matcher.possible_ends(text)

    assert len(visited) < len(text) / 5


def test_handles_ngram_matches_short_items_and_edge_cases(spark):
    question = "Which river, longer than 900 km, flows through Köln and Basel today?"
    items = [(2, question), (10, question), (10, "short answer")]
    items += [(None, "orphan"), (4, ""), (5, None)]
    texts = [
        f"Quiz: {question.replace('river, ', 'RIVER--')} Think.",
        "which river longer than 900 km flows through Köln",
        "and basel today",
        question.replace("ö", "Ö"),
        "a short answer, no short answers",
        "orphan",
        f"{generate_text(1, 100_000)} {question}",
        "",
        None,
    ]

    actual = assert_matches_brute_force(spark, texts, items)

    assert [row["n_hit"] for row in actual] == [12, 0, 0, 0, 2, 1, 12, 0, 0]
    assert all(row["contaminated"] == (row["n_hit"] > 0) for row in actual)
    assert actual[0]["item_ids"] == ["10", "2"]


@pytest.mark.parametrize(
    "bytes_per_pass", [200, 2**20], ids=["several passes", "one pass"]
)
def test_result_is_independent_of_pass_count(spark, bytes_per_pass):
    rng = Random(3)

    def sample_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices("abcde", k=rng.randint(min_words, max_words)))

    items = [(n, sample_text(3, 12)) for n in range(30)]
    texts = [sample_text(0, 60) for _ in range(100)]

    assert_matches_brute_force(spark, texts, items, 5, bytes_per_pass=bytes_per_pass)


def test_empty_benchmark_flags_no_documents(spark):
    assert_matches_brute_force(spark, ["some words"], [])
