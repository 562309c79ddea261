"""Tests for language identification using two synthetic languages."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.tables import documents, in_order, table
from viewmill.llm.language import MAX_LANGUAGES, identify_language, learn_dictionaries

SYLLABLES = {
    "aa": "ka ri to mu ne sa ko".split(),
    "bb": "sch ung ver ein heit über".split(),
}


def generate_sentence(language: str, seed: int, n_words: int = 40) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def create_labelled_df(spark, rows):
    return table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    counts = {"aa": 40, "bb": 60}
    valid_rows = [
        (lang, generate_sentence(lang, seed))
        for lang in counts
        for seed in range(counts[lang])
    ]
    return [
        *valid_rows,
        *[valid_rows[0]] * 100,
        (None, "unlabelled"),
        ("cc", None),
        ("cc", "123"),
    ]


@pytest.fixture(scope="module")
def dictionaries(spark, examples) -> dict[str, bytes]:
    return learn_dictionaries(
        create_labelled_df(spark, examples), texts_per_language=30, excerpt_chars=200
    )


def test_dictionaries_are_size_bounded_and_order_independent(
    spark, examples, dictionaries
):
    reversed_df = create_labelled_df(spark, examples[::-1])

    retrained = learn_dictionaries(
        reversed_df, texts_per_language=30, excerpt_chars=200
    )

    assert retrained == dictionaries and list(retrained) == ["bb", "aa"]
    assert all(
        5_900 < len(content.decode()) <= 30 * 201 + 1 for content in retrained.values()
    )


def test_identifies_language_of_unseen_texts(spark, dictionaries):
    expected = [lang for lang in SYLLABLES for _ in range(50)]
    texts = [generate_sentence(lang, 1_000 + n, 12) for n, lang in enumerate(expected)]
    texts[-1] = texts[-1].upper().replace(" ", "!! ")

    actual = in_order(identify_language(documents(spark, texts), dictionaries))

    assert [row["language"] for row in actual] == expected
    assert all(0.1 < row["language_margin"] < 1 for row in actual)


def test_classifies_long_document_using_full_text(spark, dictionaries):
    text = f"{generate_sentence('aa', 1, 3)} " * 3_000 + generate_sentence(
        "bb", 2_000, 3_000
    )

    assert (
        identify_language(documents(spark, [text]), dictionaries).first().best_language
        == "bb"
    )


def test_low_margin_and_non_alphabetic_texts_are_undetermined(spark, dictionaries):
    texts = ["Ж", "12 ?! 😀", "", None]

    actual = in_order(identify_language(documents(spark, texts), dictionaries))

    assert [row["best_language"] for row in actual] == ["bb", "und", "und", "und"]
    assert {(row["language"], row["language_margin"]) for row in actual} == {("und", 0)}


@pytest.mark.parametrize(("known", "expected"), [([], "und"), (["aa"], "aa")])
def test_handles_fewer_than_two_languages(spark, examples, known, expected):
    dictionaries = learn_dictionaries(
        create_labelled_df(spark, [row for row in examples if row[0] in known])
    )

    actual = identify_language(
        documents(spark, [generate_sentence("aa", 999)]), dictionaries
    ).first()

    assert actual.language == actual.best_language == expected


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        learn_dictionaries(
            create_labelled_df(
                spark, [(str(n), "text") for n in range(MAX_LANGUAGES + 1)]
            )
        )
