"""Tests for document quality metrics and rule-based filtering."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.llm import plain
from tests.llm.plain import generate_text
from tests.llm.tables import documents, in_order
from viewmill.llm.jobs import document_licenses, quality_verdicts
from viewmill.llm.quality import THRESHOLDS, Threshold, judge_quality

VALID_TEXT = generate_text(1, 120)
LINES = [generate_text(seed, 12) for seed in range(10)]
# Synthetic low-quality texts, keyed by the rule each one is designed to fail.
INVALID_TEXTS_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(1, 40)] * 3),
    "word_length": " ".join(
        word * 5 if len(word) > 4 else word for word in VALID_TEXT.split()
    ),
    "symbols": VALID_TEXT.replace(" ", "# "),
    "few_letters": VALID_TEXT.replace(" ", "12345 "),
    "capitals": VALID_TEXT.upper(),
    "few_stop_words": " ".join(word for word in VALID_TEXT.split() if len(word) > 5),
    "insults": f"{VALID_TEXT} You stupid IDIOT!",
    "repeated_lines": "\n".join([VALID_TEXT, *["Read on"] * 5]),
    "bullet_lines": "\n".join(f"• {line}" for line in LINES),
    "ellipsis_lines": "\n".join(f"{line}...\r" for line in LINES),
}


def test_counts_match_reference_implementation(spark):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "é",
        "#",
        "<|>",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t\v\f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_text(2, 80_000),
        "la " * 80_000,
    ]

    actual = in_order(judge_quality(documents(spark, texts)))

    for row, expected in zip(actual, map(plain.quality_counts, texts), strict=True):
        assert {name: row[name] for name in expected} == expected


def test_each_invalid_text_fails_only_its_target_rule(spark):
    texts = [
        VALID_TEXT,
        generate_text(1, 50),
        "\n".join(LINES),
        *INVALID_TEXTS_BY_RULE.values(),
    ]

    actual = in_order(judge_quality(documents(spark, texts)))

    assert list(INVALID_TEXTS_BY_RULE) == [rule.name for rule in THRESHOLDS]
    assert [row["failed_rules"] for row in actual] == [
        [],
        [],
        [],
        *([name] for name in INVALID_TEXTS_BY_RULE),
    ]
    assert [row["kept"] for row in actual] == [True] * 3 + [False] * len(
        INVALID_TEXTS_BY_RULE
    )


def test_thresholds_are_inclusive_and_zero_denominator_yields_zero(spark):
    rules = [Threshold("symbols", "n_symbols", per="n_words", least=0.25, most=0.5)]
    texts = ["# a", "# a b c", "## a b", "# a b c d", None]

    actual = in_order(judge_quality(documents(spark, texts), rules))

    assert [row["kept"] for row in actual] == [True, True, False, False, False]


def test_empty_rule_list_keeps_all_documents(spark):
    assert judge_quality(documents(spark, [None]), [], insults=[]).first().kept


@pytest.mark.parametrize("job", [quality_verdicts, document_licenses])
def test_rules_run_as_projection_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys, job
):
    job(spark, sample_dir).explain("formatted")

    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange|Generate", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
