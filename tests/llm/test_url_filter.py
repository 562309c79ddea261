"""Tests for URL filtering and the Shift-And automaton, using regexes as a reference."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.tables import in_order, table
from viewmill.llm.jobs import SITE_RULES
from viewmill.llm.shift_and import GlobAutomaton
from viewmill.llm.url_filter import UrlRule, filter_urls, host_word_rule, site_rule

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "a*": "a[^/]*",
    "/**": "/.*",
    "[a-c]": "[a-c]",
    "[!a]": "[^a/]",
    r"\*": r"\*",
}


def get_filter_results(spark, urls, rules, **options) -> list[tuple]:
    result_df = filter_urls(
        table(spark, enumerate(urls), "n long, url string"), rules, **options
    )
    return [tuple(row.values())[2:] for row in in_order(result_df)]


@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5), max_size=60),
    st.lists(st.text("abé/*😀\n", max_size=6), min_size=1),
)
@settings(deadline=None, database=None, max_examples=200)
def test_automaton_finds_first_matching_pattern(patterns, texts):
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, atoms)), re.DOTALL)
        for atoms in patterns
    ]

    actual = GlobAutomaton(["".join(atoms) for atoms in patterns]).first_match(texts)

    expected = [
        next((i for i, r in enumerate(regexes) if r.fullmatch(text)), -1)
        for text in texts
    ]
    assert actual.tolist() == expected


def test_patterns_spanning_machine_words_match_independently():
    names = [f"{'long-' * (i % 40)}{i}" for i in range(300)]
    automaton = GlobAutomaton([f"*{name}!" for name in reversed(names)])

    assert (
        automaton.first_match([f"x{name}!" for name in names]).tolist()
        == [*range(300)][::-1]
    )
    assert automaton.first_match([f"{names[5]}!x", "", "/0!"]).tolist() == [-1] * 3


def test_longest_matching_site_rule_takes_precedence(spark):
    long_path = "/de/" + "x" * 20_000
    expected = {
        "https://example.org/es/1?x": (
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://A.Example.ORG/en/12#top": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "https://a.net/b.com/de/": ("a.net", "/b.com/de/", None, "allow"),
        "https://a.com:8080/de/": ("a.com:8080", "/de/", None, "allow"),
        "https://Ä.com/fr/\n://x": ("Ä.com", "/fr/\n://x", "com/fr/", "allow"),
        f"://com{long_path}": ("com", long_path, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }

    assert get_filter_results(spark, expected, SITE_RULES) == list(expected.values())


def test_block_rules_win_ties_and_site_rules_override_host_word_rules(spark):
    rules = [
        host_word_rule("block", "casino"),
        site_rule("allow", "Casino.example", "/history*"),
        UrlRule("any gif", "allow", ("**.gif",)),
        UrlRule("counter", "block", ("*/pixel-[0-9].gif",)),
    ]
    expected = {
        "http://big-casino.example": "casino",
        "http://casino.example/history*/1": "casino.example/history*",
        "http://casino.example/history/1": "casino",
        "http://casinos.example/casino.html": None,
        "http://a.example/pixel-1.gif": "counter",
        "http://a.example/b/pixel-1.gif": "any gif",
    }

    assert [
        rule for _, _, rule, _ in get_filter_results(spark, expected, rules)
    ] == list(expected.values())


def test_empty_rule_list_uses_default_action(spark):
    assert get_filter_results(spark, ["x://a/b"], [], default="block") == [
        ("a", "/b", None, "block")
    ]


def test_rejects_oversized_rules(spark):
    with pytest.raises(ValueError, match="characters"):
        get_filter_results(spark, [], [UrlRule("huge", "block", ("x" * 2**21,))])
