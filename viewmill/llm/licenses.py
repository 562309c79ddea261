"""License detection by sentence matching (German, Manabe and Inoue, 2010), without Python UDFs.

A text is split into sentences, each is normalised and mapped to the ids of the known license
sentences it contains, and rules are matched in order against the sequence of ids.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from viewmill.llm.expressions import let
from viewmill.llm.frames import with_struct_fields
from viewmill.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# License texts are hard-wrapped, so one newline does not end a sentence. Nor does "v." in "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\bv\.)\s+|\n[ \t\r]*\n"
_NORMALISATIONS = (
    (r"[^\p{L}\p{N}.+]+|\.(?!\d)", " "),
    (r"(\b|(?<=gpl))v *(?=\d)", " version "),
    (r"\+", " + "),
    ("licenc", "licens"),
    (" +", " "),
)
_NOT_NEGATED = r"(?<!\b(?:not|never|no longer) (?:be |been )?(?:[a-z]{1,12} )?)"


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the licenses declared in each text. Adds:

    - `license_sentences`: the ids of the matched `sentences`, in order of appearance;
    - `licenses`: the distinct licenses of the matching `rules`, most restrictive grant first;
    - `license` and `license_category`: the first license and its category, or null.

    A rule matches when its sentence ids are consecutive, ignoring unknown sentences. Rules are
    applied in order and consume their sentences, so BSD-3-Clause is not also reported as
    BSD-2-Clause. A license that is negated, or only mentioned, is not reported. Each known sentence
    must contain one of the prefilter keywords in `cues`.

    A null or empty text has no licenses. Each row is scanned independently and in full, in one
    projection, so duplicate rows get identical results. Empty input gives an empty result.
    """

    def has_keyword(lower_text: Column) -> Column:
        return exists(lit(list(cues)), lambda keyword: lower_text.contains(keyword))

    def extract_sentence_ids(lower_text: Column) -> Column:
        candidates = F.filter(split(lower_text, _SENTENCE_END), has_keyword)
        normalised = transform(candidates, _normalise)
        ids = flatten(
            transform(
                normalised, lambda sentence: _find_sentence_ids(sentence, sentences)
            )
        )
        return when(has_keyword(lower_text), ids).otherwise(array())

    def build_result(ids: Column) -> Column:
        return let(
            _match_rules(ids, rules), lambda matched: _summarise_matches(ids, matched)
        )

    return with_struct_fields(
        docs, let(let(lower(text), extract_sentence_ids), build_result)
    )


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATIONS:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _find_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the `patterns` found in `sentence`, ordered by match position."""
    matches = [
        struct(
            regexp_instr(sentence, lit(_whole_word_pattern(pattern))).alias("at"),
            lit(sentence_id).alias("identifier"),
        )
        for sentence_id, pattern in patterns.items()
    ]
    return sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))[
        "identifier"
    ]


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?<!\S)(?=(?:{pattern})(?!\S)){_NOT_NEGATED}\S"


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules. Each is tested against the ids not consumed by earlier rules."""
    rule_array = array(
        *(_rule_to_struct(index, rule) for index, rule in enumerate(rules))
    )
    no_matches = F.slice(rule_array, 1, 0)

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = replace(state["rest"], rule["sequence"], lit("<>"))
        matched = concat(state["matched"], array(rule))
        next_state = struct(remaining.alias("rest"), matched.alias("matched"))
        return when(state["rest"].contains(rule["sequence"]), next_state).otherwise(
            state
        )

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    initial_state = struct(sequence.alias("rest"), no_matches.alias("matched"))
    matched = aggregate(rule_array, initial_state, apply_rule)["matched"]
    return when(size(sentence_ids) > 0, sort_array(matched)).otherwise(no_matches)


def _rule_to_struct(index: int, rule: LicenseRule) -> Column:
    if not rule.sentences or any(re.search("[<>]", name) for name in rule.sentences):
        raise ValueError(
            f"the rule for {rule.license} needs identifiers without angle brackets"
        )
    fields = {
        "strictness": CATEGORIES.index(rule.category),
        "number": index,
        "license": rule.license,
        "category": rule.category,
        "sequence": "".join(f"<{name}>" for name in rule.sentences),
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _summarise_matches(sentence_ids: Column, matched: Column) -> Column:
    top_match = get(matched, 0)
    return struct(
        sentence_ids.alias("license_sentences"),
        array_distinct(matched["license"]).alias("licenses"),
        top_match["license"].alias("license"),
        top_match["category"].alias("license_category"),
    )
