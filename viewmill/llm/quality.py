"""Rule-based document quality filtering, computed in a single projection of built-in functions.

The metrics follow the rules published for Gopher (Rae et al., 2021) and C4 (Raffel et al., 2020).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from viewmill.llm.expressions import let
from viewmill.llm.frames import with_struct_fields


@dataclass(frozen=True)
class Threshold:
    """A quality rule that bounds the metric `count`, optionally divided by the metric `per`.

    Both bounds are inclusive. A ratio with a zero denominator evaluates to zero.
    """

    name: str
    count: str
    per: str | None = None
    least: float = -inf
    most: float = inf

    def is_missed(self, counts: Column) -> Column:
        value = counts[self.count]
        if self.per:
            value = zeroifnull(try_divide(value, counts[self.per]))
        return ~value.between(float(self.least), float(self.most))


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Threshold("symbols", "n_symbols", per="n_words", most=0.25),
    Threshold("few_letters", "n_letters", per="word_chars", least=0.6),
    Threshold("capitals", "n_capitals", per="n_letters", most=0.5),
    Threshold("few_stop_words", "n_stop_words", per="n_words", least=0.03),
    Threshold("insults", "n_insults", per="n_words", most=0.005),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.5),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au dans de des du en est et la le les ne par pas pour que qui sur un une
    al con de del el en es la las los no para por que se su un una y
""".split()

# Common English insults.
TOXIC_WORDS = """
    asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid worthless
""".split()

_WHITESPACE = " \t\n\v\f\r"
_NGRAM_SIZE = 3
_START_BITS = 31


def judge_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    text: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
    insults: Collection[str] = TOXIC_WORDS,
) -> DataFrame:
    """Add quality metrics, the names of the `failed_rules` and a `kept` flag to each document.

    Words are split on ASCII whitespace, and blank lines are ignored. The metrics are:

    - `n_words` and `word_chars`: the word count and the words' total length in code points;
    - `n_symbols` (any of `#*$%&|<>`), `n_letters` and `n_capitals`;
    - `n_stop_words` and `n_insults`: lowercased runs of letters found in the respective list;
    - `n_repeat_words`: words covered by a word trigram that occurs at least twice in the text;
    - `n_lines`, `n_dup_lines` (repeats of an earlier line), `n_bullet_lines`, `n_ellipsis_lines`.

    Null text is treated as empty, so all its metrics are zero. Each row is evaluated independently
    and without truncation, in O(n log n) time for n words, so duplicate rows get the same result.
    Empty input yields empty output. Languages beyond the four built in need custom `stop_words`.
    """

    def compute_counts(content: Column) -> Column:
        return let(
            _split_text_units(content),
            lambda units: _counts(content, units, stop_words, insults),
        )

    def apply_thresholds(counts: Column) -> Column:
        violations = [when(rule.is_missed(counts), rule.name) for rule in thresholds]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return with_struct_fields(
        docs, let(let(coalesce(text, lit("")), compute_counts), apply_thresholds)
    )


def _split_text_units(text: Column) -> Column:
    # Splitting on a single literal character is 10x faster than splitting on a character class.
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), _WHITESPACE[1:], text
    )
    return struct(
        array_remove(split(normalized, " "), "").alias("words"),
        split(lower(text), r"\P{L}+").alias("letter_runs"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")).alias(
            "lines"
        ),
    )


def _counts(
    text: Column, units: Column, stop_words: Collection[str], insults: Collection[str]
) -> Column:
    words = units["words"]
    letter_runs = units["letter_runs"]
    lines = units["lines"]

    def count_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(f"{pattern}+"), 0), ""))

    def count_words_in(word_list: Collection[str]) -> Column:
        return size(F.filter(letter_runs, lambda run: run.isin(sorted(set(word_list)))))

    def ends_with_ellipsis(line: Column) -> Column:
        return substring(rtrim(line), -4, 4).rlike(r"(\.\.\.|…)\s*$")

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_letters": length(array_join(letter_runs, "")),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stop_words": count_words_in(stop_words),
        "n_insults": count_words_in(insults),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated n-grams. Sort by hash to find candidates, then by text to verify."""

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start + offset] if offset else words[start]
            for offset in range(_NGRAM_SIZE)
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), _START_BITS) + start

    def find_duplicate_hashes(keys: Column) -> Column:
        def has_same_hash(key: Column, index: Column) -> Column:
            return shiftright(key.bitwiseXOR(get(keys, index)), _START_BITS) == 0

        return F.filter(
            keys, lambda key, i: has_same_hash(key, i - 1) | has_same_hash(key, i + 1)
        )

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                [get(ngrams, index + offset)["phrase"] for offset in (-1, 1)]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        spans = transform(
            starts, lambda start: sequence(start, start + (_NGRAM_SIZE - 1))
        )
        return size(array_distinct(flatten(spans)))

    last_start = size(words) - _NGRAM_SIZE
    keys = sort_array(transform(sequence(lit(0), last_start), pack_hash_and_start))
    ngrams = sort_array(transform(let(keys, find_duplicate_hashes), resolve_ngram))
    return when(last_start > 0, let(ngrams, count_covered_words)).otherwise(0)
