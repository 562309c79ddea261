"""Brute-force reference implementations of the corpus operators in pure Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

Texts = Sequence[str | None]

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu ör én".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences. Texts from different seeds share no long passages."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + ("." if n % 12 == 11 else "") for n in range(n_words)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def runs(flags: Sequence[int]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each maximal run of nonzero flags."""
    spans, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        spans += [(start, end)] if flag else []
        start = end
    return spans


def find_repeated_spans(texts: Texts, min_bytes: int) -> list[list[tuple[int, int]]]:
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + min_bytes] for c in contents for i in range(len(c) - min_bytes + 1)
    )
    spans = []
    for content in contents:
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            if counts[content[start : start + min_bytes]] > 1:
                repeat_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans.append(runs(repeat_mask))
    return spans


def without(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    content = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)


def contamination(texts: Texts, items: Sequence[tuple], ngram_size: int) -> list[tuple]:
    """Return (word count, matched word spans, sorted benchmark item ids) for each text."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - ngram_size + 1, 1)):
                ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    sizes, results = set(map(len, ids_by_ngram)), []
    for words in map(tokenize, texts):
        hit_mask, matched_ids = [0] * len(words), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in ids_by_ngram:
                    hit_mask[start : start + size] = [1] * size
                    matched_ids |= ids_by_ngram[ngram]
        results.append(
            (len(words), runs(hit_mask), sorted(map(str, matched_ids - {None})))
        )
    return results


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)))
    return {words[i : i + width] for i in range(max(len(words) - width + 1, 1))} - {()}


def find_near_duplicates(
    docs: Sequence[tuple], width: int = 5, min_jaccard_pct: int = 75
) -> list[tuple]:
    """Return (id, shingle count, connected component id, keep flag) for each (id, text) pair."""
    shingle_sets = [shingles(text, width) for _, text in docs]
    components = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and components[a] is not components[b]
            and 100 * min_size >= min_jaccard_pct * max_size
        ):
            n_shared = len(shingle_sets[a] & shingle_sets[b])
            if 100 * n_shared >= min_jaccard_pct * (min_size + max_size - n_shared):
                for row in (merged := components[a] | components[b]):
                    components[row] = merged
    results = []
    for (doc_id, _), doc_shingles, component in zip(
        docs, shingle_sets, components, strict=True
    ):
        component_id = min(
            (docs[row][0] for row in component if docs[row][0] is not None),
            default=None,
        )
        results.append(
            (doc_id, len(doc_shingles), component_id, doc_id == component_id)
        )
    return results


def quality_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeat_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
    }
