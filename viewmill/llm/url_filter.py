"""URL filtering with allow and block glob rules, evaluated by a single bit-parallel automaton."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

from viewmill.llm.batches import map_texts
from viewmill.llm.frames import with_udf_fields
from viewmill.llm.shift_and import GlobAutomaton, escape
from viewmill.llm.shipping import ship_package

Verdict = Literal["allow", "block"]

# Limits the size of the automaton, which uses a bit per pattern character and is sent to every task.
MAX_PATTERN_CHARACTERS = 2**20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs whose canonical form (host plus path) matches a glob.

    See `shift_and` for the glob syntax. If several rules match, the highest `priority` takes
    precedence. Ties are broken in favour of block rules, then by rule order.
    """

    name: str
    verdict: Verdict
    globs: tuple[str, ...]
    priority: int = 0


def site_rule(verdict: Verdict, host: str, path: str = "/") -> UrlRule:
    """Build a rule for a `path` prefix on a host and its subdomains. Longer rules take priority."""
    if not path.startswith("/"):
        raise ValueError(f"the path {path!r} does not start with a slash")
    name = host.encode().lower().decode() + path
    return UrlRule(
        name, verdict, (f"{escape(name)}**", f"*.{escape(name)}**"), len(name)
    )


def host_word_rule(verdict: Verdict, word: str) -> UrlRule:
    """Build a rule for hosts with `word` delimited by dots or hyphens. Site rules take priority."""
    host_globs = f"{escape(word)}[.-]*", f"*[.-]{escape(word)}[.-]*"
    return UrlRule(
        word, verdict, tuple(host + path for host in host_globs for path in ("", "/**"))
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: Verdict = "allow",
    url: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, applied `rule` name (null if none matches) and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, includes any port or user name,
    and has its ASCII letters lowercased. The path ends before `?` or `#`. Both are empty if the URL
    is null or has no `://`. If no rule matches, the verdict is `default`. Each row is evaluated
    independently on its untruncated URL, without a shuffle. Empty input yields empty output.
    """
    ship_package(pages.sparkSession)
    sorted_rules = sorted(
        rules, key=lambda rule: (-rule.priority, rule.verdict != "block")
    )
    globs = [glob for rule in sorted_rules for glob in rule.globs]
    if sum(map(len, globs)) > MAX_PATTERN_CHARACTERS:
        raise ValueError(
            f"the rules' globs have over {MAX_PATTERN_CHARACTERS} characters"
        )
    automaton = GlobAutomaton(globs)
    outcomes = [(rule.name, rule.verdict) for rule in sorted_rules for _ in rule.globs]
    names, verdicts = zip((None, default), *outcomes, strict=True)

    def match_rules(paths: pa.Array, hosts: pa.Array) -> pa.Array:
        canonical_urls = np.add(hosts.to_numpy(False), paths.to_numpy(False))
        outcome_indices = automaton.first_match(canonical_urls) + 1
        outcome_columns = [
            pa.array(values, pa.string()).take(outcome_indices)
            for values in (names, verdicts)
        ]
        return pa.StructArray.from_arrays(
            [hosts, paths, *outcome_columns], ["host", "path", "rule", "verdict"]
        )

    result_schema = "host string, path string, rule string, verdict string"
    return with_udf_fields(
        pages,
        map_texts(match_rules, result_schema, extract_path(url), extract_host(url)),
    )


def extract_host(url: str) -> Column:
    """Return the URL's host with ASCII letters lowercased, or an empty string if it has none."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: str) -> Column:
    """Return the URL's path, or an empty string if it has none."""
    return _part(url, 2)


def _part(url: str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
