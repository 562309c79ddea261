"""Sentence patterns for common licenses, and rules that map sentence sequences to a license.

Patterns are Java regular expressions over a normalised sentence: lowercase words and version
numbers separated by single spaces, with "licence" rewritten as "license" and "v2" as "version 2".
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """An ordered sequence of sentence ids that identifies `license`."""

    license: str
    category: str
    sentences: tuple[str, ...]


_NOTICE_PREFIX = "(?:under|subject to|governed by|license identifier|^license)(?: the| an?| terms of)*"
_OR_LATER_SUFFIX = (
    r"(?: of the license)?(?: or (?:at your option )?(?:any )?later| ?\+)"
)
_GNU_NAMES = {
    "AGPL": "affero general public license",
    "LGPL": "(?:lesser|library) general public license",
    "GPL": "general public license",
}
_GNU_VERSIONS = {
    "AGPL": ["3.0"],
    "LGPL": ["3.0", "2.1", "2.0"],
    "GPL": ["3.0", "2.0", "1.0"],
}
_CC_TERMS = {
    "BY": "(?:cc|creative commons) (?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC": "non-commercial",
    "BY-ND": "no-derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ["4.0", "3.0", "2.5", "2.0"]


def _version_pattern(version: str) -> str:
    digits = version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")
    return f"(?:version )?{digits}"


def _gnu_notices() -> list[tuple[str, str, str]]:
    notices = []
    for family, versions in _GNU_VERSIONS.items():
        acronym = family.lower()
        name = (
            f"(?:gnu )?(?:{_GNU_NAMES[family]}|{acronym})(?: {acronym}| license)*+"
            "(?: as published by the free software foundation)?+(?: either)?+"
        )
        for version in versions:
            versioned = f"{name} {_version_pattern(version)}"
            notices.append(
                (
                    f"{family}-{version}-or-later",
                    "copyleft",
                    versioned + _OR_LATER_SUFFIX,
                )
            )
            notices.append(
                (
                    f"{family}-{version}-only",
                    "copyleft",
                    f"{versioned}(?!{_OR_LATER_SUFFIX})",
                )
            )
        notices.append((family, "copyleft", rf"{name}(?! (?:version )?\d)"))
    return notices


def _creative_commons_notices() -> list[tuple[str, str, str]]:
    term_or_version = "|".join([*_CC_TERMS.values(), r"(?:version )?\d"])
    notices = []
    for terms, category in _CC_CATEGORIES.items():
        name = " ".join(_CC_TERMS[term] for term in terms.split("-")) + "(?: license)?+"
        for version in _CC_VERSIONS:
            notices.append(
                (
                    f"CC-{terms}-{version}",
                    category,
                    f"{name} {_version_pattern(version)}",
                )
            )
        notices.append((f"CC-{terms}", category, f"{name}(?! (?:{term_or_version}))"))
    return notices


# Licenses granted by name in a single sentence, as (SPDX identifier, category, name pattern).
# A notice without a version uses the license family as its identifier.
_NOTICES = [
    *_creative_commons_notices(),
    *_gnu_notices(),
    (
        "MPL-2.0",
        "copyleft",
        f"(?:mozilla public license|mpl) {_version_pattern('2.0')}",
    ),
    (
        "EPL-2.0",
        "copyleft",
        f"(?:eclipse public license|epl) {_version_pattern('2.0')}",
    ),
    (
        "EPL-1.0",
        "copyleft",
        f"(?:eclipse public license|epl) {_version_pattern('1.0')}",
    ),
    (
        "Apache-2.0",
        "permissive",
        f"apache(?: software| license)* {_version_pattern('2.0')}",
    ),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("MIT", "permissive", "(?:mit|expat)(?! 0)"),
    ("ISC", "permissive", "isc"),
    ("CC0-1.0", "public-domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public-domain", "unlicense"),
]

# Patterns for license notices and the opening words of license clauses, keyed by sentence id.
SENTENCE_PATTERNS = {
    **{
        f"{name}-notice": f"{_NOTICE_PREFIX} {pattern}" for name, _, pattern in _NOTICES
    },
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": "the above copyright notice and this permission notice shall be included",
    "mit-disclaimer": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc-disclaimer": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "public-domain": "(?:is in|dedicated to|placed in(?:to)?) the public domain",
    "rights-reserved": "all rights reserved",
}

# Prefilter: every sentence above contains one of these. Texts and sentences with none are skipped.
LICENSE_KEYWORDS = (
    "under",
    "subject",
    "governed",
    "licen",
    "permission",
    "software",
    "redistribution",
    "domain",
    "reserved",
)

# Order matters: a longer sequence must precede any sequence that it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")
    ),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-condition")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "mit-disclaimer")),
    LicenseRule("ISC", "permissive", ("isc-grant", "isc-disclaimer")),
    LicenseRule("Unlicense", "public-domain", ("unlicense-grant",)),
    *(
        LicenseRule(name, category, (f"{name}-notice",))
        for name, category, _ in _NOTICES
    ),
    LicenseRule("public-domain", "public-domain", ("public-domain",)),
    LicenseRule("all-rights-reserved", "proprietary", ("rights-reserved",)),
)

# Category precedence for texts with several licenses, most restrictive first. Proprietary is last
# because "all rights reserved" often precedes an actual license grant.
CATEGORIES = (
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
    "proprietary",
)
