"""Tests for license detection from notices and license text clauses."""

from __future__ import annotations

import pytest

from tests.llm.plain import generate_text
from tests.llm.tables import documents, in_order
from viewmill.llm.license_rules import RULES, SENTENCE_PATTERNS, LicenseRule
from viewmill.llm.licenses import scan_licenses

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NO_ENDORSEMENT = """ * 3. Neither the name of the holder nor those of its contributors may be used to
 *    endorse or promote products derived from this software without permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in all. "
)
MIT_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_HEADER = """# This program is free software: you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software Foundation,
# either version 3 of the License, or (at your option) any later version."""

CASES = {
    "Released under the MIT License.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under the GPLv2+.": ["GPL-2.0-or-later"],
    "It is available under the GNU Lesser General Public Licence v2.1": [
        "LGPL-2.1-only"
    ],
    "Released under the GNU GPL, like the rest.": ["GPL"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Shared under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "Photos are under CC BY-NC-ND.": ["CC-BY-NC-ND"],
    "ALL RIGHTS RESERVED": ["all-rights-reserved"],
    "junk without a stop\nReleased under the MIT License.\nmore junk": ["MIT"],
    "Under the MIT License. Again: under the MIT License.": ["MIT"],
    "All rights reserved. Code under the MIT License. Art under CC BY-NC 4.0.": [
        "CC-BY-NC-4.0",
        "MIT",
        "all-rights-reserved",
    ],
    GNU_HEADER: ["GPL-3.0-or-later"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: ["BSD-2-Clause"],
    BSD_GRANT
    + BSD_SOURCE
    + "An unknown sentence. "
    + BSD_BINARY
    + BSD_NO_ENDORSEMENT: ["BSD-3-Clause"],
    BSD_BINARY + BSD_SOURCE + BSD_GRANT: [],
    MIT_GRANT + MIT_CONDITION + MIT_DISCLAIMER: ["MIT"],
    MIT_GRANT + MIT_DISCLAIMER: ["MIT-0"],
    f"{generate_text(1, 80_000)}. Released under the ISC license.": ["ISC"],
    "This is not licensed under the MIT License.": [],
    "The MIT License and the Apache License 2.0 are popular.": [],
    "They hid under the mitten.": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict[str | None, dict]:
    return {
        row["text"]: row for row in in_order(scan_licenses(documents(spark, CASES)))
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_with_most_restrictive_first(scanned, text):
    assert scanned[text]["licenses"] == CASES[text]
    assert scanned[text]["license"] == next(iter(CASES[text]), None)


def test_reports_sentences_even_when_no_rule_matches(scanned):
    row = scanned[BSD_BINARY + BSD_SOURCE + BSD_GRANT]

    assert row["license_sentences"] == ["bsd-binary", "bsd-source", "bsd-grant"]
    assert row["license_category"] is None
    assert scanned[GNU_HEADER]["license_category"] == "copyleft"


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        name for rule in RULES for name in rule.sentences
    } == SENTENCE_PATTERNS.keys()


def test_supports_custom_sentence_patterns_and_rules(spark):
    patterns = {"offer": "take it", "price": "buy me a (?:tea|coffee)"}
    rules = [LicenseRule("Teaware", "permissive", ("offer", "price"))]
    docs_df = documents(
        spark, ["Take it! Then buy me a tea.", "Buy me a tea. Take it."]
    )

    actual = in_order(
        scan_licenses(docs_df, "text", patterns, rules, cues=["take", "buy"])
    )

    assert [row["license"] for row in actual] == ["Teaware", None]
