"""License notices in reflowed, edited and absent form."""

from __future__ import annotations

import random

import pytest
from texts import odd_texts, prose

from farelane.llm.licenses import NOTICES, WORDINGS, Scanner, align, document_licenses, license_notices


def test_alignment_is_ascending_and_matches_words():
    picker = random.Random(4)
    for _ in range(500):
        a, b = ([picker.choice("abcdefghij") for _ in range(picker.randrange(15))] for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(pairs, pairs[1:]))
        assert align(a, a) == [(i, i) for i in range(len(a))]


def test_notices_are_found_whatever_their_layout(spark):
    texts = {}
    for i, (name, notice) in enumerate(NOTICES.items()):
        words = notice.split()
        texts[3 * i] = f"{prose(i, 50)} {notice} {prose(50 + i, 50)}"
        texts[3 * i + 1] = prose(i, 5) + "\n# " + "\n#   ".join(words).upper()
        texts[3 * i + 2] = prose(i, 80)
    found = license_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(3 * i + k, name) for i, name in enumerate(NOTICES) for k in (0, 1)}
    for r in found:
        words = license_words(texts[r["doc_id"]])
        assert words[r["first_word"]] == license_words(NOTICES[r["license"]])[0] and r["coverage"] == 1


def license_words(text):
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def test_a_few_changed_words_do_not_hide_a_long_notice(spark):
    words = NOTICES["BSD"].split()
    words[5:5] = ["and", "also"]
    del words[10]
    found = license_notices(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).collect()
    assert [r["license"] for r in found] == ["BSD"] and found[0]["coverage"] < 1


@pytest.mark.parametrize(
    "text, license",
    [
        ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License", "GPL"),
        ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "LGPL-2.1"),
        ("Licensed under the MIT License", "MIT"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"),
        ("Licensed under CC BY-SA 3.0", "CC-BY-SA-3.0"),
        ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
        ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", "AGPL-3.0"),
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("SPDX-License-Identifier: CC-BY-NC-4.0", "CC-BY-NC-4.0"),
        ("SPDX-License-Identifier: Apache-2.0 OR MIT", "Apache-2.0 OR MIT"),
        ("The MIT License (MIT)", "MIT"),
        ("GPLv3", "GPL-3.0"),
        ("BSD-3-Clause", "BSD-3-Clause"),
        ("Apache License, Version 2.0 or MIT license", "Apache-2.0, MIT"),
        ("we met under the MIT bridge, license in hand", ""),
    ],
)
def test_versions_and_variants_are_told_apart(text, license):
    found = list(Scanner([*NOTICES.items(), *WORDINGS], 0.85).scan(f"{prose(1, 30)} {text}. {prose(2, 30)}"))
    assert ", ".join(row[0] for row in found) == license


def test_every_wording_is_found_under_its_name():
    scanner = Scanner([*NOTICES.items(), *WORDINGS], 0.85)
    assert [(name, text) for name, text in WORDINGS if [row[0] for row in scanner.scan(f"{prose(1, 30)} {text}. {prose(2, 30)}")] != [name]] == []


def test_every_place_of_a_repeated_notice_is_reported():
    text = f"{NOTICES['MIT']}. {prose(3, 40)} " * 3
    found = list(Scanner([*NOTICES.items(), *WORDINGS], 0.85).scan(text))
    assert [(row[0], row[2]) for row in found] == [("MIT", 0), ("MIT", 45), ("MIT", 90)]


def test_odd_rows(spark, folder, no_docs):
    assert odd_texts()[0] is None and document_licenses(spark, folder).count() == 0
    assert license_notices(no_docs).count() == 0
