"""License notices in texts, found by patience alignment.

A notice is compared with the stretches of a text that hold most of its words.
Words that occur once in both anchor the alignment: their longest increasing
subsequence is kept, and the gaps between anchors are aligned the same way. The
share of the notice's words that find their place is its coverage, so reflowed,
quoted or slightly edited notices are found as well.

The words that tell licenses apart (versions, NonCommercial, Lesser and the like)
must all match, and none may stand in the text alone. Every place is reported
once, with the notice that explains most of its words; one with a version goes first.
Notices too short to lack a word must stand in the text without a gap.

Case and punctuation don't count. Null and empty texts hold no notice. Texts are read
whole, however long, and repeated rows are each reported. Empty tables give no rows.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.tables import read_table

#: Common license notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction"
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}


def _gnu() -> Iterator[tuple[str, str]]:
    for name, kind, versions in (("GPL", "", ("1", "2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("LGPL", "Library ", ("2",)), ("AGPL", "Affero ", ("3",))):
        title = f"GNU {kind}General Public License"
        yield name, f"under the terms of the {title}"
        yield name, f"licensed under the {title}"
        for v in versions:
            full = f"{name}-{v}" if "." in v else f"{name}-{v}.0"
            yield full, f"under the terms of the {title} as published by the Free Software Foundation; either version {v} of the License, or (at your option) any later version"
            yield full, f"under the terms of the {title} as published by the Free Software Foundation; version {v} of the License"
            yield full, f"under the terms of the {title} version {v} as published by the Free Software Foundation"
            for form in (f"{title} version {v}", f"{title} v{v}", f"{title} {v}", f"version {v} of the {title}", f"under the {name} version {v}", f"under the {name} v{v}", f"under the {name}v{v}", f"under {full}", f"{name}v{v}", full):
                yield full, form


def _creative_commons() -> Iterator[tuple[str, str]]:
    long = {"NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"), "ND": ("NoDerivatives", "NoDerivs", "No Derivatives")}
    for parts in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")):
        short = "-".join(("BY", *parts))
        titles = {"-".join(("Attribution", *words)) for words in product(*(long[p] for p in parts))}
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{short}-{version}", f"CC {short} {version}"
            for title in sorted(titles):
                yield f"CC-{short}-{version}", f"Creative Commons {title} {version}"
        for title in sorted(titles):
            yield f"CC-{short}", f"Creative Commons {title} License"


#: Other wordings, standard headers and titles of full texts. Names without a version are for notices that give none.
WORDINGS = [
    *_gnu(),
    *_creative_commons(),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("Apache-1.1", "Apache Software License Version 1.1"),
    ("MIT", "MIT License"),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("ISC", "under the ISC License"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD", "under the BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "BSD-2-Clause"),
    ("BSD-3-Clause", "BSD-3-Clause"),
    ("MIT OR Apache-2.0", "MIT OR Apache-2.0"),
    ("Apache-2.0 OR MIT", "Apache-2.0 OR MIT"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License version 1.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License version 2.0"),
    ("BSL-1.0", "Boost Software License Version 1.0"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software",
    ),
]
#: Identifiers that carry no version; other names without one stand for several licenses.
UNVERSIONED = ("MIT", "ISC", "Zlib", "Unlicense")
WORDINGS += [
    (name, f"SPDX-License-Identifier: {name}")
    for name in sorted({name for name, _ in [*NOTICES.items(), *WORDINGS]})
    if name in UNVERSIONED or any(map(str.isdigit, name))
]
WORD = re.compile(r"[^\W_]+")
VERSION = re.compile(r"(?:[al]?gpl)?v?[0-9]")
VARIANTS = frozenset("nc sa nd noncommercial commercial sharealike alike noderivatives noderivs derivatives lesser library affero".split())
NAMES = frozenset("apache mit isc bsd mozilla eclipse boost artistic gnu gpl lgpl agpl".split())


def align(notice: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Places (in notice, in text) of the matched words, both ascending."""
    pairs, gaps = [], [(0, len(notice), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and notice[a] == text[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and notice[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        ours, theirs = Counter(notice[a:b]), Counter(text[c:d])
        places = {text[i]: i for i in range(c, d)}
        common = [(i, places[notice[i]]) for i in range(a, b) if ours[notice[i]] == 1 == theirs[notice[i]]]
        anchors = _increasing(common)
        pairs += anchors
        if anchors:
            before = (a - 1, c - 1)
            for i, j in [*anchors, (b, d)]:
                gaps.append((before[0] + 1, i, before[1] + 1, j))
                before = i, j
    return sorted(pairs)


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence in which the second numbers increase."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [place], [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


class Scanner:
    """Finds notices in one text after another."""

    def __init__(self, notices: Sequence[tuple[str, str]], coverage: float):
        self.notices = [(name, WORD.findall(text.lower())) for name, text in notices]
        self.versioned = [any(map(VERSION.fullmatch, words)) for _, words in self.notices]
        self.coverage = coverage
        self.of_word: dict[str, list[tuple[int, int]]] = {}
        for k, (_, words) in enumerate(self.notices):
            # A place that lacks all of these words can't reach the coverage; long words are rare in other text.
            count, left = Counter(words), len(words)
            for word in sorted(count, key=lambda w: (-len(w), w)):
                if left < coverage * len(words):
                    break
                left -= count[word]
                self.of_word.setdefault(word, []).extend((k, i) for i, w in enumerate(words) if w == word)

    def scan(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """(notice, coverage, first word, last word) of each place that is covered well enough."""
        words = WORD.findall(text.lower())
        found = set()
        for at, word in enumerate(words):
            for k, i in self.of_word.get(word, ()):
                place = self._covered(k, words, at - i)
                if place:
                    found.add(place)
        taken, out = bytearray(len(words)), []
        # A notice that names the version says more than one that doesn't.
        for matched, first, last, k in sorted(found, key=lambda p: (not self.versioned[p[3]], -p[0], p[2] - p[1], p[1], p[3])):
            if not any(taken[first : last + 1]):
                taken[first : last + 1] = b"\1" * (last + 1 - first)
                name, notice = self.notices[k]
                out.append((name, matched / len(notice), first, last))
        yield from sorted(out, key=lambda row: row[2])

    def _covered(self, k: int, words: list[str], start: int) -> tuple[int, int, int, int] | None:
        """Matched words, first and last word, and ``k``, if the notice stands about ``start``, give or take half its length."""
        notice = self.notices[k][1]
        begin = max(0, start - len(notice) // 2)
        near = words[begin : start + len(notice) * 3 // 2]
        different = set(notice)
        if len(different.intersection(near)) < len(different) - (1 - self.coverage) * len(notice) - 1e-9:
            return None
        pairs = align(notice, near)
        if len(pairs) < self.coverage * len(notice):
            return None
        ours, theirs = {i for i, _ in pairs}, {j for _, j in pairs}
        if any(i not in ours and (w in VARIANTS or w in NAMES or VERSION.fullmatch(w)) for i, w in enumerate(notice)):
            return None
        first, last = pairs[0][1], pairs[-1][1]
        if (1 - self.coverage) * len(notice) < 1 and last - first >= len(notice):
            return None
        if any(j not in theirs and (near[j] in VARIANTS or self.versioned[k] and VERSION.fullmatch(near[j])) for j in range(first, last + 1)):
            return None
        return len(pairs), begin + first, begin + last, k


def license_notices(docs: DataFrame, id: str = "doc_id", text: str = "text", notices: Mapping[str, str] | None = None, coverage: float = 0.85) -> DataFrame:
    """One row per place of a notice: the id, ``license``, ``coverage``, ``first_word`` and ``last_word``.

    Without ``notices`` (text by name), all of ``NOTICES`` and ``WORDINGS`` are looked for.
    """
    kind = docs.schema[id].dataType.simpleString()
    looked_for = [*NOTICES.items(), *WORDINGS] if notices is None else list(notices.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(looked_for, coverage)
        for batch in batches:
            found = [(key, *row) for key, body in zip(*(c.to_pylist() for c in batch.columns)) for row in scanner.scan(body or "")]
            types = [batch.schema.field(0).type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "license", "coverage", "first_word", "last_word"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    found = rows.mapInArrow(run, f"id {kind}, license string, coverage double, first_word long, last_word long")
    return found.withColumnRenamed("id", id)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, sf_dir, "documents"))
