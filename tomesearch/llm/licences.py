"""Licence notices in texts, found by patience alignment with known wordings.

Stretches of a text that hold enough of a notice's words are aligned with it:
words that occur once in both are anchors, the longest run of anchors in the
same order is kept, and the gaps between them are aligned in the same way. The
share of the notice's words that find a partner is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame

from tomesearch.llm.contamination import WORD
from tomesearch.llm.rows import alnum_words, text_function

# SPDX identifier, words without which the notice is another one, and wording.
NOTICES = (
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "free charge sublicense", """Permission is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so"""),
    ("ISC", "fee purpose", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted"""),
    ("BSD", "redistribution binary", """Redistribution and use in source and binary forms, with or without modification,
        are permitted provided that the following conditions are met"""),
    ("Zlib", "altered misrepresented", """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: The
        origin of this software must not be misrepresented; Altered source versions must be plainly marked as such"""),
    ("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "boost 1", "Distributed under the Boost Software License, Version 1.0."),
    ("Apache-2.0", "apache 2", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache 2 2004", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "mozilla 2", "subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "mozilla 2 definitions", "Mozilla Public License Version 2.0 1. Definitions"),
    ("GPL-2.0", "gnu general 2 1991", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "gnu general 3 2007", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "gnu lesser 2 1 1999", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "gnu lesser 3 2007", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "gnu affero 3 2007", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    *(
        notice
        for licence, need, name, version in (
            ("GPL-2.0", "gnu general 2", "General", "2"),
            ("GPL-3.0", "gnu general 3", "General", "3"),
            ("LGPL-2.1", "gnu lesser 2 1", "Lesser General", "2.1"),
            ("LGPL-3.0", "gnu lesser 3", "Lesser General", "3"),
            ("AGPL-3.0", "gnu affero 3", "Affero General", "3"),
        )
        for notice in (
            (licence, need, f"licensed under the GNU {name} Public License, version {version}"),
            (licence, need, f"""you can redistribute it and/or modify it under the terms of the GNU {name} Public License as
                published by the Free Software Foundation, either version {version} of the License"""),
        )
    ),
    *(
        notice
        for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"))
        for notice in (
            (f"CC-{code}-4.0", f"cc {code} 4", f"Licensed under CC {code} 4.0."),
            (f"CC-{code}-4.0", f"commons {name} 4", f"licensed under a Creative Commons {name} 4.0 International License"),
        )
    ),
    *(
        (licence.removesuffix("-2-Clause").removesuffix("-3-Clause"), f"spdx {licence}", f"SPDX-License-Identifier: {licence}")
        for licence in (
            "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib", "Unlicense", "BSL-1.0", "Apache-2.0", "MPL-2.0", "GPL-2.0",
            "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
        )
    ),
)
STRETCH = 1.5  # a notice's words may lie this many times its length apart
FOUND = "found array<struct<licence:string,coverage:double,start:int,end:int>>"


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers increase."""
    tops, ends, before = [], [], []
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        before.append(ends[at - 1] if at else -1)
        tops[at : at + 1], ends[at : at + 1] = [j], [n]
    out, n = [], ends[-1] if ends else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Places (in text, in template) of the words that patience alignment matches, in order."""
    out, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        places = {template[j]: j for j in range(c, d) if in_template[template[j]] == 1}
        anchors = _rising([(i, places[text[i]]) for i in range(a, b) if in_text[text[i]] == 1 and text[i] in places])
        if anchors:
            out += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(out)


class Scanner:
    """Finds notices (licence, needed words, wording) that a text covers to `coverage` or more."""

    def __init__(self, notices, coverage: float):
        self.notices = [(name, set(alnum_words(need)), alnum_words(t)) for name, need, t in notices]
        self.coverage, self.bits = coverage, {}
        for n, (_, _, template) in enumerate(self.notices):
            for word in template:
                self.bits[word] = self.bits.get(word, 0) | 1 << n

    def __call__(self, text: str | None) -> tuple[list[dict]]:
        words, found = alnum_words(text), []
        bits = np.fromiter(map(self.bits.get, words, repeat(0)), np.int64, len(words))
        for n, (name, need, template) in enumerate(self.notices):
            least, width = self.coverage * len(template), round(STRETCH * len(template))
            own = bits >> n & 1
            if own.sum() < least:
                continue
            upto = np.r_[0, np.cumsum(own)]
            ends = np.minimum(np.arange(len(words)) + width, len(words))
            done = 0
            for at in np.flatnonzero((upto[ends] - upto[:-1] >= least) & (own == 1)).tolist():
                if at < done or not need <= set(words[at : at + width]):
                    continue
                pairs = align(words[at : at + width], template)
                if len(pairs) >= least and need <= {template[j] for _, j in pairs}:
                    done = at + pairs[-1][0] + 1
                    found.append((len(pairs), at + pairs[0][0], done, name, len(pairs) / len(template)))
        best: list[tuple] = []
        for _, a, b, name, covered in sorted(found, reverse=True):  # where wordings overlap, the one with most words stands
            if all(b <= c or d <= a for c, d, *_ in best):
                best.append((a, b, name, covered))
        at = [m.span() for m in WORD.finditer(text)] if best else []
        return ([{"licence": x, "coverage": c, "start": at[a][0], "end": at[b - 1][1]} for a, b, x, c in sorted(best)],)


def find_licences(docs: DataFrame, notices=NOTICES, coverage: float = 0.8) -> DataFrame:
    """The licence notices in every text of `docs` (doc_id, text).

    Returns a row per input row: doc_id and found (licence, coverage, start
    and end in code points), by place. A notice counts if `coverage` of its
    words are aligned, the needed ones among them. Each repeat of a notice is
    listed. Null and empty texts have none.
    """
    scan = text_function(lambda: Scanner(notices, coverage), FOUND)
    return docs.select("doc_id", scan("text")["found"].alias("found"))
