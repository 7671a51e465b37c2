"""Finding licence notices in documents by patience alignment.

A stretch of text is aligned with a notice on the words that occur once in
both; the longest run of them in the same order is kept and the gaps between
them are aligned in the same way. The share of the notice's words that are
matched says how much of it the document holds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _gnu(kind: str, version: str, thing: str = "program") -> list[str]:
    """The standard file headers of a GNU licence, with and without later versions, and a short notice."""
    terms = f"you can redistribute it and/or modify it under the terms of the GNU {kind} as published by the Free Software Foundation"
    return [
        f"This work is licensed under the GNU {kind}, version {version}",
        f"This {thing} is free software: {terms}, either version {version} of the License, or (at your option) any later version",
        f"This {thing} is free software; {terms}; version {version} of the License",
    ]


_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)

#: Usual wordings of licence notices; a licence may have several.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        f"{_GRANT}, to deal in the Software without restriction",
        f"{_GRANT} (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software",
    ],
    "GPL-3.0": _gnu("General Public License", "3"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "library"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "BSD": [
        "Released under the BSD License",
        _BSD,
        f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution",
    ],
    "ISC": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "Zlib": [
        "Licensed under the zlib License",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not "
        "be misrepresented; you must not claim that you wrote the original software",
    ],
    "Unlicense": [
        "Released under the Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License 2.0",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
}

#: Words that tell licences apart, as do all numbers: a notice has them all and no others.
TELLING = set(
    "affero apache bsd cc0 eclipse gnu isc lesser mit mozilla nc nd noncommercial noderivatives sa sharealike unlicense "
    "unencumbered zlib".split()
)
#: Full texts are named by the licence's identifier.
_TEXTS = "licence_texts"

#: A-Z as a-z only, for texts whose length lower() would change.
_CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_FOUND = "doc_id long, licence string, notice string, coverage double, start_char long, end_char long"


def full_texts() -> dict[str, str]:
    """The full text of common licences."""
    files = resources.files(__package__).joinpath(_TEXTS).iterdir()
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}


def _tells(word: str) -> bool:
    return word in TELLING or word.lstrip("v")[:1].isdigit()


def align(notice: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Matched places (in notice, in text), rising in both."""
    pairs: list[tuple[int, int]] = []
    open_ = [(0, len(notice), 0, len(text))]
    while open_:
        a, b, c, d = open_.pop()
        # Equal words at the ends belong together, whether or not they are unique.
        while a < b and c < d and notice[a] == text[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and notice[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        once, there = Counter(notice[a:b]), Counter(text[c:d])
        place = {text[j]: j for j in range(c, d) if there[text[j]] == 1}
        anchors = _rising([(i, place[notice[i]]) for i in range(a, b) if once[notice[i]] == 1 and notice[i] in place])
        for i, j in anchors:
            pairs.append((i, j))
            open_.append((a, i, c, j))
            a, c = i + 1, j + 1
        if anchors:
            open_.append((a, b, c, d))
    return sorted(pairs)


def _rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``anchors`` whose text places rise (patience sorting)."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(anchors):
        pile = bisect_left(tops, j)
        tops[pile : pile + 1] = [j]
        ends[pile : pile + 1] = [n]
        before.append(ends[pile - 1] if pile else -1)
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(anchors[n])
        n = before[n]
    return chain[::-1]


class NoticeFinder:
    """Looks for known notices in texts; holds each notice's words."""

    def __init__(self, notices: Mapping[str, list[str]], least: float, texts: Mapping[str, str] | None = None):
        self._least = least
        self._texts = []
        for name, text in (texts or {}).items():
            own = _WORD.findall(text.lower())
            self._texts.append((name, own, set(own), set(zip(own, own[1:], own[2:]))))
        self._notices = [(name, text, _WORD.findall(text.lower())) for name, texts in notices.items() for text in texts]
        # More of a notice's longest words than it may lack: a sufficient part holds one of them.
        signs = set()
        for _, _, own in self._notices:
            lacking = len(own) - int(np.ceil(least * len(own)))
            signs.update(sorted(set(own), key=lambda w: (-len(w), w))[: lacking + 1])
        self._signs = sorted(signs)

    def find(self, text: str | None) -> list[tuple[str, str, float, int, int]]:
        """(licence, notice, coverage, start, end) of each notice; the fullest where several overlap."""
        lower = (text or "").lower()
        if len(lower) != len(text or ""):
            lower = (text or "").translate(_CAPITALS)
        found = []
        for a, b in self._stretches(lower):
            spans = [(m[0], a + m.start(), a + m.end()) for m in _WORD.finditer(lower[a:b])]
            for name, notice, own in self._notices:
                found += self._within(name, notice, own, spans)
        found += self._full(lower)
        found.sort(key=lambda x: (-x[0], x[1:]))
        kept: list[tuple[int, int, str, str, float]] = []  # by place; none overlap
        for _, name, notice, share, a, b in found:
            at = bisect_left(kept, (a,))
            if (at == len(kept) or kept[at][0] >= b) and (not at or kept[at - 1][1] <= a):
                kept.insert(at, (a, b, name, notice, share))
        return [(name, notice, share, a, b) for a, b, name, notice, share in kept]

    def _stretches(self, lower: str) -> Iterator[tuple[int, int]]:
        """Parts of the text around words that only notices have."""
        room = 2 * max(len(notice) for _, notice, _ in self._notices)
        present = [re.escape(w) for w in self._signs if w in lower]
        start = end = -1
        for m in re.finditer("|".join(present), lower) if present else ():
            if end >= 0 and m.start() - room > end + room:
                yield start, end + room
                end = -1
            start = max(0, m.start() - room) if end < 0 else start
            end = m.end()
        if end >= 0:
            yield start, min(len(lower), end + room)

    def _within(self, name: str, notice: str, own: list[str], spans: list[tuple[str, int, int]]):
        """Align the notice with each stretch that has enough of its words close together."""
        need, width, words = int(np.ceil(self._least * len(own))), len(own) + len(own) // 4 + 1, set(own)
        at = [i for i, s in enumerate(spans) if s[0] in words]
        i = 0
        while i + need <= len(at):
            if at[i + need - 1] - at[i] >= width:
                i += 1
                continue
            first = at[i]
            part = spans[first : first + width]
            pairs = align(own, [s[0] for s in part])
            if len(pairs) >= need and self._same_licence(own, part, pairs):
                last = pairs[-1][1]
                yield 2 * len(pairs) - len(own), name, notice, len(pairs) / len(own), part[pairs[0][1]][1], part[last][2]
                if len(pairs) == len(own):
                    i = bisect_left(at, first + last + 1)
                    continue
            i += 1

    def _same_licence(self, own: list[str], part: list[tuple[str, int, int]], pairs: list[tuple[int, int]]) -> bool:
        """Whether the words that tell licences apart are all matched, and none is added between others."""
        here, there = {i for i, _ in pairs}, {j for _, j in pairs}
        if any(_tells(w) and i not in here for i, w in enumerate(own)):
            return False
        return not any(part[j][0] in TELLING and j not in there for j in range(pairs[0][1], pairs[-1][1]))

    def _full(self, lower: str) -> Iterator[tuple[int, str, str, float, int, int]]:
        """Full licence texts, found by the runs of three words that they share with the text."""
        if not self._texts or "licen" not in lower:  # all of them speak of a license
            return
        spans = [(m[0], m.start(), m.end()) for m in _WORD.finditer(lower)]
        text = [s[0] for s in spans]
        present = set(text)
        for name, own, known, runs in self._texts:
            need, width = int(np.ceil(self._least * len(own))), len(own) + len(own) // 4 + 1
            if len(text) < need or len(known & present) < len(known) - (len(own) - need):
                continue
            at = [i for i, run in enumerate(zip(text, text[1:], text[2:])) if run in runs]
            i = 0
            while i < len(at):
                first, after = at[i], at[i] + len(own) // 10
                if bisect_left(at, first + width) - i >= len(own) // 5:
                    pairs = align(own, text[first : first + width])
                    added = set(range(pairs[0][1], pairs[-1][1])) - {j for _, j in pairs} if pairs else ()
                    if len(pairs) >= need and not any(text[first + j] in TELLING for j in added):
                        a, b = first + pairs[0][1], first + pairs[-1][1]
                        share = len(pairs) / len(own)
                        yield 2 * len(pairs) - len(own), name, f"Full text of {name}", share, spans[a][1], spans[b][2]
                        after = b + 1
                i = bisect_left(at, after)


def find_licences(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """A row for each licence notice or full licence text in the whole texts of ``docs`` (doc_id, text).

    ``coverage`` is the share of the notice's words that the text holds in
    order, ``least`` or more, with all words that tell licences apart; ``start_char`` and ``end_char`` bound them in the
    text. Case and punctuation don't count. Of overlapping notices the one with
    most matched words, less those it lacks, is returned; of equal ones the
    first by name. Null
    or empty texts have none; a null doc_id is returned as null; equal rows are
    each reported. Other columns are ignored.
    """

    texts = full_texts()

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices, least, texts)
        for f in frames:
            rows = [(i, *found) for i, text in enumerate(f["text"]) for found in finder.find(text)]
            out = pd.DataFrame(rows, columns=["row", "licence", "notice", "coverage", "start_char", "end_char"])
            out.insert(0, "doc_id", f["doc_id"].take(out.pop("row").astype("int64")).to_numpy())
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(search, _FOUND)
