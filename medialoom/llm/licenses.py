"""Finding license notices by patience alignment.

A notice is aligned with the text around its rarest words: words that occur once in both are
anchors, the longest run of anchors in the same order is kept, and the gaps between them are aligned
in the same way. The share of the notice's words that are aligned tells how much of it is there, so
notices with changed names, years or line breaks are found too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from .tasks import flat_map_rows

#: Common notices by the license they declare.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL": "licensed under the GNU General Public License, version",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "reserved": "All rights reserved",
}
COVERAGE = 0.8
WORD = re.compile(r"\w+")


def rising(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence, by patience sorting."""
    tops, places, before = [], [], []
    for place, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(places[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        places[pile : pile + 1] = [place]
    found, place = [], places[-1] if places else -1
    while place >= 0:
        found.append(place)
        place = before[place]
    return found[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal words in both lists, rising in both."""
    pairs, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        once, there = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {word: k for k, word in enumerate(b[b0:b1], b0)}
        anchors = [(k, place[word]) for k, word in enumerate(a[a0:a1], a0) if once[word] == 1 == there[word]]
        anchors = [anchors[k] for k in rising([at for _, at in anchors])]
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            waiting += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:]) if p + 1 < q and r + 1 < s]
    return sorted(pairs)


class Notices:
    """Notices as words, each with its rarest words, by which it is looked for.

    These are one more than `least` allows to be missing, so each copy holds one of them.
    """

    def __init__(self, notices: dict[str, str], least: float):
        self.least = least
        split = {name: WORD.findall(text.lower()) for name, text in notices.items()}
        common = Counter(word for words in split.values() for word in set(words))
        self.notices = []
        for name, words in split.items():
            seeds = 1 + sum(len(words) - k >= least * len(words) for k in range(1, len(words)))
            if words:
                self.notices.append((name, words, sorted(set(words), key=lambda w: (common[w], -len(w), w))[:seeds]))

    def find(self, text: str | None) -> Iterator[tuple[str, int, int, float]]:
        """(license, start, end, coverage) of each notice in the text."""
        lower = (text or "").lower()
        if len(lower) != len(text or ""):  # a few characters change their length
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        for name, words, rare in self.notices:
            reach = 12 * len(words) + 40
            end = 0
            there = [word for word in rare if word in lower]
            for m in re.finditer(rf"\b(?:{'|'.join(there)})\b", lower) if there else ():
                if m.start() < end:
                    continue
                around = list(WORD.finditer(lower, max(end, m.start() - reach), m.end() + reach))
                near = [w[0] for w in around]
                at = next(k for k, w in enumerate(around) if w.end() >= m.end())
                pairs = max((self._copy(words, rare, near, at, place) for place, word in enumerate(words) if word == m[0]), key=len)
                if len(pairs) < self.least * len(words):  # a rare word may also stand between the notice's words
                    pairs = _close(align(words, near), len(words))
                if len(pairs) >= self.least * len(words):
                    end = around[pairs[-1][1]].end()
                    yield name, around[pairs[0][1]].start(), end, len(pairs) / len(words)

    @staticmethod
    def _copy(words: list[str], rare: list[str], near: list[str], at: int, place: int) -> list[tuple[int, int]]:
        """Aligns the copy in which near[at] is words[place]; it ends where a rare word comes once too often."""

        def length(wanted: list[str], found: list[str]) -> int:
            left = Counter(wanted)
            for k, word in enumerate(found):
                if word in rare:
                    left[word] -= 1
                    if left[word] < 0:
                        return k
            return len(found)

        first = at - length(words[:place], near[:at][::-1])
        last = at + 1 + length(words[place + 1 :], near[at + 1 :])
        before = [(p, q + first) for p, q in align(words[:place], near[first:at])]
        behind = [(p + place + 1, q + at + 1) for p, q in align(words[place + 1 :], near[at + 1 : last])]
        return _close([*before, (place, at), *behind], len(words))


def _close(pairs: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """The pairs without words that stray far from the others."""
    if not pairs:
        return pairs
    p0, q0 = pairs[len(pairs) // 2]
    return [(p, q) for p, q in pairs if abs((q - q0) - (p - p0)) <= size // 2 + 1]


def license_notices(documents: DataFrame, notices: dict[str, str] = NOTICES, least: float = COVERAGE) -> DataFrame:
    """The notices in `documents` (doc_id, text): doc_id, license, start and end in characters, coverage.

    coverage is the share of the notice's words found in order, at least `least`. Case, punctuation
    and line breaks make no difference. A null or empty text has none. Other columns are ignored.
    """
    known = documents.sparkSession.sparkContext.broadcast(Notices(notices, least))
    return flat_map_rows(
        documents.select(F.col("doc_id").cast("long"), "text"),
        lambda doc, text: ((doc, *found) for found in known.value.find(text)),
        "doc_id long, license string, start int, end int, coverage double",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of all documents."""
    return license_notices(read_table(spark, root, "documents"))
