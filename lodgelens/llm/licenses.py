"""License notices in texts, found by patience alignment with templates.

A template is aligned with a stretch of text by anchors: words that occur once
in both.  The longest run of anchors in the same order fixes the alignment, and
the gaps between them are aligned in the same way.  The share of a template's
words that is aligned is its coverage.

Stretches to align are found through rare words.  At a required coverage, only
so many template words can be missing, so at least one of the rarest few must
be there; each place where one stands gives a stretch around it.

Licenses of one family differ in a word or two.  Phrases in braces decide: the
stretch must hold each of them with no other word in between.  Only "version"
and a few small words may come or go there, and "v3", "3" and "3.0" are the same.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.license_texts import LICENSE_TEXTS

LEAST_COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+(?:[.][0-9]+)*")

VERSION_NUMBER = re.compile(r"^v(?=[0-9])|(?:[.]0)+$")
LOOSE_WORDS = {"version", "v", "either", "the"}
PHRASE = re.compile(r"\{(.*?)\}", re.DOTALL)

GNU_LICENSES = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def family_notices() -> dict[str, tuple[str, ...]]:
    """Short notices of the licenses that come in variants and versions."""
    notices = {}
    for short, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            notices[f"{short}-{version}"] = (
                f"This work is licensed {{under the GNU {name}, version {version}}}",
                f"Licensed {{under the GNU {name}, version {version}}}",
                f"Licensed under the {{{short} {version}}}",
                f"Licensed under the {{{short}v{version.removesuffix('.0')}}}")
    for short, name in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            # Before version 4.0, the variant was called NoDerivs.
            names = {name, name.replace("NoDerivatives", "NoDerivs")}
            notices[f"CC-{short}-{version}"] = (
                f"Licensed under {{CC {short} {version}}}",
                *(f"This work is licensed under a {{Creative Commons {n} {version}}} International License"
                  for n in sorted(names)))
    for name, title in (("Apache", "Apache License"), ("MPL", "Mozilla Public License")):
        for version in ("1.0", "1.1", "2.0"):
            notices[f"{name}-{version}"] = (f"Licensed under the {{{title}, Version {version}}}",)
    for clauses in "234":
        notices[f"BSD-{clauses}-Clause"] = (
            f"Licensed under the {{BSD {clauses}-Clause}} License", f"Licensed under the {{{clauses}-Clause BSD}} License")
    return notices


# Short notices and license texts by SPDX-like name; a name can have several wordings.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    **family_notices(),
    **LICENSE_TEXTS,
    "MIT": "Released under the {MIT License}",
    "ISC": "Released under the {ISC License}",
    "Unlicense": "Released under the {Unlicense}",
    "CC0-1.0": ("Licensed under {CC0 1.0}", "Released under {Creative Commons Zero}"),
    "all-rights-reserved": "All rights reserved",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."),
}


def plain_word(word: str) -> str:
    """A word as it is compared: small letters, and one spelling of a version."""
    return VERSION_NUMBER.sub("", word.lower()) if word[-1].isdigit() else word.lower()


def words_of(text: str) -> list[str]:
    return [plain_word(w) for w in WORD.findall(text)]


def phrase_in(words: list[str]) -> str:
    """Words without those that may come or go, each between blanks."""
    return f" {' '.join(w for w in words if w not in LOOSE_WORDS)} "


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places of equal words in ``a`` and ``b``, in order in both."""
    found, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1 and in_a[w] == 1}
        anchors = [(i, place[a[i]]) for i in range(a0, a1) if a[i] in place]
        # Longest increasing subsequence: the last of each pile, with the pile before it.
        tops, piles, before = [], [], []
        for n, (_, j) in enumerate(anchors):
            pile = bisect_left(tops, j)
            tops[pile:pile + 1], piles[pile:pile + 1] = [j], [n]
            before.append(piles[pile - 1] if pile else None)
        n, chain = piles[-1] if piles else None, []
        while n is not None:
            chain.append(anchors[n])
            n = before[n]
        if chain:
            chain.reverse()
            found += chain
            edges = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
            waiting += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)
                        if i + 1 < k and j + 1 < m]
    return sorted(found)


class Scanner:
    """Finds templates in texts."""

    def __init__(self, templates: dict[str, str | tuple[str, ...]], coverage: float) -> None:
        self.coverage = coverage
        self.templates = []
        for name, wordings in templates.items():
            for text in [wordings] if isinstance(wordings, str) else wordings:
                phrases = [phrase_in(words_of(p)) for p in PHRASE.findall(text)]
                template = words_of(text)
                self.templates.append((name, template, Counter(template), phrases, set(" ".join(phrases).split())))

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Name, coverage, and first and last character of each notice."""
        matches = list(WORD.finditer(text))
        words = [plain_word(m.group()) for m in matches]
        present, places, spans = set(words), None, []
        for name, template, distinct, phrases, deciding in self.templates:
            if not deciding <= present:
                continue
            missing = int(len(template) * (1 - self.coverage) + 1e-9)
            if sum(n for w, n in distinct.items() if w not in present) > missing:
                continue
            if places is None:
                places = {}
                for i, w in enumerate(words):
                    places.setdefault(w, []).append(i)
            rare, lost = [], 0
            for w in sorted(distinct, key=lambda w: len(places.get(w, ()))):
                rare.append(w)
                lost += distinct[w]
                if lost > missing:
                    break
            room = missing + 2
            for start, stop in sorted((i - j - room, i - j + len(template) + room) for w in rare
                                      for j, t in enumerate(template) if t == w for i in places.get(w, ())):
                found = align(words[max(0, start):stop], template)
                share = len(found) / len(template)
                if share < self.coverage:
                    continue
                first, last = (max(0, start) + found[k][0] for k in (0, -1))
                held = phrase_in(words[first:last + 1]) if phrases else ""
                if all(p in held for p in phrases):
                    spans.append((-len(found), -share, last - first, first, last, name))
        # Of notices that overlap, the one with most aligned words counts.
        ends: list[int] = []
        taken: list[tuple[int, int, str, float]] = []
        for _, share, _, a, b, name in sorted(set(spans)):
            i = bisect_left(ends, a)
            if i == len(ends) or taken[i][0] > b:
                ends.insert(i, b)
                taken.insert(i, (a, b, name, -share))
        return [(name, share, matches[a].start(), matches[b].end()) for a, b, name, share in taken]


def scan_licenses(docs: DataFrame, text: str = "text",
                  templates: dict[str, str | tuple[str, ...]] | None = None,
                  coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Add ``licenses`` to ``docs``: name, coverage, and start and end character
    of every notice whose words are covered to at least ``coverage`` and whose
    deciding phrases are there.

    Null and empty texts hold none.  A repeated notice is reported each time.
    An empty table gives no rows.
    """
    scanner = Scanner(TEMPLATES if templates is None else templates, coverage)
    names = ("license", "coverage", "start", "end")

    @F.pandas_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(names, x, strict=True)) for x in scanner.scan(t or "")] for t in texts], dtype=object)

    return docs.withColumn("licenses", scan(F.col(text)))
