"""Licence notices and whole licence texts in documents, by patience alignment with known wordings.

Words that occur once in a wording and once in a stretch of text anchor the alignment.  The longest run of anchors that
keeps its order in both stands, and the gaps between anchors are aligned the same way.  The share of the
wording's words that find their place is its coverage.

Licences and their versions often differ in a word or two.  Every wording therefore has phrases that must stand in the
text unbroken; the first one also tells where in a text to align.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from molar.llm.common import map_text
from molar.llm.words import ALNUM, words

#: Notices by which authors apply a licence; phrases in brackets must stand unbroken.
NOTICES = [
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("BSD", "[Redistribution and use in source and binary forms], with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("CC-BY-3.0", "licensed under a Creative Commons [Attribution 3.0] Unported License"),
    ("CC-BY-4.0", "licensed under a Creative Commons [Attribution 4.0] International License"),
    ("CC-BY-4.0", "Licensed under [CC BY 4.0]"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons [Attribution-NonCommercial 4.0] International License"),
    ("CC-BY-NC-4.0", "Licensed under [CC BY-NC 4.0]"),
    ("CC-BY-NC-ND-4.0", "licensed under a Creative Commons [Attribution-NonCommercial-NoDerivatives 4.0] International License"),
    ("CC-BY-NC-ND-4.0", "Licensed under [CC BY-NC-ND 4.0]"),
    ("CC-BY-NC-SA-4.0", "licensed under a Creative Commons [Attribution-NonCommercial-ShareAlike 4.0] International License"),
    ("CC-BY-NC-SA-4.0", "Licensed under [CC BY-NC-SA 4.0]"),
    ("CC-BY-ND-4.0", "licensed under a Creative Commons [Attribution-NoDerivatives 4.0] International License"),
    ("CC-BY-ND-4.0", "Licensed under [CC BY-ND 4.0]"),
    ("CC-BY-SA-3.0", "licensed under a Creative Commons [Attribution-ShareAlike 3.0] Unported License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons [Attribution-ShareAlike 4.0] International License"),
    ("CC-BY-SA-4.0", "Licensed under [CC BY-SA 4.0]"),
    ("GPL-2.0", "licensed under the [GNU General Public License, version 2]"),
    ("GPL-2.0", "under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
                "either [version 2] of the License, or (at your option) any later version"),
    ("GPL-3.0", "licensed under the [GNU General Public License, version 3]"),
    ("GPL-3.0", "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
                "either [version 3] of the License, or (at your option) any later version"),
    ("AGPL-3.0", "licensed under the [GNU Affero General Public License, version 3]"),
    ("AGPL-3.0", "under the terms of the [GNU Affero General Public License] as published by the Free Software Foundation, "
                 "either [version 3] of the License, or (at your option) any later version"),
    ("LGPL-2.1", "licensed under the [GNU Lesser General Public License, version 2.1]"),
    ("LGPL-2.1", "under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation; "
                 "either [version 2.1] of the License, or (at your option) any later version"),
    ("LGPL-3.0", "licensed under the [GNU Lesser General Public License, version 3]"),
    ("LGPL-3.0", "under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation, "
                 "either [version 3] of the License, or (at your option) any later version"),
    ("MIT", "under the [MIT License]"),
    ("MIT", "Permission is hereby granted, [free of charge, to any person obtaining a copy] of this software and "
            "associated documentation files"),
    ("MPL-2.0", "subject to the terms of the [Mozilla Public License, v. 2.0]"),
]

#: Whole texts, in the folder ``licence_texts``, and the phrases of each that must stand unbroken.
WHOLE = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms", "endorse or promote products derived from this software"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3"],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3"],
    "ISC": ["for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3"],
    "MIT": ["free of charge, to any person obtaining a copy"],
    "MPL-1.1": ["MOZILLA PUBLIC LICENSE Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "Zlib": ["without any express or implied warranty"],
}


class Wording(NamedTuple):
    """A licence's name, its words' hashes, and the first and last place (exclusive) of each unbroken phrase."""

    licence: str
    words: np.ndarray
    phrases: list[tuple[int, int]]


def wording(licence: str, text: str, phrases: list[str] | None = None) -> Wording:
    """A wording with the given phrases, or with those that the text has in brackets."""
    hashes, spans = _hashes(text), []
    for phrase in map(_hashes, phrases or re.findall(r"\[(.*?)\]", text)):
        first = int(_places(hashes, phrase)[0])
        spans.append((first, first + len(phrase)))
    return Wording(licence, hashes, spans)


def known_wordings() -> list[Wording]:
    """All notices and whole texts that this module knows."""
    folder = Path(__file__).with_name("licence_texts")
    return [*(wording(*notice) for notice in NOTICES),
            *(wording(name, (folder / f"{name}.txt").read_text("utf-8"), phrases) for name, phrases in WHOLE.items())]


def _hashes(text: str) -> np.ndarray:
    return words(text.encode(), ALNUM).hashes


def _places(text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase stands in the text."""
    at = np.flatnonzero(text[:max(0, len(text) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        if not len(at):
            break
        at = at[text[at + i] == phrase[i]]
    return at


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matching places of two word sequences, increasing in both."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        low, high, left, right = todo.pop()
        while low < high and left < right and a[low] == b[left]:
            out.append((low, left))
            low, left = low + 1, left + 1
        while low < high and left < right and a[high - 1] == b[right - 1]:
            high, right = high - 1, right - 1
            out.append((high, right))
        chain = _longest(_unique_pairs(a[low:high], b[left:right]))
        if not chain:
            continue
        at = low, left
        for i, j in [*((low + i, left + j) for i, j in chain), (high, right)]:
            todo.append((at[0], i, at[1], j))
            at = i + 1, j + 1
        out.extend((low + i, left + j) for i, j in chain)
    return sorted(out)


def _unique_pairs(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of the words that occur exactly once in each, by place in ``a``."""
    once_a, once_b = Counter(a), Counter(b)
    places = {w: j for j, w in enumerate(b) if once_b[w] == 1}
    return [(i, places[w]) for i, w in enumerate(a) if once_a[w] == 1 and w in places]


def _longest(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest part of the pairs whose second places increase."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before[i] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [place], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def _aligned(known: Wording, text: np.ndarray, place: int) -> dict[int, int]:
    """Places of the wording's words around its first phrase, which stands in the text at ``place``.

    The text may have half as many words again as the wording on either side of the phrase.
    """
    first, last = known.phrases[0]
    end = place + last - first
    low, high = max(0, place - first * 3 // 2 - 2), end + (len(known.words) - last) * 3 // 2 + 2
    left = align(known.words[:first].tolist(), text[low:place].tolist())
    right = align(known.words[last:].tolist(), text[end:high].tolist())
    return ({i: low + j for i, j in left} | {i: place + i - first for i in range(first, last)}
            | {last + i: end + j for i, j in right})


def find_notices(text: str, known: list[Wording], least: float) -> list[tuple[str, float, int, int]]:
    """``licence, coverage, start, end`` of every wording that the text covers, in order; offsets are in UTF-8 bytes.

    Where wordings overlap, the one with most words in the text stands, then the one covered best.
    """
    found = words(text.encode(), ALNUM)
    hits = []
    for each in known:
        done = 0
        for place in _places(found.hashes, each.words[slice(*each.phrases[0])]).tolist():
            if place < done:
                continue
            at = _aligned(each, found.hashes, place)
            whole = all(at.get(i, -1) - i == at.get(a, -1) - a for a, b in each.phrases for i in range(a, b)
                        ) and all(a in at for a, _ in each.phrases)
            if whole and len(at) >= least * len(each.words):
                done = max(at.values()) + 1
                hits.append((len(at), len(at) / len(each.words), min(at.values()), done, each.licence))
    kept = []
    for _, coverage, start, end, licence in sorted(hits, key=lambda hit: (-hit[0], -hit[1], hit[2], hit[4])):
        if all(end <= low or high <= start for _, _, low, high in kept):
            kept.append((licence, coverage, start, end))
    return [(licence, coverage, int(found.starts[start]), int(found.ends[end - 1]))
            for licence, coverage, start, end in sorted(kept, key=lambda hit: hit[2])]


def scan(docs: DataFrame, known: list[Wording] | None = None, least: float = 0.8) -> DataFrame:
    """Every licence notice in every document: ``doc_id, licence, coverage, start_byte, end_byte``.

    A notice counts if the share ``least`` or more of its words stand in the text in order, its telling phrases unbroken.  A
    document without one, also a null or empty text, has one row with null ``licence`` and offsets and ``coverage`` 0.
    Repeated rows stay.
    """
    known = known_wordings() if known is None else known

    def each(rows):
        for doc_id, text in rows:
            for notice in find_notices(text or "", known, least) or [(None, 0.0, None, None)]:
                yield doc_id, *notice

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_text(docs.select("doc_id", "text"), each,
                    f"doc_id {kind}, licence string, coverage double, start_byte long, end_byte long")
