"""Language of documents by cross-parsing against labelled text.

For each language a suffix automaton holds some labelled text.  A document is read from its start as the
longest phrase that occurs in that text, then the longest from there on, and so forth.  Text in the same
language falls into few long phrases; the language that needs the fewest bits of phrases per character wins.
Automata are transition tables, so that thousands of stretches of text are parsed side by side.
"""

from __future__ import annotations

from collections import Counter
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.llm.common import map_text

#: Labelled text for each language: code points from each document at most, and code points in all.
SAMPLE_EACH, SAMPLE_ALL = 600, 30_000
#: Code points parsed in one stretch; a phrase ends where a stretch ends.
STRETCH = 512
#: Codes for letters, and those of them that rare letters share where a corpus has more letters than codes.
CODES, SHARED = 250, 50
_NEW = np.int32(1 << 30)


class Model(NamedTuple):
    """Languages, code of each letter, the automata's joint table of next states (plus ``_NEW`` at a phrase's end), their
    first states, and the bits of a phrase."""

    languages: list[str]
    letters: dict[str, int]
    table: np.ndarray
    roots: np.ndarray
    bits: float


@cache
def _codes(letters: tuple) -> np.ndarray:
    """Symbol of every code point below 65536: 0 for what is no letter, 1 for letters never seen in training."""
    known = dict(letters)
    return np.array([known.get(c.lower()[:1], 1) if c.isalpha() else 0 for c in map(chr, range(1 << 16))], dtype=np.uint8)


def symbols(text: str, letters: dict[str, int]) -> np.ndarray:
    """The text as letter codes in lower case, each run of other characters as one 0."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    out = _codes(tuple(letters.items()))[np.minimum(points, 65535)]
    wide = points > 65535
    if wide.any():
        out[wide] = [chr(p).isalpha() for p in points[wide]]
    return out[(out > 0) | np.append(True, out[:-1] > 0)[:len(out)]]


def _automaton(text: np.ndarray, width: int) -> np.ndarray:
    """Next state by state and symbol of the suffix automaton of ``text``; -1 where no longer match exists."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        target = following[at][symbol]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        copy = len(following)
        following.append(dict(following[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while at >= 0 and following[at].get(symbol) == target:
            following[at][symbol] = copy
            at = link[at]
    out = np.full((len(following), width), -1, dtype=np.int32)
    for state, row in enumerate(following):
        out[state, list(row)] = list(row.values())
    return out


def fit(texts: dict[str, list[str]]) -> Model:
    """A model from some labelled texts of each language."""
    languages = sorted(texts)
    seen = Counter(c for some in texts.values() for t in some for c in t.lower() if c.isalpha() and ord(c) < 65536)
    letters = sorted(seen, key=lambda c: (-seen[c], c))
    # Of large scripts only the frequent letters have a code of their own; the others share the rest of the codes.
    own = len(letters) if len(letters) <= CODES else CODES - SHARED
    codes = {c: 2 + (i if i < own else own + ord(c) % SHARED) for i, c in enumerate(letters)}
    width, tables, base, longest = max(codes.values(), default=1) + 1, [], 0, 2
    for language in languages:
        text = symbols("\n".join(texts[language]), codes)[:SAMPLE_ALL]
        table = _automaton(text[text != 1], width)
        restart = np.where(table[0] >= 0, table[0], 0) * width + base
        # Where no longer match exists, the symbol opens a new phrase from the first state.
        table = np.where(table >= 0, table * width + base, restart + _NEW).astype(np.int32)
        tables.append(table.ravel())
        longest = max(longest, len(text))
        base += table.size
    roots = np.cumsum([0, *map(len, tables)])[:-1]
    # One price for all: a language with little text would otherwise win by cheap phrases of a letter or two.
    return Model(languages, codes, np.concatenate(tables) if tables else np.empty(0, np.int32), roots, float(np.log2(longest)))


def parse(stretches: list[np.ndarray], model: Model) -> np.ndarray:
    """Phrases of each stretch in each language: an array of stretches by languages."""
    order = sorted(range(len(stretches)), key=lambda i: -len(stretches[i]))
    sizes = np.array([len(stretches[i]) for i in order])
    grid = np.zeros((sizes.max(initial=0), len(order)), dtype=np.int32)
    for column, i in enumerate(order):
        grid[:sizes[column], column] = stretches[i]
    state = np.repeat(model.roots[:, None], len(order), 1).astype(np.int32)
    phrases = np.ones((len(model.languages), len(order)), dtype=np.int32)
    for step, row in enumerate(grid):
        live = np.searchsorted(-sizes, -step)
        found = model.table.take(state[:, :live] + row[:live])
        phrases[:, :live] += found >> 30
        state[:, :live] = found & (_NEW - 1)
    out = np.empty((len(order), len(model.languages)))
    out[order] = phrases.T
    return out


def identify(texts: list[str | None], model: Model) -> list[tuple[str | None, float]]:
    """Language and confidence (0 to 1) of each text; ``und`` and 0 for texts without letters.

    A model without languages gives None and 0 for texts with letters.
    """
    read = [symbols(text or "", model.letters) for text in texts]
    cuts = [range(0, len(text), STRETCH) if text.any() else range(0) for text in read]
    stretches = [text[at:at + STRETCH] for text, cut in zip(read, cuts) for at in cut]
    if not stretches or not model.languages:
        return [(None if len(cut) else "und", 0.0) for cut in cuts]
    ends = np.cumsum([len(cut) for cut in cuts])
    totals = np.vstack([np.zeros(len(model.languages)), np.cumsum(parse(stretches, model), 0)])
    out = []
    for end, cut in zip(ends.tolist(), cuts):
        cost = (totals[end] - totals[end - len(cut)]) * model.bits
        best = int(np.argmin(cost))
        weight = np.exp2(-np.minimum(cost - cost[best], 60) / 4)
        out.append((model.languages[best], float(1 / weight.sum())) if len(cut) else ("und", 0.0))
    return out


def learn(docs: DataFrame) -> Model:
    """Fit on a bounded sample of ``docs (text, lang)``: about ``SAMPLE_ALL`` code points of different texts for each
    language, or all it has, however short its texts are."""
    labelled = (docs.where("lang is not null").select("lang", F.substring("text", 1, SAMPLE_EACH).alias("text"))
                .where(F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("text")))
    # Copies share one draw, so they count once.
    sizes = (labelled.select("lang", "draw", F.length("text").alias("size")).distinct().groupBy("lang")
             .agg(F.sum("size").alias("size")))
    share = F.pmod("draw", F.lit(1 << 40)) / float(1 << 40)
    some = labelled.join(F.broadcast(sizes), "lang").where(share < 3 * SAMPLE_ALL / F.col("size"))
    texts: dict[str, list[str]] = {}
    for lang, text, _ in sorted(some.select("lang", "text", "draw").distinct().collect(), key=lambda row: (row.draw, row.text)):
        texts.setdefault(lang, []).append(text)
    return fit(texts)


def predict(docs: DataFrame, model: Model, together: int = 4 << 20) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text; repeated rows stay, null texts are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(rows):
        ids, texts, size = [], [], 0
        for doc_id, text in rows:
            ids.append(doc_id)
            texts.append(text)
            size += len(text or "")
            if size > together:
                yield from ((i, *found) for i, found in zip(ids, identify(texts, shared.value)))
                ids, texts, size = [], [], 0
        yield from ((i, *found) for i, found in zip(ids, identify(texts, shared.value)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_text(docs.select("doc_id", "text"), each, f"doc_id {kind}, lang_pred string, score double")
