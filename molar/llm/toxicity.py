"""Toxicity scores by weak supervision.

Many voters look at a text: a lexicon of insults, word stems that marked toxic texts use and others do not, and
patterns such as shouting.  A generative label model estimates from their votes alone how often each is right,
counting voters that err together as one.  Its posterior labels, not the given ones, train the linear classifier
that scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.llm.common import map_text

#: English insults that vote for toxic wherever they occur.
INSULTS = set("idiot idiots moron morons stupid dumb loser losers scum trash garbage pathetic worthless disgusting clown "
              "clowns imbecile jerk creep vermin".split())
#: Bound on labelled texts used for fitting, half of them toxic where there are so many.
SAMPLE = 6000
#: Lengths of stems; the share of toxic texts that a stem must newly mark, how much likelier than
#: others they must use it, and the number of stems sought for each of them.
STEMS, SUPPORT, PURITY, COVER = range(3, 13), 0.005, 300, 3
_WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    stems: dict[str, int]
    weights: np.ndarray
    bias: float


class Reader:
    """Features of texts: the known stems among their words, remembered for each word met."""

    def __init__(self, stems: dict[str, int], remember: int = 500_000):
        self.stems, self.known, self.remember = stems, {}, remember

    def features(self, text: str) -> set[int]:
        words = set(text.split())
        fresh = words.difference(self.known)
        if len(fresh) + len(self.known) > self.remember:
            self.known, fresh = {}, words
        for word in fresh:
            self.known[word] = tuple({self.stems[s] for s in stems(word) if s in self.stems})
        return set().union(*filter(None, map(self.known.__getitem__, words)))


def stems(text: str) -> set[str]:
    """Beginnings of the text's longer words in lower case, and whole words marked by a final space."""
    out = set()
    for word in set(_WORD.findall(text.lower())):
        out.update(word[:n] for n in STEMS if n < len(word))
        out.add(word + " ")
    return out


def _telling(found: list[tuple[str, ...]], toxic: np.ndarray) -> list[str]:
    """Stems that toxic texts use and others hardly do: a few for each toxic text, the most widespread first."""
    bad, good = Counter(), Counter()
    least = max(3, int(SUPPORT * toxic.sum()))
    for some, label in zip(found, toxic):
        if label:
            bad.update(some)
    bad = {s: n for s, n in bad.items() if n >= least}
    for some, label in zip(found, toxic):
        if not label:
            good.update(s for s in some if s in bad)
    share = toxic.mean() / max(1 - toxic.mean(), 1e-9)
    names = sorted((s for s, n in bad.items() if good[s] * share * PURITY <= n), key=lambda s: (-len(s), s))
    index = {name: i for i, name in enumerate(names)}
    held = np.zeros((int(toxic.sum()), len(names)), dtype=np.float32)
    for row, some in enumerate(s for s, label in zip(found, toxic) if label):
        held[row, [index[s] for s in some if s in index]] = 1
    chosen, need = [], np.full(len(held), COVER, dtype=np.float32)
    while len(names):
        gain = (need > 0) @ held
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(names[best])
        texts = held[:, best].copy()
        need -= texts
        held[:, texts @ held >= 0.9 * held.sum(0)] = 0  # stems that add nothing, such as longer ones
    return chosen


def label_model(votes: np.ndarray, accuracy: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Probability that each text is toxic, from ``votes`` (texts by voters, 1 where a voter says toxic, else 0).

    A voter that stays silent abstains.  Expectation maximisation starts at the guessed ``accuracy`` of each voter's
    votes and re-estimates it from the texts' posterior.  Correlated voters
    that speak up for the same text share the weight of one, so a group that errs together does not outvote the rest.
    """
    if not votes.any():
        return np.full(len(votes), prior / 2)
    centred = votes - votes.mean(0)
    norm = np.sqrt((centred ** 2).sum(0)) + 1e-9
    correlation = np.clip((centred.T @ centred) / np.outer(norm, norm), 0, 1)
    share = votes / np.maximum(1, votes @ (correlation * (correlation > 0.3)))
    guess = accuracy
    for _ in range(rounds):
        odds = share @ (np.log(accuracy / (1 - accuracy)) - np.log(prior / (1 - prior)))
        posterior = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
        posterior[~votes.any(1)] = prior / 20
        accuracy = np.clip((votes.T @ posterior + 5 * guess) / (votes.sum(0) + 5), 0.02, 0.995)
    return posterior


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """A classifier from labelled texts.  The labels choose the stem voters; the label model does the rest."""
    toxic = np.asarray(toxic, dtype=bool)
    spread = Counter(s for text, label in zip(texts, toxic) if label for s in stems(text))
    useful = {s: s for s, n in spread.items() if n >= 3} | {w + " ": w + " " for w in INSULTS}
    del spread
    found = [tuple(useful[s] for s in stems(text) if s in useful) for text in texts]  # texts share the strings
    names = _telling(found, toxic) if toxic.any() else []
    names += sorted({w + " " for w in INSULTS}.difference(names))
    index = {name: i for i, name in enumerate(names)}
    features = np.zeros((len(texts), len(names)), dtype=np.float32)
    for row, some in enumerate(found):
        features[row, [index[s] for s in some if s in index]] = 1
    shouting = np.array([sum(map(str.isupper, t)) > 0.6 * len(t) > 0 and t.count("!") > 2 for t in texts])
    repeats = [(features[:, -len(INSULTS):].sum(1) > 1), shouting & features.any(1)]
    votes = np.column_stack([features, *repeats]).astype(np.float64)
    prior = float(np.clip(toxic.mean() if len(texts) else 0.1, 0.01, 0.5))
    guess = (votes[toxic].sum(0) + 4 * 0.8) / (votes.sum(0) + 4)
    target = label_model(votes, guess, prior)
    weights, bias = _regress(features, target)
    return Model(index, weights, bias)


def _regress(x: np.ndarray, y: np.ndarray, rounds: int = 3000, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps; weights stay non-negative."""
    weights, bias = np.zeros(x.shape[1], dtype=np.float32), -2.0
    ahead, ahead_bias = weights, bias
    rate = 4 / max(1.0, float((x.sum(1) + 1).mean()) * 2)
    for i in range(rounds if len(x) else 0):
        error = 1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - y
        new = np.maximum(0, ahead - rate * (x.T @ error / len(x) + decay * ahead)).astype(np.float32)
        new_bias = ahead_bias - rate * float(error.mean())
        ahead, ahead_bias = new + i / (i + 3) * (new - weights), new_bias + i / (i + 3) * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def learn(labelled: DataFrame) -> Model:
    """Fit on at most ``SAMPLE`` rows of ``labelled (text, toxic)``; rows without text or label do not count."""
    rows = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int"))
    texts, marks = [], []
    for label in (1, 0):
        for text, _ in rows.where(F.col("toxic") == label).orderBy(F.xxhash64("text"), "text").limit(SAMPLE // 2).collect():
            texts.append(text)
            marks.append(label)
    return fit(texts, np.array(marks))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(rows):
        model = shared.value
        reader = Reader(model.stems)
        for doc_id, text in rows:
            odds = model.bias + float(model.weights[list(reader.features(text or ""))].sum())
            yield doc_id, 1 / (1 + np.exp(-odds))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_text(docs.select("doc_id", "text"), each, f"doc_id {kind}, score double")
