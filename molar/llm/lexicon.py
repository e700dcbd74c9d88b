"""A minimal acyclic transducer from words to their token ids, kept in one file that tasks map into memory.

Words with equal endings and equal remaining ids share states, and each arc carries the ids that all words through it
still have in common, so the file stays small.  A worker process reads only the pages it touches, and all processes of
one machine share them.  Many words are looked up at once, one byte of each at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Label of the arc that ends a word; no UTF-8 text holds this byte.
END = 255


def compile_lexicon(entries: dict[bytes, Sequence[int]]) -> bytes:
    """The transducer's file: counts, then arcs (state and label, target, place and number of ids), then ids.

    State 0 ends every word.  The last state made is the start.
    """
    words = sorted(entries)
    states: dict[tuple, int] = {}

    def state(low: int, high: int, depth: int) -> tuple[int, tuple]:
        """State for the words ``low`` to ``high``, equal in ``depth`` bytes, and the first ids that they share."""
        found = []
        if low < high and len(words[low]) == depth:
            found.append((END, 0, tuple(entries[words[low]])))
            low += 1
        while low < high:
            label, first = words[low][depth], low
            while low < high and words[low][depth] == label:
                low += 1
            found.append((label, *state(first, low, depth + 1)))
        shared = found[0][2] if found else ()
        for _, _, ids in found[1:]:
            same = 0
            for a, b in zip(shared, ids):
                if a != b:
                    break
                same += 1
            shared = shared[:same]
        arcs = tuple((label, target, ids[len(shared):]) for label, target, ids in found)
        return states.setdefault(arcs, len(states) + 1), shared

    start, shared = state(0, len(words), 0)
    rows, pool = [], list(shared)
    places: dict[tuple, int] = {(): 0}
    for arcs, name in states.items():
        for label, target, ids in sorted(arcs):
            if ids not in places:
                places[ids] = len(pool)
                pool.extend(ids)
            rows.append((name << 8 | label, target, places[ids], len(ids)))
    table = np.array(rows, dtype="<i4").reshape(-1, 4).T
    head = np.array([len(rows), start, len(shared)], dtype="<i4")
    return head.tobytes() + table.tobytes() + np.array(pool, dtype="<i4").tobytes()


class Lexicon:
    """Lookup in a compiled lexicon file."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype="<i4", mode="r")
        count, self.start, self.shared = map(int, data[:3])
        self.keys, self.targets, self.places, self.sizes = data[3:3 + 4 * count].reshape(4, count)
        self.pool = data[3 + 4 * count:]

    def find(self, words: Sequence[bytes]) -> list[bytes | None]:
        """Each word's ids (4 bytes each, little-endian), or None for words that the lexicon does not hold."""
        if not words or not len(self.keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letters = np.frombuffer(b"".join(words) + bytes([END]), dtype=np.uint8)
        begins = np.cumsum(lengths) - lengths
        alive, state, depth = np.arange(len(words)), np.full(len(words), self.start, dtype=np.int64), 0
        known, steps = np.zeros(len(words), dtype=bool), []
        while len(alive):
            label = np.where(lengths[alive] == depth, END, letters[begins[alive] + depth])
            wanted = state << 8 | label
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            there = self.keys[arc] == wanted
            alive, arc = alive[there], arc[there]
            steps.append((alive, arc))
            state = self.targets[arc].astype(np.int64)
            known[alive[state == 0]] = True
            alive, state, depth = alive[state > 0], state[state > 0], depth + 1
        word, arc = (np.concatenate(part) for part in zip(*steps))
        keep = known[word] & (self.sizes[arc] > 0)
        order = np.argsort(word[keep], kind="stable")
        word, arc = word[keep][order], arc[keep][order]
        sizes = self.sizes[arc].astype(np.int64)
        ends = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.places[arc] - (ends - sizes), sizes) + np.arange(sizes.sum())].tobytes()
        cuts = 4 * np.cumsum(np.bincount(word, sizes, len(words)).astype(np.int64))
        first = self.pool[:self.shared].tobytes()
        return [first + ids[a:b] if have else None for a, b, have in zip([0, *cuts[:-1].tolist()], cuts.tolist(), known.tolist())]
