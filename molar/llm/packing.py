"""Packing of tokenised documents into sequences by vector best fit.

Every sequence has a capacity of tokens, of documents and of attention cost (the sum of squared piece lengths).
Pieces go, longest first, into the open sequence that takes them under every capacity and scores
best: the smallest weighted norm of what would stay free, or the largest weighted product of demand and free
room.  Pieces are dealt into groups of bounded size that are packed side by side; each group wastes
less than a sequence or two, so the total stays near the fewest possible.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.llm.common import blocks, keep, map_text

#: Pieces packed together in one task.
GROUP = 8192
#: Bytes of words and their token ids that a worker process remembers, and about what each takes besides its letters.
CACHE, EACH = 128 << 20, 300
#: Characters of text whose words are looked up together.
BLOCK = 1 << 22


class WordTokens:
    """Token ids (little-endian, 4 bytes each) of texts, remembering those of every word met.

    The tokenizer drops white space and never joins what a space or line break parts, so a text's ids are those
    of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer, self.known, self.held = Tokenizer.from_file(path), {"": b""}, 0

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of every text.  Each word is looked up once, however often the texts have it."""
        parts = pc.split_pattern(pa.array([text.replace("\n", " ") for text in texts], pa.string()), " ")
        words = parts.flatten().dictionary_encode()
        ids = pa.array(self._ids(words.dictionary.to_pylist()), pa.binary()).take(words.indices)
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, dtype="<i4")[ids.offset:][parts.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[low:high]) for low, high in zip(ends, ends[1:])]

    def _ids(self, words: list[str]) -> list[bytes]:
        fresh = set(words).difference(self.known)
        if fresh:
            if self.held > CACHE:
                self.known, self.held = {"": b""}, 0
                fresh = set(words) - {""}
            self.held += EACH * len(fresh) + sum(map(len, fresh))
            # A final stop or comma is a token of its own, so "word" serves "word." and "word," too.
            bare = {w[:-1] if w[-1] in ".," and w[-2:-1].isalpha() else w for w in fresh if w}
            bare = list((bare | {".", ","}).difference(self.known))
            found = self.tokenizer.encode_batch_fast(bare, add_special_tokens=False)
            self.known.update(zip(bare, (np.array(x.ids, dtype="<u4").tobytes() for x in found)))
            self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in fresh.difference(self.known))
        return [*map(self.known.__getitem__, words)]


@cache
def word_tokens(path: str) -> WordTokens:
    """The worker process's tokenizer, which keeps its words from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int = 1) -> DataFrame:
    """Every document's ids and then ``end``, cut into pieces of at most ``capacity`` tokens.

    ``doc_id, piece, start, length, ids``; ``ids`` holds 4 bytes a token, little-endian.  A null or empty text is the
    end token alone.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    last = np.array([end], dtype="<u4").tobytes()

    def each(rows):
        tokens = word_tokens(tokenizer)
        for block in blocks(rows, BLOCK):
            for (doc_id, _), ids in zip(block, tokens.encode_all([text or "" for _, text in block])):
                ids += last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    yield doc_id, piece, at // 4, len(part) // 4, part

    return map_text(docs.select("doc_id", "text"), each,
                    f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(demands: np.ndarray, capacities: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """Bin of each item.  Rows of ``demands`` are items, columns the dimensions that ``capacities`` bound.

    ``rule`` is ``norm`` (least weighted squared room left) or ``product`` (largest weighted product of
    demand and room).  Both work on shares of the capacities.  Ties go to the oldest bin.
    """
    shares = demands / capacities
    order = np.lexsort((np.arange(len(demands)), -(shares * weights).sum(1)))
    room = np.empty((len(demands), len(capacities)))
    names, bins = np.empty(len(demands), dtype=np.int64), np.empty(len(demands), dtype=np.int64)
    least, used, opened = shares.min(0, initial=1.0) - 1e-12, 0, 0
    for turn, item in enumerate(order):
        need = shares[item]
        fits = np.flatnonzero((room[:used] >= need - 1e-12).all(1))
        if len(fits):
            left = room[fits] - need
            score = (left * left) @ weights if rule == "norm" else -(room[fits] * need) @ weights
            chosen = fits[np.argmin(score)]
        else:
            chosen, names[used], room[used] = used, opened, 1.0
            used, opened = used + 1, opened + 1
        room[chosen] -= need
        bins[item] = names[chosen]
        if turn % 256 == 255:  # bins without room for the smallest demand are closed
            alive = np.flatnonzero((room[:used] >= least).all(1))
            room[:len(alive)], names[:len(alive)], used = room[alive], names[alive], len(alive)
    return bins


def pack(found: DataFrame, tokens: int = 4096, documents: int | None = None, attention: int | None = None,
         weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm") -> DataFrame:
    """``found`` (with ``doc_id, piece, length``) and each piece's ``sequence_id`` and ``offset`` there.

    All other columns stay, so a sequence is the ``ids`` of its pieces by offset; its pieces leave one task together.
    ``documents`` bounds the pieces and ``attention`` the sum of squared lengths in one sequence; by default
    neither is tighter than ``tokens`` makes it.  A single piece must fit an empty sequence.
    """
    capacities = np.array([tokens, documents or tokens, attention or tokens * tokens], dtype=float)
    found = keep(found.drop("sequence_id", "offset"), "pieces")
    groups = found.count() // GROUP + 1

    def group(table: pa.Table) -> pa.Table:
        length = table["length"].to_numpy().astype(float)
        bins = best_fit(np.stack([length, np.ones(len(length)), length * length], 1), capacities, np.array(weights), rule)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(length[order].astype(np.int64))
        starts = ends - length[order].astype(np.int64)
        first = np.searchsorted(bins[order], bins[order])
        offset = np.empty(len(bins), dtype=np.int64)
        offset[order] = starts - starts[first]
        name = table["__group"].to_numpy().astype(np.int64) << 32 | bins
        return table.drop(["__group"]).append_column("sequence_id", pa.array(name)).append_column("offset", pa.array(offset))

    dealt = found.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = found.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("__group").applyInArrow(group, schema)
