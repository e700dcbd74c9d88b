"""Byte-pair encoding and decoding of documents with a lexicon of the corpus's frequent words.

Words are counted over the whole corpus.  The most frequent ones are merged once and compiled into a transducer
(:mod:`molar.llm.lexicon`) whose file Spark sends to every executor; all other words are merged where they occur.  Both
ways give the ids that the tokenizer's file defines, so the lexicon only sets the speed.

The file must describe BPE over bytes with an end-of-word mark, as ``word_bpe_49k.json`` does: white space separates
words and is dropped.
"""

from __future__ import annotations

import heapq
import json
import re
import uuid
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.llm.common import blocks, keep, map_text, write_bytes
from molar.llm.lexicon import Lexicon, compile_lexicon
from molar.session import shared_dir

#: Most frequent words that the lexicon holds at most (about 20 bytes each in its file).
WORDS = 200_000
#: Characters of text that share one lookup in a task, and bytes of words that a task remembers.
BLOCK, KNOWN = 1 << 19, 1 << 27
#: Bytes of a word from which its pairs are kept in a queue.
SHORT = 100

# Latin letters whose lower case is again letters, and one closing mark: cut without asking the tokenizer's own rules.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?]?)")


class Merges:
    """The tokenizer's vocabulary, rules for cutting text into words and merges."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.rules = Tokenizer.from_file(path)
        model, mark = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: np.array([i], dtype="<i4").tobytes() for text, i in special.items()}
        self.parts = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        names = {i: text for text, i in (vocab | special).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        # Bytes stand in the vocabulary as printable characters: themselves where printable, else from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        chars = {b: chr(b) for b in shown}
        chars |= {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in chars)}
        self.to_byte = {ord(c): chr(b) for b, c in chars.items()}
        self.inner, self.last = ([vocab[chars[b] + end] for b in range(256)] for end in ("", mark))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [vocab[a + b] for a, b in pairs]

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the pair that the merges list first is joined until none is left, ties from the left."""
        ids = [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]]
        if len(ids) > SHORT:
            return self._merge_long(ids)
        rank, joined, none = self.ranks.get, self.joined, len(self.joined)
        found = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while found and (least := min(found)) < none:
            at = found.index(least)
            ids[at:at + 2] = [joined[least]]
            del found[at]
            if at:
                found[at - 1] = rank((ids[at - 1], ids[at]), none)
            if at < len(found):
                found[at] = rank((ids[at], ids[at + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of pairs, whose cost hardly grows faster than the word."""
        rank, none, end = self.ranks.get, len(self.joined), len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(rank(pair, none), at) for at, pair in enumerate(zip(ids, ids[1:]))]
        heapq.heapify(queue)
        while queue:
            least, at = heapq.heappop(queue)
            right = after[at]
            if least == none or ids[at] < 0 or right == end or rank((ids[at], ids[right]), none) != least:
                continue  # no pair of the list, or one of the two was joined with another token meanwhile
            ids[at], ids[right], after[at] = self.joined[least], -1, after[right]
            if after[at] < end:
                before[after[at]] = at
                heapq.heappush(queue, (rank((ids[at], ids[after[at]]), none), at))
            if at:
                heapq.heappush(queue, (rank((ids[before[at]], ids[at]), none), before[at]))
        return [i for i in ids if i >= 0]

    def words(self, chunk: str) -> list[bytes | str]:
        """The words, as bytes, and special tokens, as text, of a text without spaces."""
        if plain := _PLAIN.fullmatch(chunk):
            return [part.lower().encode() for part in plain.groups() if part]
        out: list[bytes | str] = []
        for part in self.parts.split(chunk) if self.parts else [chunk]:
            if part in self.special:
                out.append(part)
            elif part:
                cut = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))
                out += [word.translate(self.to_byte).encode("latin-1") for word, _ in cut]
        return out


    def text(self, ids: pa.Array) -> pa.Array:
        """The tokens' names of each list of ids, with a space between them."""
        ends = np.cumsum([0, *pc.list_value_length(ids).to_pylist()])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.names.take(ids.flatten())), " ")


@cache
def merges(path: str) -> Merges:
    """The worker process's copy of the tokenizer, whose size does not depend on the texts."""
    return Merges(path)


def frequent_words(docs: DataFrame, limit: int = WORDS) -> list[str]:
    """At most ``limit`` of the most frequent words (runs of letters, lower case) of all texts.

    Words go to the driver only above a count that no more than ``limit`` words reach.
    """
    chunks = docs.select(F.explode(F.split("text", r"\s+")).alias("chunk")).groupBy("chunk").count()
    words = (chunks.select(F.explode(F.regexp_extract_all(F.lower("chunk"), F.lit(r"(\p{L}+)"))).alias("word"), "count")
             .groupBy("word").agg(F.sum("count").alias("n")))
    words = keep(words.where("n > 1 and length(word) <= 40").withColumn("level", F.floor(F.log2("n") * 8)), "words")
    taken, least = 0, None
    for level, n in sorted(words.groupBy("level").count().collect(), reverse=True):
        taken += n
        if taken > limit:
            break
        least = level
    return [] if least is None else [row.word for row in words.where(F.col("level") >= least).select("word").collect()]


def encode(docs: DataFrame, tokenizer: str, words: int = WORDS, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids``, in any order, and with ``decoded`` the ``text`` they stand for.

    ``tokenizer`` is the path of the tokenizer's file, which every machine holds; ``words`` bounds the lexicon.  A null or empty text,
    or one of white space only, has no ids.  Special tokens in a text get their own ids.  Repeated rows are encoded each.
    """
    exact = merges(tokenizer)
    lexicon = {w.encode(): exact.merge(w.encode()) for w in frequent_words(docs, words)}
    name = f"lexicon-{uuid.uuid4().hex}"
    path = f"{shared_dir(docs.sparkSession)}/molar-text/{name}"
    write_bytes(docs.sparkSession, path, compile_lexicon(lexicon))
    docs.sparkSession.sparkContext.addFile(path)

    def each(rows):
        exact, frequent = merges(tokenizer), Lexicon(SparkFiles.get(name))
        known, held = {}, 0
        for block in blocks(rows, BLOCK):
            texts = [(text or "").replace("\n", " ").split(" ") for _, text in block]
            if held > KNOWN:
                known, held = {}, 0
            chunks = {chunk: exact.words(chunk) for chunk in set().union(*texts).difference(known)}
            fresh = list({w for parts in chunks.values() for w in parts if isinstance(w, bytes)})
            ids = {w: array("i", exact.merge(w)).tobytes() if found is None else found
                   for w, found in zip(fresh, frequent.find(fresh))} | exact.special
            for chunk, parts in chunks.items():
                known[chunk] = b"".join(map(ids.__getitem__, parts))
                held += 200 + len(chunk) + len(known[chunk])
            found = [np.frombuffer(b"".join(map(known.__getitem__, text)), dtype="<i4") for text in texts]
            names = [exact.text(pa.array(found, pa.list_(pa.int32()))).to_pylist()] if decoded else []
            yield from zip((doc_id for doc_id, _ in block), found, *names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_text(docs.select("doc_id", "text"), each, f"doc_id {kind}, ids array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for: the tokens' names with a space between them.

    That is what a tokenizer file without a decoder defines.  No ids give an empty text; ids outside the vocabulary are
    an error.
    """
    def task(batches):
        for whole in batches:
            for low in range(0, whole.num_rows, 32):
                batch = whole.slice(low, 32)
                yield batch.append_column("text", merges(tokenizer).text(batch["ids"]))

    schema = encoded.drop("text").schema.add("text", "string")
    return encoded.drop("text").mapInArrow(task, schema)
