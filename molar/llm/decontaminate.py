"""Removal of benchmark passages from training documents by matching word windows.

Every run of ``size`` consecutive words of a benchmark item is a window; an item of fewer words is one
window.  The windows' hashes, a set that stays small because benchmarks are, go to every task, which looks up
all windows of its documents and compares each hit word by word.  Benchmarks with more windows than
``BROADCAST`` are joined with the documents' windows instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.llm.common import keep, map_text
from molar.llm.words import ALNUM, Words, windows, words

#: Largest number of windows, counted once for each item that has them, that is sent to every task (about 500 bytes each).
BROADCAST = 300_000


def _window_text(text: bytes, found: Words, start: int, size: int) -> bytes:
    """The window's words, A-Z lower-cased, with one space between them."""
    return b" ".join(text[a:b].lower() for a, b in zip(found.starts[start:start + size], found.ends[start:start + size]))


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Windows of every item: ``window`` (hash), ``words``, ``length`` and the ``item_id`` as text."""

    def each(rows):
        for item, text in rows:
            text = (text or "").encode()
            found = words(text, ALNUM)
            length = min(size, len(found.hashes))
            for i, window in enumerate(windows(found.hashes, size).view(np.int64).tolist()):
                yield window, _window_text(text, found, i, length), length, item

    return map_text(benchmark.select(F.col("item_id").cast("string"), "text"), each,
                    "window long, words binary, length int, item_id string").distinct()


def find_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document: ``doc_id, text, n_words``, merged ``spans`` of hit words and the ``items`` that occur.

    ``spans`` holds ``start, end`` byte offsets in the UTF-8 text and the number of ``words`` of each run of
    overlapping windows.  Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  Null
    texts have no words; repeated rows stay.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    grams = benchmark_windows(benchmark, size)
    count, lengths = grams.agg(F.count("*"), F.collect_set("length")).first()
    if count > BROADCAST:
        return _find_by_join(docs, grams, lengths, kind)
    known: dict[int, dict[bytes, list[str]]] = {}
    for row in grams.collect():
        known.setdefault(row.window, {}).setdefault(bytes(row.words), []).append(row.item_id)
    shared = docs.sparkSession.sparkContext.broadcast((known, np.sort(np.array(list(known), dtype=np.int64))))

    def each(rows):
        table, hashes = shared.value
        for doc_id, text in rows:
            raw = (text or "").encode()
            found = words(raw, ALNUM)
            places, items = [], set()
            for length in lengths:
                if len(found.hashes) < length or not len(hashes):
                    continue
                own = windows(found.hashes, length).view(np.int64)
                near = hashes[np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)] == own
                for start in np.flatnonzero(near).tolist():
                    hit = table[int(own[start])].get(_window_text(raw, found, start, length))
                    if hit:
                        places.append((start, length))
                        items.update(hit)
            yield doc_id, text, len(found.hashes), _spans(found, places), sorted(items, key=str)

    return map_text(docs, each, _HITS.format(kind))


_HITS = ("doc_id {}, text string, n_words long, spans array<struct<start: long, end: long, words: long>>, "
         "items array<string>")


def _spans(found: Words, places: list[tuple[int, int]]) -> list[dict]:
    hit = np.zeros(len(found.hashes) + 2, dtype=bool)
    for start, length in places:
        hit[start + 1:start + length + 1] = True
    edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
    return [{"start": int(found.starts[a]), "end": int(found.ends[b - 1]), "words": b - a}
            for a, b in zip(edges[::2], edges[1::2])]


def _find_by_join(docs: DataFrame, grams: DataFrame, lengths: list[int], kind: str) -> DataFrame:
    """The same result for a benchmark too large to send to every task."""
    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))

    def cut(rows):
        for _, text, row in rows:
            raw = (text or "").encode()
            found = words(raw, ALNUM)
            for length in lengths:
                if len(found.hashes) >= length:
                    for start, window in enumerate(windows(found.hashes, length).view(np.int64).tolist()):
                        yield row, window, start, _window_text(raw, found, start, length)

    hits = (map_text(keyed.dropDuplicates(["row"]), cut, "row long, window long, place int, words binary")
            .join(grams, ["window", "words"]).groupBy("row")
            .agg(F.collect_set(F.struct("place", "length")).alias("places"), F.collect_set("item_id").alias("items")))

    def each(rows):
        for doc_id, text, places, items in rows:
            found = words((text or "").encode(), ALNUM)
            pairs = [(p["place"], p["length"]) for p in places or ()]
            yield doc_id, text, len(found.hashes), _spans(found, pairs), sorted(items or ())

    return map_text(keyed.join(hits, "row", "left").select("doc_id", "text", "places", "items"), each, _HITS.format(kind))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return find_hits(docs, benchmark, size).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, most: float = 0.5) -> DataFrame:
    """Documents without benchmark passages, with the columns ``docs`` has.

    The hit words are cut out of the text.  A document of which more than the share ``most`` of the words is
    hit goes entirely.  ``n_chars``, where there is one, follows the new text.  ``doc_id`` names one document.
    """
    # Written first, since two Python steps in one stage need twice the worker processes, which stay on.
    hits = keep(find_hits(docs, benchmark, size).where("size(spans) > 0"), "hits")

    def cut(rows):
        for doc_id, text, n_words, spans, _ in rows:
            raw, at, kept = text.encode(), 0, []
            for span in spans:
                kept.append(raw[at:span["start"]])
                at = span["end"]
            gone = sum(span["words"] for span in spans) > most * n_words
            yield doc_id, b"".join([*kept, raw[at:]]).decode(), gone

    kind = docs.schema["doc_id"].dataType.simpleString()
    changed = map_text(hits, cut, f"__id {kind}, __text string, __gone boolean").dropDuplicates(["__id"])
    joined = docs.join(changed, F.col("doc_id") == F.col("__id"), "left").where(~F.coalesce("__gone", F.lit(False)))
    new = {"text": F.coalesce("__text", "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("__text").isNotNull(), F.length("__text")).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType)
    return joined.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])
