"""Prefix polynomial hashes of texts: span equality, longest common extensions and fingerprints.

A text's prefix array holds the polynomial hash of each of its prefixes.  Two spans are equal when
the differences of their prefixes agree, after shifting one to the other's place, so any two spans compare in
constant time and binary search finds how far two texts agree.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.llm.common import map_text
from molar.llm.words import mix
from molar.operators.ranges import range_number

#: Two primes below 2**31, so that products fit in 64 bits, and the polynomials' bases.
PRIMES, BASES = (2147483647, 2147483629), (911382323, 972663749)
#: Code points in one span of a fingerprint, and its number of slots.
SPAN, SLOTS = 24, 64
_BLOCK = 1 << 16


@cache
def _powers(k: int, exponent: int, sign: int = 1) -> np.ndarray:
    """The first 2**exponent powers of a base, or of its inverse."""
    out = np.ones(1, dtype=np.uint64)
    for i in range(exponent):
        out = np.concatenate([out, out * np.uint64(pow(BASES[k], sign << i, PRIMES[k])) % np.uint64(PRIMES[k])])
    return out


class Prefixes:
    """Prefix hashes of one text, modulo two primes: eight bytes for each code point."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        self.length = len(points)
        self.sums = [self._sums(points, k) for k in range(2)]

    def _sums(self, points: np.ndarray, k: int) -> np.ndarray:
        prime, out, last = np.uint64(PRIMES[k]), np.zeros(len(points) + 1, dtype=np.uint32), np.uint64(0)
        powers = _powers(k, max(16, len(points).bit_length()))
        for low in range(0, len(points), _BLOCK):
            some = points[low:low + _BLOCK]
            terms = (some + np.uint64(1)) * powers[low:low + len(some)] % prime
            terms[0] += last
            sums = np.cumsum(terms) % prime
            out[low + 1:low + 1 + len(sums)], last = sums, sums[-1]
        return out

    def span(self, start: int, end: int, shift: int) -> tuple[int, ...]:
        """Hash of code points ``start`` to ``end``, multiplied by the bases' power ``shift``."""
        return tuple((int(s[end]) - int(s[start])) * pow(b, shift, p) % p
                     for s, b, p in zip(self.sums, BASES, PRIMES))

    def spans(self, size: int) -> np.ndarray:
        """A 64-bit hash of every span of ``size`` code points, equal for equal spans; a shorter text is one span."""
        size = min(size, self.length)
        count = self.length - size + 1 if size else 0
        out = np.zeros(count, dtype=np.uint64)
        for k, prime in enumerate(map(np.uint64, PRIMES)):
            back, sums = _powers(k, max(16, self.length.bit_length()), -1), self.sums[k]
            for low in range(0, count, _BLOCK):
                high = min(low + _BLOCK, count)
                value = sums[low + size:high + size] + prime - sums[low:high]
                out[low:high] = out[low:high] << np.uint64(32) | (value % prime) * back[low:high] % prime
        return mix(out)


def same_span(a: Prefixes, i: int, b: Prefixes, j: int, length: int) -> bool:
    """Whether ``length`` code points from ``i`` of one text equal those from ``j`` of the other."""
    return a.span(i, i + length, max(0, j - i)) == b.span(j, j + length, max(0, i - j))


def common_extension(a: Prefixes, i: int, b: Prefixes, j: int) -> int:
    """How many code points from ``i`` of one text and ``j`` of the other agree, by binary search."""
    low, high = 0, min(a.length - i, b.length - j)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if same_span(a, i, b, j, middle) else (low, middle - 1)
    return low


def fingerprint(prefixes: Prefixes) -> str:
    """Hexadecimal fingerprint: the whole text's length and hash, then the smallest span hash of each slot.

    Equal texts have equal fingerprints; ``likeness`` compares two.  An empty text has no slots.
    """
    whole = "%08x%08x%08x" % (prefixes.length, *prefixes.span(0, prefixes.length, 0))
    if not prefixes.length:
        return whole
    hashes = prefixes.spans(SPAN)
    few = len(hashes) // (SLOTS * 32)
    low = hashes << np.uint64(6) >> np.uint64(6)
    # In a long text only values below a bound can be a slot's smallest, unless a slot stays empty.
    for bound in (np.uint64((1 << 58) // few), np.uint64(1 << 58)) if few else (np.uint64(1 << 58),):
        kept = low < bound
        least = np.full(SLOTS, 1 << 58, dtype=np.uint64)
        np.minimum.at(least, (hashes[kept] >> np.uint64(58)).astype(np.int64), low[kept])
        if (least < np.uint64(1 << 58)).all():
            break
    # A short text fills an empty slot with a value of the next filled one, moved by their distance.
    filled = np.flatnonzero(least < np.uint64(1 << 58))
    source = filled[np.searchsorted(filled, np.arange(SLOTS)) % len(filled)]
    values = mix(least[source] + ((source - np.arange(SLOTS)) % SLOTS).astype(np.uint64)) >> np.uint64(48)
    return whole + values.astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of slots in which two fingerprints agree, 0 to 1: near the Jaccard similarity of the texts' spans."""
    if a == b:
        return 1.0
    slots = [np.frombuffer(bytes.fromhex(x[24:]), dtype=np.uint16) for x in (a, b)]
    return float((slots[0] == slots[1]).mean()) if len(slots[0]) and len(slots[1]) else 0.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, fingerprint`` of every whole text; null counts as empty, repeated rows stay."""
    docs = docs.select("doc_id", "text")

    def each(rows):
        for doc_id, text in rows:
            prefixes = Prefixes(text or "")
            yield doc_id, prefixes.length, fingerprint(prefixes)

    return map_text(docs, each, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, fingerprint string")


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints react to a replaced second half and to another document.

    Each text's last ``n_chars // 2`` code points give way to the first as many (or all) of the next
    document in descending ``doc_id``; after the last comes the first.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next`` and ``common_start``, the
    number of code points from the start on which the text and its edited text agree.  Null texts count
    as empty; rows that repeat a ``doc_id`` (a number) follow each other in order of their texts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def each(rows):
        last = None
        for group, guest, doc_id, text in rows:
            text = text or ""
            prefixes = Prefixes(text)
            row = group, doc_id, text, prefixes, fingerprint(prefixes)
            if last and last[0] == group:
                yield _compared(*last[1:], text, row[-1])
            last = None if guest else row

    return map_text(_in_sequence(docs), each,
                    f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                    "edited_fingerprint string, near_edited double, near_next double, common_start long")


def _compared(doc_id, text: str, prefixes: Prefixes, own: str, following: str, next_print: str) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    changed = Prefixes(edited)
    edited_print = fingerprint(changed)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, edited_print,
            likeness(own, edited_print), likeness(own, next_print), common_extension(prefixes, 0, changed, 0))


def _in_sequence(docs: DataFrame) -> DataFrame:
    """Documents in fixed ranges of descending id, each range followed by the first document of the next one."""
    docs = docs.select("doc_id", "text")
    ranged = docs.withColumn("range", range_number(docs, [F.col("doc_id")]))
    tops = sorted(((r[0], r[1]) for r in ranged.groupBy("range").agg(F.max("doc_id")).collect()), reverse=True)
    before = {tops[i][0]: tops[i - 1][0] for i in range(len(tops))}
    own = F.struct("range", F.lit(False).alias("guest"))
    places = F.array(own)
    if tops:
        earlier = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("range"))
        first = F.col("doc_id").isin([top for _, top in tops if top is not None])
        places = F.when(first, F.array(own, F.struct(earlier.alias("range"), F.lit(True).alias("guest")))).otherwise(places)
    placed = ranged.select(F.explode(places).alias("at"), "doc_id", "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.select("at.range", "at.guest", "doc_id", "text").repartition(partitions, "range")
            .sortWithinPartitions("range", "guest", F.desc("doc_id"), "text"))
