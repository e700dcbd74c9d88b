"""Vectorised word splitting and hashing over UTF-8 bytes.

Tasks that look at every word of every document do it here in NumPy, a few
megabytes of text at a time, instead of creating a Python string per word.
"""

from __future__ import annotations

import zlib
from functools import cache
from typing import NamedTuple

import numpy as np

#: Bytes hashed in one go; a longer text is worked through in pieces cut between words.
CHUNK = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_table(keep) -> np.ndarray:
    """A random odd 64-bit code per byte, equal for A-Z and a-z; 0 for bytes outside words."""
    codes = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    return np.where([keep(b) for b in range(256)], codes, np.uint64(0))


#: Words between white space, and words of letters, digits and non-ASCII characters.
SPACED = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
ALNUM = _byte_table(lambda b: b >= 0x80 or chr(b).isalnum())


class Words(NamedTuple):
    """Hash of each word, and its first byte and the byte after its last one in the text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's first 2**exponent powers and their inverses modulo 2**64."""
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
    out = []
    for base in (_MULTIPLIER, inverse):
        powers = np.full(1 << exponent, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def words(text: bytes, table: np.ndarray = SPACED) -> Words:
    """The words of one text, lower-cased for A-Z.  Empty text has none."""
    raw = np.frombuffer(text, dtype=np.uint8)
    parts, at = [], 0
    while at < len(raw):
        end = min(at + CHUNK, len(raw))
        while end < len(raw) and table[raw[end]]:
            end += 1
        parts.append(_words(raw[at:end], table, at))
        at = end
    if not parts:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    return parts[0] if len(parts) == 1 else Words(*map(np.concatenate, zip(*parts)))


def _words(raw: np.ndarray, table: np.ndarray, offset: int) -> Words:
    codes = table[raw]
    inside = np.zeros(len(raw) + 2, dtype=bool)
    np.not_equal(codes, 0, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends)
    powers, inverse = _powers(max(16, len(raw).bit_length()))
    codes *= powers[:len(raw)]
    sums = np.add.reduceat(codes, starts) * inverse[starts]
    return Words(mix(sums + (ends - starts).astype(np.uint64)), starts + offset, ends + offset)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; a shorter text is one window, no words none."""
    size = min(size, len(hashes))
    if not size:
        return hashes[:0]
    out = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = out * _MULTIPLIER + hashes[i:len(hashes) - size + 1 + i]
    return mix(out + np.uint64(size))


def remainder(doc_id, parts: int) -> int:
    """crc32 of the id written as text, modulo ``parts``: a fixed split of the documents."""
    return zlib.crc32(str(doc_id).encode()) % parts
