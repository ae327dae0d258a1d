"""Words of whole Arrow text columns as NumPy arrays, with no Python step per word.

A text column is handled as one run of UTF-8 bytes. A word is a stretch ``[start, end)`` of
bytes; its 64-bit hash is a polynomial over the bytes, taken from running sums, so the cost
per word does not depend on its length. Equal words always have equal hashes, and two
different words share one with a probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[ord("A"):ord("Z") + 1] = LETTER[ord("a"):ord("z") + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random value per byte; with FOLDED, A-Z count as a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED = EXACT.copy()
FOLDED[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]

_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


@dataclass
class Texts:
    """Consecutive texts: their bytes, and where each of them begins (and the last ends)."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """The sum of a value per byte, for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])[self.offsets])


def texts(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """A text column in slices of about ``limit`` bytes (a longer text is a slice of its own); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], at)
        at = to


@dataclass
class Words:
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def words(t: Texts, inside: np.ndarray, code: np.ndarray = EXACT, cut: np.ndarray | None = None) -> Words:
    """The maximal stretches of bytes that ``inside`` (per byte) marks, within each text.

    ``cut`` marks further bytes at which a new word begins.
    """
    edge = np.zeros(len(t.data) + 1, dtype=bool)
    edge[t.offsets] = True
    if cut is not None:
        edge[:-1] |= cut
    n = len(t.data)
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    doc = np.searchsorted(t.offsets, start, "right") - 1
    return Words(start, end, doc, spans_hash(t.data, start, end, code))


def spans_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray = EXACT) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.take(code, data, out=sums[1:])
    sums[1:] *= _power(_BASE, len(data))
    np.cumsum(sums, out=sums)
    return mix((sums[end] - sums[start]) * _power(_BASE_INVERSE, len(data) + 1)[start])


def runs(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``k`` consecutive words inside one text: the index of its first word, and its hash."""
    n = max(0, len(w.doc) - k + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        total = total * np.uint64(_BASE) + w.hash[i:i + n]
    first = np.flatnonzero(w.doc[:n] == w.doc[k - 1:k - 1 + n])
    return first, mix(total[first])


def repeated(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry whether its text holds the key more than once, and whether it does so earlier."""
    own = mix(key ^ mix(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    often, again = np.zeros(len(own), dtype=bool), np.zeros(len(own), dtype=bool)
    again[order[1:][same]] = True
    often[order[1:][same]] = often[order[:-1][same]] = True
    return often, again
