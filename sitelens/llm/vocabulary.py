"""Token ids of distinct words, remembered so that a word is encoded once."""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np

BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Ragged:
    """Lists of 32-bit numbers, one after the other."""

    def __init__(self, flat: np.ndarray, length: np.ndarray):
        self.flat = flat
        self.length = length
        self.start = np.cumsum(length, dtype=np.int64) - length

    def take(self, index: np.ndarray) -> Ragged:
        length = self.length[index]
        shift = self.start[index] - (np.cumsum(length, dtype=np.int64) - length)
        return Ragged(self.flat[np.repeat(shift, length) + np.arange(length.sum())], length)


class WordIds:
    """Finds the ids of words by their hashes; ``encode`` is asked for words not seen yet.

    At most ``capacity`` words are remembered; beyond that the memory starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], Ragged], capacity: int = 2_000_000):
        self.encode, self.capacity = encode, capacity
        self._forget()

    def _forget(self) -> None:
        self.hash = np.zeros(0, np.uint64)
        self.entry = np.zeros(0, np.int64)
        self.ids = Ragged(np.zeros(0, np.int32), np.zeros(0, np.int32))

    def find(self, hashes: np.ndarray, word: Callable[[int], bytes]) -> Ragged:
        """The ids for distinct, ascending hashes; ``word(i)`` gives the word behind the i-th."""
        if len(self.hash) > self.capacity:
            self._forget()
        at = np.searchsorted(self.hash, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = at < len(self.hash)
        known[inside] = self.hash[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            got = self.encode([word(i).decode() for i in new])
            entries = len(self.ids.length) + np.arange(len(new))
            self.ids = Ragged(np.concatenate([self.ids.flat, got.flat]),
                              np.concatenate([self.ids.length, got.length]))
            self.entry = np.insert(self.entry, at[new], entries)
            self.hash = np.insert(self.hash, at[new], hashes[new])
            at = np.searchsorted(self.hash, hashes)
        return self.ids.take(self.entry[at])


def ragged(lists: list[list[int]]) -> Ragged:
    length = np.fromiter(map(len, lists), np.int32, len(lists))
    return Ragged(np.fromiter((x for ids in lists for x in ids), np.int32, int(length.sum())), length)


def read_ranks(rows: list[str]) -> dict[bytes, int]:
    """Lines ``base64(token) rank`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (row.split() for row in rows if row.strip())}
