"""Numbers that depend on one word at a time, looked up for every word of a text.

Natural text repeats its words, so what a model makes of a word's character
n-grams is computed once per distinct word, and kept until the table is full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

# Characters split into words at a time, which bounds a task's memory.
CHUNK_CHARS = 1_000_000


def chunks(texts: Iterable[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters (or one longer text)."""
    part: list[str] = []
    size = 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


class WordTable:
    """Rows of ``compute(words)`` for the words seen lately."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, limit: int = 300_000):
        self.compute = compute
        self.places: dict[str, int] = {}
        self.rows = np.zeros((limit, width), np.float32)

    def reduce(self, how: np.ufunc, texts: list[list[str]]) -> np.ndarray:
        """``how`` (``np.add``, ``np.maximum``) over the rows of each text's words (one at least)."""
        new = set(chain.from_iterable(texts)).difference(self.places)
        if len(self.places) + len(new) > len(self.rows):
            self.places.clear()
            new = set(chain.from_iterable(texts))
            if len(new) > len(self.rows):
                self.rows = np.zeros((len(new), self.rows.shape[1]), np.float32)
        if new:
            words, used = list(new), len(self.places)
            self.rows[used : used + len(words)] = self.compute(words)
            self.places.update(zip(words, range(used, used + len(words))))
        sizes = [len(t) for t in texts]
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(texts)), np.int64, sum(sizes))
        return how.reduceat(self.rows[at], np.cumsum([0, *sizes[:-1]]), axis=0)


def subwords(words: list[str], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of each word between two spaces: buckets, and whose they are.

    ``buckets`` is a power of two; words hold no space. N-grams of one word are
    not in order, but words are, size by size.
    """
    text = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    spaces = np.cumsum(text == 32)
    ids, owners = [], []
    for n in sizes:
        count = max(0, len(text) - n + 1)
        inside = np.flatnonzero(spaces[n - 2 : n - 2 + count] == spaces[:count])
        hashed = np.full(len(inside), n, np.uint64)
        for k in range(n):
            hashed = (hashed ^ text[inside + k]) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
        ids.append((hashed & np.uint64(buckets - 1)).astype(np.int64))
        owners.append(spaces[inside] - 1)
    return np.concatenate(ids), np.concatenate(owners)
