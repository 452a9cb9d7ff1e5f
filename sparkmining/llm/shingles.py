"""Word shingles of texts as 64-bit hashes, computed for many texts at once.

Words are runs without ASCII white space, A to Z in lower case. A text's shingles
are its distinct runs of ``SHINGLE_WORDS`` words; a shorter text is one shingle,
and a text without words has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20_240_607)
_CODES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_BASE = int(_random.integers(0, 1 << 62)) * 4 + 3
_WEIGHTS = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, CHUNK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers in which every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in ``data``."""
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    hashes = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):  # a piece of whole words that the power tables cover
        low = first[at]
        to = max(at + 1, int(np.searchsorted(last, low + CHUNK_BYTES, "right")))
        size = int(last[to - 1] - low)
        up, down = (_UP, _DOWN) if size <= CHUNK_BYTES else (_powers(_BASE, size + 1), _powers(pow(_BASE, -1, 1 << 64), size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[low : low + size]] * up[:size], out=sums[1:])
        hashes[at:to] = (sums[last[at:to] - low] - sums[first[at:to] - low]) * down[first[at:to] - low]
        at = to
    return mix(hashes), first


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(r) + 1 for r in raw], np.int64)
    words, first = _word_hashes(np.frombuffer(b"\n".join(raw), np.uint8))
    bounds = np.searchsorted(first, np.concatenate([[0], np.cumsum(sizes)])).tolist()
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        runs += words[k : k + n] * _WEIGHTS[k]
    runs = mix(runs)
    out = []
    for low, high in zip(bounds, bounds[1:]):
        if high - low >= SHINGLE_WORDS:
            out.append(np.unique(runs[low : high - SHINGLE_WORDS + 1]))
        else:
            short = words[low:high]
            out.append(mix((short * _WEIGHTS[: len(short)]).sum(keepdims=True) + np.uint64(len(short)))[: len(short)])
    return out
