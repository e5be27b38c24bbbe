"""Hashed word-shingle sets, computed for many texts at once with NumPy.

A word is a run of bytes other than the six ASCII white-space characters, with
A-Z lower-cased. A text's set holds a 64-bit hash of each five consecutive words;
with fewer words the whole sequence is its only element, and without words the
set is empty. Hashes depend on the words alone, so all tasks agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
_CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = np.random.default_rng(6).integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, name: str, size: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < size:
        steps = np.full(max(size, _CHUNK_BYTES * 2), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:size]


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads each bit over the word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and, per text, how many words precede it."""
    inside = ~_SPACE[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    begins = edges[:-1][edges[:-1] < edges[1:]]
    start[begins] = inside[begins]
    end[begins[1:] - 1] = inside[begins[1:] - 1]
    first, last = np.flatnonzero(start), np.flatnonzero(end) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, "up", len(data)), out=sums[1:])
    hashes = (sums[last] - sums[first]) * _power(_INVERSE, "down", len(data))[first]
    return _mixed(hashes), np.searchsorted(first, edges)


def shingle_sequences(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's shingle hashes in the order of its words; null counts as empty."""
    texts = texts.cast(pa.large_binary())
    at = 0
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    while at < len(texts):
        until = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _CHUNK_BYTES, "right")) - 1)
        edges = offsets[at:until + 1] - offsets[at]
        data = body[offsets[at]:offsets[until]]
        if len(data):
            words, before = _word_hashes(data, edges)
        else:
            words, before = np.empty(0, np.uint64), np.zeros(len(edges), np.int64)
        count = max(len(words) - WORDS + 1, 0)
        rolled = np.zeros(count, dtype=np.uint64)
        for k in range(WORDS):
            rolled += words[k:k + count] * _PLACE[k]
        rolled = _mixed(rolled)
        for low, high in zip(before[:-1], before[1:]):
            if high - low >= WORDS:
                yield rolled[low:high - WORDS + 1]
            elif high > low:
                whole = (words[low:high] * _PLACE[:high - low]).sum(dtype=np.uint64) + np.uint64(high - low)
                yield _mixed(np.array([whole], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
        at = until


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    return map(np.unique, shingle_sequences(texts))
