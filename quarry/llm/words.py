"""Words of a text and hashes of word runs, computed on whole Arrow batches inside tasks.

A word is a maximal run of characters other than the ASCII white space
``[\\x20\\x09-\\x0D]``.  ``bytes.split`` cuts at exactly these characters and
``bytes.lower`` folds exactly A-Z, so both work on the UTF-8 form of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


def tidy(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Give a task's unused Arrow memory back at its end; the Python process stays for later tasks and would keep it."""

    @wraps(work)
    def run(batches: Batches) -> Batches:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run


class WordHashes(dict):
    """Remembers the 64-bit hash of each word seen, up to ``limit`` words at a time."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words; one for the whole text if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    last = len(hashes) - size + 1
    total = hashes[:last].copy()
    for i in range(1, size):
        total *= _MULTIPLIER
        total += hashes[i:last + i]
    return mix(total + np.uint64(size))


def shingles(text: str | None, size: int, seen: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs, letters A-Z folded; empty for a text without words."""
    hashes = runs(seen.of((text or "").encode().lower().split()), size)
    hashes.sort()
    return hashes[np.r_[True, hashes[1:] != hashes[:-1]]] if len(hashes) else hashes
