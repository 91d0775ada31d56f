"""Word shingles of whole texts as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from clicklens.llm.corpus import words

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def lower_words(text: str) -> list[bytes]:
    """The text's words with A-Z in lower case."""
    return text.encode().lower().split()


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def shingle_hashes(text: str, size: int, lower: bool = True) -> np.ndarray:
    """A hash for each run of ``size`` words, in text order; a shorter text is one run, an empty one none."""
    hashes = word_hashes(lower_words(text) if lower else words(text))
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _STEP + hashes[k:len(hashes) - size + 1 + k]
    return scramble(runs)
