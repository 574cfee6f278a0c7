"""Words of a text as 64-bit hashes, and hashes of runs of words."""

from __future__ import annotations

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Hash by word, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        value = xxh3_64_intdigest(word)
        if len(self) < 200_000 and len(word) <= 64:
            self[word] = value
        return value


@cache
def _hashes() -> _Hashes:
    return _Hashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes().__getitem__, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, in order; empty if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    runs = hashes[:n].copy()
    for k in range(1, length):
        runs *= _STEP
        runs += hashes[k : k + n]
    # Spread the high bits, which the multiplications favour, over the whole number.
    runs ^= runs >> np.uint64(32)
    runs *= _STEP
    runs ^= runs >> np.uint64(29)
    return runs
