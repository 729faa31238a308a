"""Words and hashes of word runs, computed a document at a time with NumPy.

A word is a run of bytes other than ASCII white space, which is how ``bytes.split`` cuts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit SipHash for each word."""
    if not words:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def multipliers(size: int, seed: int) -> np.ndarray:
    """``size`` odd 64-bit multipliers, the same for a seed on every machine."""
    draws = np.random.default_rng(seed).integers(0, 2**63, size, dtype=np.uint64)
    return draws * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def hash_runs(word_hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A hash for each run of ``len(factors)`` consecutive words."""
    size = len(factors)
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = word_hashes[:count] * factors[0]
    for i in range(1, size):
        total += word_hashes[i : count + i] * factors[i]
    return mix(total)
