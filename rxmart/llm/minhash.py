"""MinHash signatures of shingle sets, and how many hashes a search needs."""

from __future__ import annotations

import math

import numpy as np

from rxmart.llm.words import mix


def multipliers(n: int) -> np.ndarray:
    """``n`` odd factors that turn one 64-bit hash into ``n`` orderings of the shingles."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def bands_for(similarity: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the most rows for which pairs at ``similarity`` share a band with
    probability ``recall`` within ``most_hashes`` hashes. More rows make fewer false candidates."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** rows))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("the recall needs more hashes")
    return best
