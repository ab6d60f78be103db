"""MinHash signatures of shingle sets."""

from __future__ import annotations

import numpy as np

#: What an empty set has in every place of its signature.
EMPTY = np.uint32(0xFFFFFFFF)
_PIECE = 1 << 15


def permutations(count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd) and summands of `count` universal hash functions on 32-bit values."""
    random = np.random.default_rng(seed)
    return random.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 1 << 32, count, dtype=np.uint32)


def signatures(hashes: np.ndarray, first: np.ndarray, hash_functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Smallest value of each hash function over each row's shingles: uint32 of (rows, functions)."""
    factors, summands = hash_functions
    out = np.full((len(factors), len(first) - 1), EMPTY, np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    filled = np.flatnonzero(np.diff(first))
    begins = first[filled]
    at = 0
    while at < len(filled):  # pieces that stay in the processor's cache
        upto = max(at + 1, int(np.searchsorted(begins, begins[at] + _PIECE)))
        piece = values[begins[at] : begins[upto] if upto < len(filled) else len(values)]
        cuts, rows = begins[at:upto] - begins[at], filled[at:upto]
        for k in range(len(factors)):
            out[k, rows] = np.minimum.reduceat(piece * factors[k] + summands[k], cuts)
        at = upto
    return out.T


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal places: the estimated Jaccard similarity of the sets behind two signatures."""
    return (left == right).mean(axis=-1)
