"""Least values of many universal hash functions over a set of 32-bit hashes."""

from __future__ import annotations

import numpy as np

_BLOCK_CELLS = 1 << 18


def hash_functions(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and terms of ``count`` functions ``x * factor + term`` modulo 2^32."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, rng.integers(0, 2**32, count, dtype=np.uint32)


def minima(hashes: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The least value of each function over ``hashes``; all ones for an empty set.

    Hashes are taken in blocks that stay in a processor's cache.
    """
    factors, terms = functions
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    size = max(1, _BLOCK_CELLS // len(factors))
    for at in range(0, len(hashes), size):
        values = np.multiply.outer(factors, hashes[at:at + size])
        values += terms[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least
