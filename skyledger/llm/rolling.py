"""Prefix polynomial hashes of byte strings, modulo 2**64, in numpy.

The hash of any substring comes from two entries of the prefix array, so
substrings of any length compare in constant time.  Each byte first becomes a
random odd-looking 64-bit value; two seeds give two independent hashes.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept between calls and doubled when too short."""
    table = _powers[base]
    while len(table) < n:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    if len(table) <= 1 << 22:
        _powers[base] = table
    return table[:n]


def byte_values(seed: int) -> np.ndarray:
    """One random 64-bit value per byte."""
    return np.random.Generator(np.random.PCG64(seed)).integers(
        1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def prefix_hashes(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Array P with P[j] - P[i] = hash of data[i:j], scaled by BASE**i."""
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers_of(BASE, len(data)), out=prefix[1:])
    return prefix


def substring_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for arrays of starts and ends."""
    scale = _powers_of(INVERSE, len(prefix))
    return mix((prefix[end] - prefix[start]) * scale[start])


def window_hashes(prefix: np.ndarray, width: int) -> np.ndarray:
    """Hash of every substring of `width` bytes, in order of its start."""
    n = len(prefix) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((prefix[width:] - prefix[:n]) * _powers_of(INVERSE, len(prefix))[:n])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours: suffix and prefix minima of blocks."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    pad = -len(values) % width
    blocks = np.concatenate([values, np.full(pad, np.iinfo(np.uint64).max, np.uint64)]
                            ).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
