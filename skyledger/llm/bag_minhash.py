"""Word shingle bags and BagMinHash signatures of their weighted Jaccard similarity."""

from __future__ import annotations

import re

import numpy as np

from skyledger.llm.rolling import byte_values, mix, prefix_hashes, substring_hashes

SHINGLE_WORDS = 5

# Beyond ASCII, what is neither letter nor digit becomes a space; bytes from 128 then belong to words.
_BREAKS = re.compile(r"[^\w\x00-\x7f]+")
_WORD_BYTES = np.array([chr(i).isalnum() or i >= 128 for i in range(256)])
_VALUES = byte_values(11)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_bag(text: str | None, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the runs of `words` words, whatever their case and punctuation.

    A word is a run of letters and digits.  A text with fewer words, but at
    least one, has one shingle of all its words; one without words has none.
    """
    plain = _BREAKS.sub(" ", (text or "").lower())
    data = np.frombuffer(plain.encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate([[False], _WORD_BYTES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = substring_hashes(prefix_hashes(data, _VALUES), starts, ends)
    width = min(words, len(hashes))
    n = len(hashes) - width + 1
    shingles = np.zeros(n, np.uint64)
    for i in range(width):
        shingles = mix((shingles ^ hashes[i:i + n]) * _GOLDEN)
    return np.unique(shingles, return_counts=True)


def bag_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: shared over joint multiplicity; 0 if either bag is empty."""
    if not len(a[0]) or not len(b[0]):
        return 0.0
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    shared = np.minimum(a[1], b[1][at])[b[0][at] == a[0]].sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Earliest accepted point of each of `size` components, as float64 times, one row a bag.

    Every shingle owns independent Poisson processes over the weight intervals
    [0,1), [1,2), [2,4), [4,8) ...; a point carries a time, a component and a
    weight, and counts if its weight lies below the shingle's count.  Two bags
    agree in a component with probability equal to their weighted Jaccard
    similarity.  Points come in order of time, so a process stops once it is
    later than every component's earliest point in its bag.  An empty bag's
    row is infinite.
    """
    hashes, counts = (np.concatenate(part) for part in zip(*bags))
    bag = np.repeat(np.arange(len(bags)), [len(hashes) for hashes, _ in bags])
    levels = [np.flatnonzero(counts > (1 << j >> 1))
              for j in range(int(counts.max(initial=0)).bit_length() + 1)]
    owner = np.concatenate(levels)
    level = np.repeat(np.arange(len(levels)), [len(x) for x in levels])
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    state = mix(hashes[owner] + level.astype(np.uint64) * _GOLDEN)
    bag, limit, time = bag[owner], counts[owner].astype(float), np.zeros(len(owner))
    earliest = np.full((len(bags), size), np.inf)
    while len(state):
        state = mix(state + _GOLDEN)
        uniform = ((state >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53
        time = time - np.log(uniform) / (size * width)
        draw = mix(state ^ _GOLDEN)
        weight = low + width * (draw >> np.uint64(32)).astype(float) * 2.0 ** -32
        hit = weight < limit
        component = ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(int)
        np.minimum.at(earliest.reshape(-1), (bag * size + component)[hit], time[hit])
        live = time < earliest.max(axis=1)[bag]
        state, time, low, width, limit, bag = (x[live] for x in (state, time, low, width, limit, bag))
    return earliest


def band_keys(earliest: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of `rows` components, for every row of signatures."""
    bits = earliest.view(np.uint64).reshape(len(earliest), -1, rows)
    keys = np.arange(bits.shape[1], dtype=np.uint64)
    for i in range(rows):
        keys = mix((keys ^ bits[:, :, i]) * _GOLDEN)
    return keys.view(np.int64)
