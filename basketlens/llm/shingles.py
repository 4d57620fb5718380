"""Sets of word shingles, as sorted 64-bit hashes, and their minhashes."""

from __future__ import annotations

import numpy as np

from basketlens.llm.text import Rolling, Texts, mix

GOLDEN = 0x9E3779B97F4A7C15


def shingle_sets(rows: Texts, size: int, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All rows' distinct shingles, ascending within a row, and where each row's begin (with the end).

    A shingle is ``size`` consecutive words; a row of fewer words, but not
    none, has one shingle of them all.
    """
    data, starts, ends, first = rows.words(separators)
    words = Rolling(data).words(starts, ends)
    counts = np.diff(first)
    n = len(words) - size + 1
    hashes, row = np.zeros(0, np.uint64), np.zeros(0, np.int32)
    if n > 0:
        row = np.repeat(np.arange(len(rows), dtype=np.int32), counts)
        sums = np.zeros(n, np.uint64)
        for k in range(size):
            sums = (sums + words[k : k + n]) * np.uint64(GOLDEN + 2 * k)
        whole = row[:n] == row[size - 1 :]
        hashes, row = mix(sums[whole]), row[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            there = counts[short] > k
            extra[there] = (extra[there] + words[first[short[there]] + k]) * np.uint64(GOLDEN + 2 * k)
        hashes, row = np.append(hashes, mix(extra + counts[short].astype(np.uint64))), np.append(row, short)
        order = np.argsort(row, kind="stable")
        hashes, row = hashes[order], row[order]
    bounds = np.searchsorted(row, np.arange(len(rows) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[a:b].sort()
    if not len(hashes):
        return hashes, bounds
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.append(0, np.cumsum(new))[bounds]


def minhashes(hashes: np.ndarray, bounds: np.ndarray, functions: int, seed: int) -> np.ndarray:
    """Rows by functions: the least value that each function gives to any of a row's hashes.

    Rows must have at least one hash.
    """
    factors = np.random.default_rng(seed).integers(1, 1 << 63, (functions, 2), dtype=np.uint64)
    found = np.empty((len(bounds) - 1, functions), np.uint64)
    if len(found):
        for k, (factor, term) in enumerate(factors):
            found[:, k] = np.minimum.reduceat(hashes * (factor | np.uint64(1)) + term, bounds[:-1])
    return found
