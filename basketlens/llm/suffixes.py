"""Enhanced suffix arrays and the repeats that their common-prefix intervals hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Never part of UTF-8; begins the eight bytes after each string, which number it.
END = 0xFF


def joined(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The strings in one array, each with an end mark of its own, and where they start."""
    starts = np.cumsum([0, *(len(s) + 8 for s in strings)])[:-1]
    marks = ((END << 56) + np.arange(len(strings), dtype=np.uint64)).astype(">u8").tobytes()
    return np.frombuffer(b"".join(x for k, s in enumerate(strings) for x in (s, marks[8 * k : 8 * k + 8])), np.uint8), starts


def _dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(np.int64(0), np.cumsum(ordered[1:] != ordered[:-1]))
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = new
    return order, ranks, bool(new[-1] == len(keys) - 1)


def suffix_array(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order (by doubling of prefixes) and the common prefix of each with the one before it.

    Every end mark counts as a letter of its own, so a prefix never runs past its string.
    """
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k : k + n]
    order, ranks, unique = _dense(keys)
    levels, width = [(8, ranks)], 8
    while not unique:
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = ranks[width:] + 1
        order, ranks, unique = _dense((ranks << 32) | after)
        width *= 2
        levels.append((width, ranks))
    a, b, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for width, ranks in reversed(levels[:-1] if len(levels) > 1 else levels):
        common += width * (ranks[np.minimum(a + common, n - 1)] == ranks[np.minimum(b + common, n - 1)])
    same = np.ones(n - 1, bool)
    for _ in range(8):
        same &= padded[np.minimum(a + common, n)] == padded[np.minimum(b + common, n)]
        common += same
    ends = np.append(starts[1:], n) - 8
    left = ends[np.searchsorted(starts, order, "right") - 1] - order
    return order, np.append(0, np.minimum(common, np.maximum(0, np.minimum(left[:-1], left[1:]))))


def maximal_repeats(strings: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every repeat of at least ``least`` bytes that no longer one with as many occurrences contains.

    Yields its length, and of all its occurrences the string and the position in it.
    A scan of the suffix array with a stack gives the intervals of suffixes with a
    common prefix, inner ones first.  An interval whose suffixes all follow the same
    byte is part of a longer repeat and is passed over.
    """
    if not any(len(s) >= least for s in strings):
        return
    data, starts = joined(strings)
    order, common = suffix_array(data, starts)
    before = data[order - 1].astype(np.int16)
    # Nothing stands before a string: such suffixes differ from all others.
    before[np.isin(order, starts)] = -1
    differs = np.append(0, np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0)))
    common = np.where(common >= least, common, 0)
    stack: list[tuple[int, int]] = []
    busy = np.flatnonzero((common > 0) | (np.append(0, common[:-1]) > 0))
    for k, length in zip([*busy.tolist(), len(common)], [*common[busy].tolist(), 0], strict=True):
        low = k - 1
        while stack and stack[-1][0] > length:
            found, low = stack.pop()
            if differs[k - 1] > differs[low]:
                at = order[low:k]
                owner = np.searchsorted(starts, at, "right") - 1
                yield found, owner, at - starts[owner]
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, low))


def covered(strings: list[bytes], least: int) -> list[list[tuple[int, int]]]:
    """Of each string, the spans made up of repeats of at least ``least`` bytes."""
    bounds = np.cumsum([0, *(len(s) + 1 for s in strings)])
    depth = np.zeros(bounds[-1] + 1, np.int64)
    for length, owner, at in maximal_repeats(strings, least):
        np.add.at(depth, bounds[owner] + at, 1)
        np.add.at(depth, bounds[owner] + at + length, -1)
    inside = (np.cumsum(depth) > 0).astype(np.int8)
    turns = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
    spans: list[list[tuple[int, int]]] = [[] for _ in strings]
    for a, b in zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True):
        k = int(np.searchsorted(bounds, a, "right")) - 1
        spans[k].append((a - int(bounds[k]), b - int(bounds[k])))
    return spans
