"""Lossless coding of token ids by context mixing and range coding.

A block is coded on its own: its model starts afresh, learns from the ids
coded so far, and a checksum guards the result.  Three predictions are mixed
for each id: how often each id came so far (order 0), the id that last
followed the previous id (order 1) and the one that last followed the
previous two (order 2).  The mix gives the two latter a weight that depends on
how well predictions with the same record of hits did before, and the range
coder spends bits by the mixed probability.

The block is cut into lanes that are coded side by side with one model, so a
step codes an id in each of thousands of lanes with array operations.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"CMR1"
HEADER = struct.Struct("<4sIIIIII")
STEPS = 256
#: Order-0 frequencies add up to 2**18, and the mix to 256 times that.
SCALE_BITS, MIX_BITS = 18, 8
PAIR_BITS = 18
RECORDS = 4
U32, U64 = np.uint32, np.uint64


class Model:
    """The state that coder and decoder build up alike, step by step."""

    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.previous, self.older = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        # The id that came last, times RECORDS, plus its record of hits.
        self.after_one, self.after_two = np.zeros(vocabulary, np.int32), np.zeros(1 << PAIR_BITS, np.int32)
        self.counts, self.recent = np.zeros(vocabulary, np.int64), []
        self.right = np.zeros((2, RECORDS * RECORDS))
        self.seen = np.full(RECORDS * RECORDS, 1e-9)
        self.step = 0
        self.refresh()

    def refresh(self) -> None:
        scale = 1 << SCALE_BITS
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.vocabulary)
            self.recent.clear()
        self.shares = 1 + self.counts * (scale - self.vocabulary) // max(1, int(self.counts.sum()))
        self.below = np.append(0, np.cumsum(self.shares))
        self.inverse: np.ndarray | None = None
        weights = (self.right / self.seen * ((1 << MIX_BITS) - 2)).astype(np.int64)
        self.weight_two, self.weight_one = weights
        self.weight_none = (1 << MIX_BITS) - weights.sum(axis=0)

    def predict(self) -> None:
        self.pair = ((self.older * 0x9E3779B1 + self.previous * 0x85EBCA6B) >> 7) & ((1 << PAIR_BITS) - 1)
        one, two = self.after_one[self.previous].astype(np.int64), self.after_two[self.pair].astype(np.int64)
        self.one, self.two = one // RECORDS, two // RECORDS
        self.record_one, self.record_two = one % RECORDS, two % RECORDS
        self.record = record = self.record_two * RECORDS + self.record_one
        self.w0 = self.weight_none[record]
        self.w1, self.w2 = self.weight_one[record] << SCALE_BITS, self.weight_two[record] << SCALE_BITS

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id begins on the scale of the mix, and its share."""
        begin = self.w0 * self.below[ids] + self.w2 * (self.two < ids) + self.w1 * (self.one < ids)
        return begin, self.w0 * self.shares[ids] + self.w2 * (self.two == ids) + self.w1 * (self.one == ids)

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose spans hold the points ``at``."""
        if self.inverse is None:
            self.inverse = np.full(1 << SCALE_BITS, self.vocabulary - 1)
            self.inverse[: self.below[-1]] = np.repeat(np.arange(self.vocabulary), self.shares)
        low, high = np.minimum(self.one, self.two), np.maximum(self.one, self.two)
        w_low = np.where(self.one < self.two, self.w1, self.w2)
        # Take off the part of each predicted id's weight that lies before the point; order 0's scale remains.
        for id, weight in (low, w_low), (high, self.w1 + self.w2 - w_low):
            at = at - np.minimum(np.maximum(at - self.w0 * self.below[id], 0), weight)
        return self.inverse[np.minimum(at.astype(U32) // self.w0.astype(U32), (1 << SCALE_BITS) - 1)]

    def learn(self, ids: np.ndarray) -> None:
        two, one = self.two == ids, self.one == ids
        n = RECORDS * RECORDS
        self.seen += np.bincount(self.record, minlength=n)
        self.right[0] += np.bincount(self.record[two], minlength=n)
        self.right[1] += np.bincount(self.record[one & ~two], minlength=n)
        self.after_two[self.pair] = ids * RECORDS + np.minimum(self.record_two + 1, RECORDS - 1) * two
        self.after_one[self.previous] = ids * RECORDS + np.minimum(self.record_one + 1, RECORDS - 1) * one
        self.recent.append(ids)
        self.older, self.previous = self.previous, ids
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % 32 == 0:
            self.refresh()


class Ranges:
    """One range per lane; a lane hands over 32 bits when its range gets small."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, U64), np.full(lanes, np.iinfo(U64).max, U64)

    def unit(self) -> np.ndarray:
        return self.range >> U64(SCALE_BITS + MIX_BITS)

    def narrow(self, unit: np.ndarray, begin: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take part of each range; returns the lanes that are due and their settled 32 bits."""
        self.low += unit * begin.astype(U64)
        self.range = unit * share.astype(U64)
        due = np.flatnonzero(self.range < U64(1 << 32))
        low, size = self.low[due], self.range[due]
        top = low >> U64(32)
        # Where the upper half is still open, the part beyond the edge is given up.
        open_ = (low + size - U64(1)) >> U64(32) != top
        size = np.where(open_, U64(1 << 32) - (low & U64(0xFFFFFFFF)), size)
        self.low[due], self.range[due] = low << U64(32), size << U64(32)
        return due, top.astype(U32)


def compress(ids: np.ndarray) -> bytes:
    """A block of ids from 0 to 2**17 - 1; an empty one too."""
    ids = np.ascontiguousarray(ids, "<u4")
    n, checksum = len(ids), zlib.crc32(ids)
    vocabulary = int(ids.max()) + 1 if n else 1
    if vocabulary > 1 << (SCALE_BITS - 1):
        raise ValueError(f"ids must be below {1 << (SCALE_BITS - 1)}")
    lanes = max(1, n // STEPS)
    steps = -(-n // lanes)
    table = np.zeros((lanes, steps), np.int64)
    table.ravel()[:n] = ids
    table = np.ascontiguousarray(table.T)
    model, ranges, due, words = Model(lanes, vocabulary), Ranges(lanes), [], []
    for row in table:
        model.predict()
        lane, word = ranges.narrow(ranges.unit(), *model.span(row))
        due.append(lane)
        words.append(word)
        model.learn(row)
    every = np.arange(lanes)
    lane = np.concatenate([*due, every, every])
    word = np.concatenate([*words, (ranges.low >> U64(32)).astype(U32), ranges.low.astype(U32)])
    order = np.argsort(lane.astype(np.uint16) if lanes < 1 << 16 else lane, kind="stable")
    header = HEADER.pack(MAGIC, n, checksum, vocabulary, lanes, steps, len(word))
    return header + np.bincount(lane, minlength=lanes).astype("<u4").tobytes() + word[order].astype("<u4").tobytes()


def decompress(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged one raises ValueError."""
    if len(block) < HEADER.size or block[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    _, n, checksum, vocabulary, lanes, steps, count = HEADER.unpack_from(block)
    if len(block) != HEADER.size + 4 * (lanes + count):
        raise ValueError("the block is cut off")
    sizes = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u4", count, HEADER.size + 4 * lanes), U32(0)).astype(U64)
    at = np.cumsum(sizes) - sizes
    if int(sizes.sum()) != count or (sizes < 2).any():
        raise ValueError("the block is damaged")
    code = (words[at] << U64(32)) | words[at + 1]
    at += 2
    model, ranges, table = Model(lanes, vocabulary), Ranges(lanes), np.empty((steps, lanes), np.int64)
    for row in table:
        model.predict()
        unit = ranges.unit()
        point = np.minimum((code - ranges.low) // unit, U64((1 << (SCALE_BITS + MIX_BITS)) - 1)).astype(np.int64)
        row[:] = model.find(point)
        due, _ = ranges.narrow(unit, *model.span(row))
        code[due] = (code[due] << U64(32)) | words[np.minimum(at[due], count)]
        at[due] += 1
        model.learn(row)
    ids = np.ascontiguousarray(table.T).ravel()[:n].astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise ValueError("the block's checksum is wrong")
    return ids
