"""Whole texts as flat byte arrays.

The operators that need more than SQL expressions read documents in Arrow
batches and work on numpy arrays that hold the UTF-8 bytes of many documents
at once.  This module cuts the batches into chunks of bounded size (a
document is never cut; one longer than the bound is a chunk of its own),
finds words, and hashes words and byte strings with a rolling polynomial
modulo 2**64, which gives the same value for the same bytes in every task.
Some regular strings of many hundred bytes share a value whatever the
polynomial's base is, so long words get a digest instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
#: Bytes from which on a word is hashed by a digest.
LONG_WORD = 256
BASE = 0x9E3779B97F4A7C15 | 1
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

#: White space of ASCII: space, tab, line feed, vertical tab, form feed, return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII that is neither a digit nor a letter.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n at least; kept for the next chunk."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + (1 << 16))
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


class Rolling:
    """Hashes of any substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.up, self.down = _grown_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * self.up[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def words(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """As ``spans``, for spans that do not overlap and may be long."""
        hashes = self.spans(starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_WORD):
            hashes[i] = int.from_bytes(blake2b(self.data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position on."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n] + np.uint64(width))


@dataclass
class Texts:
    """Some documents: row ``i`` holds ``data[starts[i]:ends[i]]``, and the byte after it is a space."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy(zero_copy_only=False)

    def words(self, separators: bytes, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes with A-Z in lower case (if asked for), where words start and end, and the
        index of each row's first word with their number at the end."""
        table = np.arange(256, dtype=np.uint8)
        if lower:
            table[ord("A") : ord("Z") + 1] += 32
        data = table[self.data]
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        mask = np.zeros(len(data) + 1, np.int8)
        mask[1:] = inside[data]
        # The added space ends a row's last word, whatever the separators are.
        mask[self.ends + 1] = 0
        turns = np.flatnonzero(np.diff(mask, append=np.int8(0)))
        starts, ends = turns[::2], turns[1::2]
        return data, starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))


def _texts(rows: pa.RecordBatch, column: str) -> Texts:
    values = pc.fill_null(rows.column(column).cast(pa.large_string()), "")
    joined = pc.binary_join_element_wise(values, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    return Texts(rows, flat, offsets[:-1], offsets[1:] - 1)


def texts(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The batches' rows in their order, in chunks of about ``limit`` bytes; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield _texts(batch.slice(at, end - at), column)
            at = end
