"""Find test passages in documents (benchmark decontamination).

A benchmark item is cut into windows of ten consecutive words.  All distinct
windows are searched for at once with the Wu-Manber algorithm: a table tells
for each block of bytes how far the search may jump because no window can end
its search prefix before that; where the jump is zero, the block's bucket
names the few windows that can occur there, and comparing the bytes decides.

The search runs over many stretches of text in lockstep, so that each step is
one table lookup for an array of positions.  Only the benchmark's windows are
sent to the tasks, in blocks of items whose size is checked; documents are
read where they lie and are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.text import PUNCTUATION, Texts, mix, texts

WINDOW = 10
#: Bytes of item texts searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20
#: Windows are searched for in groups of similar length, each with its own tables.
LENGTHS = (1, 4, 8, 16, 32)
LANE = 1024


def normal_form(rows: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words with one space after each, and a line feed after each row; where the words start."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[list(PUNCTUATION)] = 0x20
    data = table[rows.data]
    data[rows.ends] = 0x0A
    inside = data > 0x20
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    keep[rows.ends] = True
    flat = data[keep]
    inside = np.zeros(len(flat) + 1, np.int8)
    inside[1:] = flat > 0x20
    return flat, np.flatnonzero(np.diff(inside) == 1)


class WindowGroup:
    """Tables for windows of at least ``m`` bytes."""

    def __init__(self, windows: list[bytes]):
        self.windows = windows
        self.m = m = min(map(len, windows))
        self.block = b = min(8, max(1, m // 2))
        self.bits = 18
        self.mask = np.uint64((1 << (8 * b)) - 1)
        prefixes = np.frombuffer(b"".join(w[:m] for w in windows), np.uint8).reshape(len(windows), m)
        self.jump = np.full(1 << self.bits, m - b + 1, np.int32)
        for at in range(m - b + 1):
            word = np.zeros((len(windows), 8), np.uint8)
            word[:, :b] = prefixes[:, at : at + b]
            slots = self.slots(word.view("<u8").ravel())
            np.minimum.at(self.jump, slots, m - b - at)
        # Of the last block of each search prefix: the bucket's windows lie together.
        order = np.argsort(slots, kind="stable")
        self.order, self.bucket = order, slots[order]

    def slots(self, blocks: np.ndarray) -> np.ndarray:
        return (mix(blocks & self.mask) >> np.uint64(64 - self.bits)).astype(np.int64)

    def search(self, flat: np.ndarray, raw: bytes) -> Iterator[tuple[int, int]]:
        """Pairs of a position and the index of the window found there."""
        n = len(flat)
        if n < self.m:
            return
        padded = np.concatenate([flat, np.zeros(8, np.uint8)])
        blocks = np.ndarray((n,), "<u8", padded, strides=(1,))
        # A position stands for the start of the last block of a search prefix.
        first, last = self.m - self.block, n - self.block
        at = np.arange(first, last + 1, LANE)
        end = np.minimum(at + LANE, last + 1)
        found = []
        while len(at):
            slots = self.slots(blocks[at])
            jump = self.jump[slots]
            hit = jump == 0
            if hit.any():
                found.append((at[hit] - first, slots[hit]))
            at = at + np.maximum(jump, 1)
            live = at < end
            if not live.all():
                at, end = at[live], end[live]
        if not found:
            return
        starts, slots = (np.concatenate(x) for x in zip(*found, strict=True))
        low, high = np.searchsorted(self.bucket, slots, "left"), np.searchsorted(self.bucket, slots, "right")
        boundary = (starts == 0) | (flat[starts - 1] <= 0x20)
        for start, a, z in zip(starts[boundary].tolist(), low[boundary].tolist(), high[boundary].tolist(), strict=True):
            for k in self.order[a:z].tolist():
                window = self.windows[k]
                if raw.startswith(window, start) and flat[start + len(window)] <= 0x20:
                    yield start, k


class Passages:
    """All windows of some items."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        owners: dict[bytes, set[str]] = defaultdict(set)
        rows = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in items], pa.string())})
        for chunk in texts([rows]):
            flat, _ = normal_form(chunk)
            for line in flat.tobytes().split(b"\n")[:-1]:
                words = line.split()
                item = items.pop(0)[0]
                for at in range(max(1, len(words) - width + 1) if words else 0):
                    owners[b" ".join(words[at : at + width])].add(item)
        groups = defaultdict(list)
        for window in owners:
            groups[max(x for x in LENGTHS if x <= len(window))].append(window)
        self.owners = owners
        self.groups = [WindowGroup(x) for x in groups.values()]

    def search(self, chunk: Texts) -> tuple[np.ndarray, dict[int, tuple[set[int], set[str]]]]:
        """Each row's number of words, and by row the numbers of its words inside windows and the items."""
        flat, words = normal_form(chunk)
        ends = np.flatnonzero(flat == 0x0A)
        before = np.append(0, np.searchsorted(words, ends))
        found: dict[int, tuple[set[int], set[str]]] = defaultdict(lambda: (set(), set()))
        raw = flat.tobytes()
        for group in self.groups:
            for start, k in group.search(flat, raw):
                window = group.windows[k]
                word = int(np.searchsorted(words, start))
                row = int(np.searchsorted(before, word, "right")) - 1
                hits, items = found[row]
                word -= int(before[row])
                hits.update(range(word, word + window.count(b" ") + 1))
                items.update(self.owners[window])
        return np.diff(before), found


def _item_blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about ``block_bytes``, one after the other."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull() & F.col("item").isNotNull()).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // block_bytes
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text", width: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark where documents repeat benchmark items.

    Returns every row and column of ``docs`` with three columns added, which
    replace any of the same name: ``passage_total`` (long, the text's words),
    ``passage_words`` (array of long, the numbers from 0 of the words inside
    an occurrence of any window, ascending) and ``passage_items`` (array of
    string, the ids of items with an occurring window, sorted as strings).

    Words are runs of digits, ASCII letters (A-Z equal a-z) and any other
    characters beyond ASCII.  An item of fewer than ``width`` words is one
    window; an item without words, text or id is never found.  Null and empty
    texts have no words.  Repeated rows of ``docs`` each get their result;
    items that share an id count as one.
    """
    docs = docs.drop("passage_total", "passage_words", "passage_items")
    names = docs.columns
    frame = docs.withColumns({"passage_total": F.lit(0).cast("long"), "passage_words": F.array().cast("array<long>"), "passage_items": F.array().cast("array<string>")})
    schema = frame.schema

    for items in _item_blocks(benchmark, item, item_text, block_bytes):

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            passages = Passages(list(items), width)
            for chunk in texts(batches, text):
                totals, found = passages.search(chunk)
                words, hit_items = (chunk.rows.column(x).to_pylist() for x in ("passage_words", "passage_items"))
                for row, (hits, ids) in found.items():
                    words[row] = sorted(hits.union(words[row]))
                    hit_items[row] = sorted(ids.union(hit_items[row]))
                added = [pa.array(totals, pa.int64()), pa.array(words, pa.list_(pa.int64())), pa.array(hit_items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*(chunk.rows.column(x) for x in names), *added], [*names, "passage_total", "passage_words", "passage_items"])

        frame = frame.mapInArrow(search, schema)
    return frame


def clean_of_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with their columns, that repeat no window of the benchmark."""
    found = find_passages(docs, benchmark, **options)
    return found.where(F.size("passage_words") == 0).select(*docs.columns)
