"""Sampled SentencePiece segmentations, and lossless decoding.

All ways to split a text into vocabulary pieces form a lattice.  Going
forward, each position gets the total probability of the ways that lead to it
(filtering); going backward from the end, pieces are drawn by their share in
it (sampling).  The draws depend only on a row's key and the position, so a
rerun gives the same pieces on any cluster.

A text is cut into words between any two bytes that no piece holds side by
side, mostly before spaces.  It is filtered word by word, and each different
word once per chunk; the draws are made for all words side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.text import Rolling, Texts, mix, texts

CHUNK_BYTES = 1 << 20
#: Rows that are decoded together.
DECODED_ROWS = 256
#: The marker that stands for a space in the vocabulary file.
SPACE = "▁"
#: Log probability of a byte that is written as such.
BYTE_COST = -16.0


class Vocabulary:
    """The pieces of a model file as byte strings, with log probabilities."""

    def __init__(self, file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=file)
        n = model.get_piece_size()
        self.bytes = [b""] * n
        scores = np.array([model.get_score(i) for i in range(n)])
        normal = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(n)])
        self.byte_ids = np.zeros(256, np.int64)
        for i in range(n):
            if normal[i]:
                self.bytes[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
            elif model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.bytes[i], self.byte_ids[value] = bytes([value]), i
        if not self.byte_ids[1:].all():
            raise ValueError(f"{file} has no piece for each byte, so some texts could not be restored")
        # Merge models score a piece by its rank only; word frequencies fall off as 1 / rank.
        ranked = normal.any() and np.allclose(scores[normal], np.round(scores[normal]))
        chances = -np.log(10 - scores) if ranked else scores
        self.lengths = sorted({len(self.bytes[i]) for i in np.flatnonzero(normal)})
        self.tables = {}
        for size in self.lengths:
            ids = np.array([i for i in np.flatnonzero(normal) if len(self.bytes[i]) == size])
            data = np.frombuffer(b"".join(self.bytes[i] for i in ids), np.uint8)
            at = np.arange(len(ids)) * size
            hashes = Rolling(data).spans(at, at + size)
            order = np.argsort(hashes)
            seen = np.zeros(1 << 16, bool)
            seen[(hashes >> np.uint64(48)).astype(np.int64)] = True
            self.tables[size] = hashes[order], ids[order], chances[ids[order]], seen
        # Bytes that are a piece already need no other way.
        self.single = np.zeros(256, bool)
        self.single[[self.bytes[i][0] for i in np.flatnonzero(normal) if len(self.bytes[i]) == 1]] = True
        # Whether some piece has the one byte followed by the other.
        self.joined = np.zeros((256, 256), bool)
        for i in np.flatnonzero(normal):
            piece = np.frombuffer(self.bytes[i], np.uint8)
            self.joined[piece[:-1], piece[1:]] = True
        self.sizes = np.array([len(x) for x in self.bytes])
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def arcs(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, id and log probability of each piece found in ``data``; none passes its place's limit."""
        n = len(data)
        at = np.arange(n)
        at = at[~self.single[data]]
        found = [(at, at + 1, self.byte_ids[data[at]], np.full(len(at), BYTE_COST))]
        rolling = Rolling(data)
        for size, (hashes, ids, chances, seen) in self.tables.items():
            if size > n:
                break
            windows = rolling.windows(size)
            start = np.flatnonzero(seen[(windows >> np.uint64(48)).astype(np.int64)])
            start = start[start + size <= limits[start]]
            k = np.minimum(np.searchsorted(hashes, windows[start]), len(hashes) - 1)
            same = hashes[k] == windows[start]
            start, k = start[same], k[same]
            found.append((start, start + size, ids[k], chances[k]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the pieces stand for."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        return self.flat[np.repeat(self.starts[ids] - (ends - sizes), sizes) + np.arange(ends[-1])].tobytes()


@cache
def vocabulary(file: str) -> Vocabulary:
    return Vocabulary(file)


def _words(data: np.ndarray, row_starts: np.ndarray, row_ends: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts the rows where no piece can reach across: between bytes that are not ``joined`` in any."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ~joined[data[:-1], data[1:]]
    cut[row_starts] = True
    cut[row_ends] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    # What lies between two rows is not text.
    between = np.zeros(len(data) + 1, bool)
    between[row_ends] = True
    text = ~between[starts]
    return starts[text], ends[text]


class Lattice:
    """The filtered lattices of some different words, one after the other."""

    def __init__(self, pieces: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, alpha: float):
        sizes = ends - starts
        first = np.cumsum(sizes) - sizes
        flat = data[np.repeat(starts - first, sizes) + np.arange(int(sizes.sum()))]
        # A word of n bytes has n + 1 nodes; the node before its first byte has no arc into it.
        self.base = first + np.arange(len(starts))
        word = np.repeat(np.arange(len(starts)), sizes)
        a, b, ids, chances = pieces.arcs(flat, (first + sizes)[word])
        shift = word[a]
        a, b = a + shift, b + shift
        # The order of the arcs into a node decides what a draw picks, so it must not depend on the chunk.
        order = np.argsort(b * 64 + (b - a))
        a, b, self.ids, chances = a[order], b[order], ids[order].astype(np.int32), alpha * chances[order]
        depth = b - self.base[shift[order]]
        order = np.argsort(depth.astype(np.uint16) if depth.max() < 1 << 16 else depth, kind="stable")
        total = np.zeros(int(sizes.sum()) + len(starts))
        weight = np.empty(len(a))
        levels = np.append(0, np.cumsum(np.bincount(depth)))
        for low, high in zip(levels[1:-1].tolist(), levels[2:].tolist(), strict=True):
            level = order[low:high]
            if not len(level):
                continue
            score, node = total[a[level]] + chances[level], b[level]
            new = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            count = np.diff(np.append(new, high - low))
            top = np.maximum.reduceat(score, new)
            share = np.exp(score - np.repeat(top, count))
            whole = np.add.reduceat(share, new)
            total[node[new]] = top + np.log(whole)
            weight[level] = share / np.repeat(whole, count)
        self.start = a
        self.first = np.append(0, np.cumsum(np.bincount(b, minlength=len(total))))
        # Up to each arc, the summed weight of those into the same node.
        summed = np.cumsum(weight)
        before = np.append(0, summed)[self.first[b]]
        self.upto = summed - before
        self.upto[self.first[1:][np.diff(self.first) > 0] - 1] = 2.0


def sample(rows: Texts, keys: np.ndarray, pieces: Vocabulary, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """All rows' piece ids, and where each row's begin (with the end)."""
    starts, ends = _words(rows.data, rows.starts, rows.ends, pieces.joined)
    chosen = np.full(len(rows.data) + 1, -1, np.int32)
    if len(starts):
        hashes = Rolling(rows.data).words(starts, ends)
        order = np.argsort(hashes)
        new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])
        which = np.empty(len(hashes), np.int64)
        which[order] = np.cumsum(new) - 1
        example = order[new]
        lattice = Lattice(pieces, rows.data, starts[example], ends[example], alpha)
        row = np.searchsorted(rows.starts, starts, "right") - 1
        seed = mix(keys.astype(np.uint64))[row]
        base = lattice.base[which]
        # A node's number less its word's first is its place in the word.
        node, offset = base + ends - starts, starts - base
        place0 = (offset - rows.starts[row]).astype(np.int64)
        while len(node):
            draw = (mix(seed + (node + place0).astype(np.uint64)) >> np.uint64(11)) * 2.0**-53
            arc = lattice.first[node]
            wait = np.flatnonzero(lattice.upto[arc] <= draw)
            while len(wait):
                arc[wait] += 1
                wait = wait[lattice.upto[arc[wait]] <= draw[wait]]
            chosen[node + offset] = lattice.ids[arc]
            node = lattice.start[arc]
            more = node > base
            if not more.all():
                node, offset, base, seed, place0 = node[more], offset[more], base[more], seed[more], place0[more]
    at = np.flatnonzero(chosen >= 0)
    # A piece is noted where it ends.
    return chosen[at], np.append(np.searchsorted(at, rows.starts, "right"), len(at))


def encode_pieces(docs: DataFrame, model: str, *, id: str = "doc_id", text: str = "text", alpha: float = 1.0, digests: bool = False) -> DataFrame:
    """Each row and column of ``docs`` with its sampled ``pieces`` (array of int).

    ``model`` is the path of a SentencePiece model with byte pieces, which
    every executor must have.  Ways to split are drawn with their probability
    to the power ``alpha``: 0 makes all equally likely, large values give the
    likeliest.  Draws are seeded by ``id``; rows that share one, or have none,
    draw alike.  Decoding gives back the exact text, whatever it holds.  Null
    and empty texts have no pieces.  ``digests`` adds the columns
    ``piece_count``, ``pieces_crc32`` (of the ids as little-endian 32-bit
    integers) and ``restored`` (whether decoding gave the text).
    Columns of these names in ``docs`` are replaced.
    """
    added = {"pieces": "array<int>"} | ({"piece_count": "long", "pieces_crc32": "long", "restored": "boolean"} if digests else {})
    docs = docs.drop(*added)
    names = docs.columns
    schema = docs.withColumns({n: F.lit(None).cast(t) for n, t in added.items()}).schema
    source = docs.select(*names, F.coalesce(F.xxhash64(F.col(id)), F.lit(0)).alias("__seed"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for chunk in texts(batches, text, CHUNK_BYTES):
            ids, bounds = sample(chunk, chunk.rows.columns[-1].to_numpy(), pieces, alpha)
            new = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))]
            if digests:
                decoded, raw = pieces.decode(ids), chunk.data.tobytes()
                ends = np.append(0, np.cumsum(pieces.sizes[ids]))[bounds]
                same = [decoded[a:b] == raw[c:d] for a, b, c, d in zip(ends[:-1], ends[1:], chunk.starts, chunk.ends, strict=True)]
                sums = [crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                new += [pa.array(np.diff(bounds)), pa.array(sums, pa.int64()), pa.array(same)]
            yield pa.RecordBatch.from_arrays([*chunk.rows.columns[:-1], *new], [*names, *added])

    return source.mapInArrow(encode, schema)


def decode_pieces(rows: DataFrame, model: str, *, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``rows`` with the texts that their ``pieces`` stand for, in ``text``; null pieces give a null text."""
    rows = rows.drop(text)
    names = rows.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model)
        for whole in batches:
            for start in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(start, DECODED_ROWS)
                lists = batch.column(pieces)
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                last = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
                ends = np.append(0, np.cumsum(known.sizes[ids]))[last].astype(np.int32)
                found = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(known.decode(ids))])
                words = pc.if_else(lists.is_valid(), found.cast(pa.string()), pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*batch.columns, words], [*names, text])

    return rows.mapInArrow(decode, rows.withColumn(text, F.lit(None).cast("string")).schema)
